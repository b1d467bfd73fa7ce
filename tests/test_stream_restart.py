"""A feed stream that starts again after its first start was cut off, and one of many small batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saldora.plans import imports
from saldora.sources import schemas
from saldora.sources.tables import read_table, table_path
from saldora.streaming import seen
from saldora.streaming.imports import additions, start_feed_import


def test_stream_starts_over_a_half_written_start(spark, sf_dir, tmp_path):
    """The cut-off start left a votes folder without its files; the stream still adds what the batch import adds."""
    (tmp_path / "out" / "start" / "votes-0" / "_temporary").mkdir(parents=True)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    read_table(spark, sf_dir, "feed_records").coalesce(1).write.parquet(landing)
    accounts = read_table(spark, sf_dir, "accounts")
    for _ in range(2):  # the second start finds everything done
        start_feed_import(spark, landing, table_path(sf_dir, "bookings"), accounts, out, str(tmp_path / "ckpt")).awaitTermination()
    start = tmp_path / "out" / "start"
    assert (start / "votes-1" / "_SUCCESS").exists() and not (start / "votes-2").exists()
    expected = imports.import_feed_batch(spark, sf_dir)
    assert expected.count() > 0
    assert sorted(map(str, additions(spark, out).select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_many_batches_equal_one_import(spark, sf_dir, tmp_path):
    """Ten batches, so that stored keys are copied together once; then the last one is processed again from scratch."""
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), tmp_path / "ckpt"
    feed = read_table(spark, sf_dir, "feed_records")
    times = [row[0] for row in feed.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    cuts = [times[k * len(times) // 10] for k in range(10)]
    for low, high in zip(cuts, [*cuts[1:], None]):
        part = feed.where((F.col("fetched_at") >= F.lit(low)) & (F.lit(True) if high is None else F.col("fetched_at") < F.lit(high)))
        part.coalesce(1).write.mode("append").parquet(landing)
    accounts = read_table(spark, sf_dir, "accounts")

    def run():
        start_feed_import(spark, landing, table_path(sf_dir, "bookings"), accounts, out, str(ckpt)).awaitTermination()
        return sorted(map(str, additions(spark, out).select(*schemas.LEDGER.names).collect()))

    once = run()
    assert once == sorted(map(str, imports.import_feed_batch(spark, sf_dir).select(*schemas.LEDGER.names).collect()))
    for mark in ("9", ".9.crc"):
        (ckpt / "commits" / mark).unlink()
    assert run() == once


def test_a_backlog_is_one_batch(spark, sf_dir, tmp_path):
    """Many files that wait, landed in any order, cost one batch and give what the batch import gives."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    read_table(spark, sf_dir, "feed_records").repartition(5, "delivery_id").write.parquet(landing)
    start_feed_import(spark, landing, table_path(sf_dir, "bookings"), read_table(spark, sf_dir, "accounts"), out, str(tmp_path / "ckpt"),
                      files_per_trigger=None).awaitTermination()
    assert sorted(path.name for path in (tmp_path / "out" / "records").iterdir()) == ["batch_id=0"]
    expected = imports.import_feed_batch(spark, sf_dir)
    assert sorted(map(str, additions(spark, out).select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("batches", [0, 1, 7, 8, 9, 63, 64, 65, 1000, 4097])
def test_spans_cover_all_batches_with_few_folders(batches):
    spans = seen.spans(batches)
    assert [k for first, end in spans for k in range(first, end)] == list(range(batches))
    assert len(spans) <= 7 * 5


def test_only_wanted_buckets_are_read(spark, tmp_path):
    """Made-up keys of many accounts: a look-up reads one account's folder of each span, and never the batch's own."""
    index = seen.SeenRows(str(tmp_path), schemas.T.StructType([schemas.T.StructField("iban", schemas.T.StringType())]))
    for batch in range(10):
        index.merge(spark, batch)
        index.add(spark.createDataFrame([(f"A{k}",) for k in range(40)], "iban string"), batch)
    bucket = spark.createDataFrame([("A7",)], "iban string").select(seen.bucket_of("iban")).first()[0]
    found = index.before(spark, 9, [bucket])
    assert found.where("iban = 'A7'").count() == 9
    files = [row[0] for row in found.select(F.input_file_name()).distinct().collect()]
    assert len(files) == 2 and all(f"bucket={bucket}/" in name for name in files)
