"""The corpus operators applied to the tables of a folder, with the parameters of regular runs.

Every job takes the session and the folder that holds ``documents``, ``labels``, ``pages`` and
``embeddings`` as Parquet tables, and works on all of their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldora.llm import html, mixing, near_text, packing, passages, pii, quality, search, tokens, urls, vectors, whitening

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    taken = mixing.mix(_table(spark, base, "documents"), carry=("doc_id",))
    return taken.select("doc.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of the fit."""
    documents = _table(spark, base, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, _table(spark, base, "labels"))
    return scored.select("doc.doc_id", "score", "predicted").withColumn("held_out", quality.held_out()).select("doc_id", "held_out", "score", "predicted")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a context of 4096 tokens."""
    counts = tokens.prefix_tokens(_table(spark, base, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings of equal label that nearly coincide, as links and groups."""
    return vectors.near_vectors(_table(spark, base, "embeddings"), threshold=0.93)


def page_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_text(_table(spark, base, "pages"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that share most of their five-word runs, as groups with a document to keep."""
    return near_text.near_copies(_table(spark, base, "documents"))


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pii.without_personal_data(_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one."""
    embeddings = _table(spark, base, "embeddings")
    return search.nearest(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return urls.judge_urls(_table(spark, base, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document earlier ones have already, in runs of 13 words, and a digest of the rest."""
    left = passages.without_repeats(_table(spark, base, "documents"), window=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of all embeddings along their four main directions, with unit variance."""
    found = whitening.whitened(_table(spark, base, "embeddings"), count=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
