"""Imports: statement parsing (against a plain-Python parser), dedup rules, ids and balances.

Statement files and feed records below are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from saldora.operators import ingest, recurrence
from saldora.plans.imports import plan_feed_import, plan_statement_import
from saldora.sources import bank_files, schemas
from saldora.sources.tables import read_table
from tests.frames import d, frame, ledger

SAMPLE = (
    "Umsatzanzeige;Beispielbank\n"
    "\n"
    "Buchung;Wertstellungsdatum;Auftraggeber/Empfänger;Buchungstext;Verwendungszweck;Saldo;Währung;Betrag;Währung\n"
    '04.03.2024;02.03.2024;Bäckerei Korn/Köln/DE;Lastschrift;"Brot; Kaffee";2.487,50;EUR;-12,50;EUR\n'
    "01.03.2024;01.03.2024;Beispiel GmbH;Gehalt;März;2.500,00;EUR;2.500,00;EUR\n"
    "Ende der Liste;;;;;;;-;\n"
)


def _files(spark, contents: list[bytes], iban="DE00TEST0000000000001"):
    rows = [{"file_id": i + 1, "iban": iban, "file_name": f"f{i}.csv",
             "uploaded_at": dt.datetime(2024, 3, 10 + i), "content": bytearray(c)} for i, c in enumerate(contents)]
    return frame(spark, schemas.STATEMENT_FILES, rows)


def _empty_votes(spark):
    return recurrence.category_votes(ledger(spark, []))


@pytest.mark.parametrize("encoding", ["utf-8-sig", "latin-1"])
def test_statement_import_into_empty_ledger(spark, encoding):
    files = _files(spark, [SAMPLE.replace("\n", "\r\n").encode(encoding)])
    run = plan_statement_import(spark, files, ledger(spark, []), _empty_votes(spark))
    got = [(r.row_id, r.date, r.applicant, r.location, float(r.amount), float(r.saldo), r.purpose)
           for r in run.rows.orderBy("row_id").collect()]
    assert got == [(0, d("2024-03-01"), "beispiel gmbh", None, 2500.0, 2500.0, "März"),
                   (1, d("2024-03-02"), "bäckerei korn", "köln/de", -12.5, 2487.5, "Brot; Kaffee")]


def test_twins_in_one_file_survive_and_reimport_adds_nothing(spark):
    twin = "05.03.2024;05.03.2024;Kiosk;Karte;Zeitung;100,00;EUR;-2,00;EUR\n"
    text = SAMPLE.replace("Ende der Liste", twin + twin + "Ende der Liste")
    files = _files(spark, [text.encode("utf-8")])
    first = plan_statement_import(spark, files, ledger(spark, []), _empty_votes(spark)).rows
    assert first.where(F.col("purpose") == "Zeitung").count() == 2
    again = plan_statement_import(spark, files, first, _empty_votes(spark)).rows
    assert again.count() == 0


def test_second_upload_of_a_file_is_all_duplicates(spark):
    files = _files(spark, [SAMPLE.encode("utf-8"), SAMPLE.encode("latin-1")])
    run = plan_statement_import(spark, files, ledger(spark, []), _empty_votes(spark))
    assert run.rows.count() == 2
    summary = {r.unit_id: (r.rows_read, r.duplicates, r.rows_new) for r in run.summary().collect()}
    assert summary == {1: (2, 0, 2), 2: (2, 2, 0)}


def test_missing_value_date_and_quoted_line_break(spark):
    text = SAMPLE.replace("01.03.2024;01.03.2024;Beispiel GmbH;Gehalt;März",
                          '01.03.2024;;Beispiel GmbH;Gehalt;"März\nBonus"')
    parsed = bank_files.parse_bank_statements(_files(spark, [text.replace("\n", "\r\n").encode("utf-8")]))
    rows = {r.line_no: r for r in parsed.collect()}
    assert rows[5].entry_date is None and rows[5].purpose == "März\nBonus"
    run = plan_statement_import(spark, _files(spark, [text.encode("utf-8")]), ledger(spark, []), _empty_votes(spark))
    assert d("2024-03-01") in [r.date for r in run.rows.collect()]


def test_file_without_header_is_rejected_not_fatal(spark):
    files = _files(spark, [b"nur Text\r\nohne Kopf\r\n", SAMPLE.encode("utf-8")])
    assert [r.file_id for r in bank_files.rejected_statement_files(files).collect()] == [1]
    assert bank_files.parse_bank_statements(files).where("file_id = 1").count() == 0


# A plain-Python statement parser, written independently, as a brute-force check.

def _decode(raw: bytes) -> str:
    try:
        return raw.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _number(text):
    t = (text or "").strip()
    if t in ("", "-"):
        return None
    try:
        return Decimal(t.replace(".", "").replace(",", ".")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _date(text):
    m = re.fullmatch(r"(\d{1,2})\.(\d{1,2})\.(\d{4})", (text or "").strip())
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def python_parse(file_id: int, raw: bytes) -> list[tuple]:
    lines = re.split(r"\r?\n", _decode(raw))
    heads = [i for i, ln in enumerate(lines) if ln.strip().startswith("Buchung;")]
    if not heads:
        return []
    h = heads[0]
    names = [c.strip() for c in next(csv.reader([lines[h]], delimiter=";"))]
    reader = csv.reader(io.StringIO("\n".join(lines[h + 1:])), delimiter=";")
    out, prev_end = [], 0
    for rec in reader:
        start, prev_end = prev_end + 1, reader.line_num
        val = {}
        for pos, name in enumerate(names):
            if name not in val:
                val[name] = rec[pos] if pos < len(rec) and rec[pos] != "" else None
        bd, am = _date(val.get("Buchung")), _number(val.get("Betrag"))
        if bd is None or am is None:
            continue
        out.append((file_id, h + 1 + start, bd, _date(val.get("Wertstellungsdatum")),
                    val.get("Auftraggeber/Empfänger"), val.get("Buchungstext"), val.get("Verwendungszweck"),
                    _number(val.get("Saldo")), am))
    return out


def test_parser_matches_plain_python_on_stored_files(spark, sf_dir):
    files = read_table(spark, sf_dir, "statement_files")
    want = sorted(x for r in files.select("file_id", "content").collect() for x in python_parse(r.file_id,
                                                                                                  bytes(r.content)))
    got = sorted(tuple(r) for r in bank_files.parse_bank_statements(files).select(
        "file_id", "line_no", "booking_date", "entry_date", "applicant_name", "posting_text", "purpose", "saldo",
        "amount").collect())
    assert got == want and len(got) > 0


def _feed(spark, rows):
    base = {"iban": "A", "fetched_at": dt.datetime(2026, 7, 1), "closing_balance": Decimal("1000.00"),
            "balance_date": d("2026-07-01")}
    return frame(spark, schemas.FEED_RECORDS, [{**base, **r} for r in rows])


def test_balance_rebuilt_from_closing_balance(spark):
    feed = bank_files.parse_bank_feed(_feed(spark, [
        {"delivery_id": 1, "seq": s, "date": "2026-06-20", "amount": a} for s, a in
        enumerate(["100.00 EUR", "<-30.00 EUR>", "EUR -20"])]))
    got = [float(r.saldo) for r in ingest.reconstruct_balance(feed).orderBy("seq").collect()]
    assert got == [1050, 1020, 1000]


def test_reference_dedup_window_is_28_days(spark):
    hist = ledger(spark, [
        {"iban": "A", "row_id": 1, "date": "2026-06-30", "bank_reference": "X", "purpose": "x"},
        {"iban": "A", "row_id": 2, "date": "2026-06-02", "bank_reference": "K1", "purpose": "p"},
        {"iban": "A", "row_id": 3, "date": "2026-06-01", "bank_reference": "K2", "purpose": "p"},
    ])
    feed = _feed(spark, [{"delivery_id": 1, "seq": 0, "date": "2026-06-29", "amount": "-1.00",
                          "bank_reference": "K1", "purpose": "p"},
                         {"delivery_id": 1, "seq": 1, "date": "2026-06-29", "amount": "-1.00",
                          "bank_reference": "K2", "purpose": "p"}])
    bounds = ingest.import_bounds(hist, feed.select("iban").distinct())
    flags = {r.bank_reference: r.duplicate for r in ingest.flag_reference_duplicates(feed, hist, bounds).collect()}
    assert flags == {"K1": True, "K2": False}


def test_feed_reimport_adds_nothing_and_ids_continue(spark):
    days = [(dt.date(2026, 5, 1) + dt.timedelta(days=i)).isoformat() for i in range(0, 60, 3)]
    feed = _feed(spark, [{"delivery_id": 7, "seq": i, "date": day, "amount": f"-{i + 1}.00 EUR",
                          "bank_reference": f"R{i}", "purpose": "abo", "applicant_name": "Laden/Ort"}
                         for i, day in enumerate(days)])
    hist = ledger(spark, [{"iban": "A", "row_id": 41, "date": "2026-01-01", "amount": -1}])
    votes = recurrence.category_votes(hist)
    rows = plan_feed_import(spark, feed, hist, votes).rows
    ids = sorted(r.row_id for r in rows.collect())
    assert ids == list(range(42, 42 + len(days)))
    again = plan_feed_import(spark, feed, hist.unionByName(rows), votes)
    assert again.rows.count() == 0
    s = again.summary().collect()[0]
    assert s.rows_read == s.set_aside + s.duplicates + s.rows_new


def test_twins_in_one_delivery_both_stay(spark):
    rec = {"delivery_id": 1, "date": "2026-06-29", "amount": "-5.00", "bank_reference": "NONREF", "purpose": "k"}
    feed = _feed(spark, [{**rec, "seq": 0}, {**rec, "seq": 1}, {**rec, "seq": 0, "delivery_id": 2,
                                                                 "fetched_at": dt.datetime(2026, 7, 2)}])
    hist = ledger(spark, [])
    flags = sorted((r.delivery_id, r.seq, r.duplicate) for r in ingest.flag_reference_duplicates(
        feed, hist, ingest.import_bounds(hist, feed.select("iban").distinct())).collect())
    assert flags == [(1, 0, False), (1, 1, False), (2, 0, True)]


def test_stored_keys_are_shuffled_once_for_statement_duplicates(spark):
    """Made-up rows: the ledger's keys are only looked up, neither joined by account nor made distinct first."""
    stored = ledger(spark, [{"iban": "A", "row_id": k, "date": f"2025-01-0{k}", "amount": 5, "purpose": None} for k in (1, 2, 2, 3)])
    rows = stored.where("row_id < 3").distinct().select("iban", F.date_add("date", 1).alias("date"), "amount", F.lit("").alias("purpose"),
                                                        F.lit(1).alias("file_id"), F.lit("2025-02-01").cast("timestamp_ntz").alias("uploaded_at"))
    found = ingest.flag_content_duplicates(rows, stored)
    assert [r.duplicate for r in found.collect()] == [True, True]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
