"""Statement files that are easy to misread, and repeated imports. All bookings are made up."""

import os

from saldora.plans import imports
from saldora.sources.bank_files import parse_bank_statements, rejected_statement_files

HEAD = "Buchung;Wertstellungsdatum;Auftraggeber/Empfänger;Buchungstext;Verwendungszweck;Saldo;Währung;Betrag;Währung"


def rows(spark, *files):
    frame = spark.createDataFrame([(k, "DE1", f"f{k}.csv", bytearray(text.encode())) for k, text in enumerate(files)],
                                  "file_id long, iban string, file_name string, content binary")
    return frame, sorted(tuple(r[c] for c in ("file_id", "line_no", "purpose")) for r in parse_bank_statements(frame).collect())


def line(purpose, name="A"):
    return f"01.02.2026;1.2.2026;{name};Text;{purpose};1,00;EUR;-5,00;EUR"


def test_quotes_count_only_at_a_fields_start(spark):
    text = "\n".join(['Konto "Giro', "", HEAD, line('Rohr 5" lang'), line("b"), line('"c;d\n""e"""'), line("f"), line('"offen'), line("g"), "Ende der Liste"])
    _, got = rows(spark, text)
    assert got == [(0, 4, 'Rohr 5" lang'), (0, 5, "b"), (0, 6, 'c;d\n"e"'), (0, 8, "f"), (0, 9, '"offen'), (0, 10, "g")]


def test_any_number_of_columns_and_missing_header(spark):
    extra = ";".join(f"x{k}" for k in range(20))
    frame, got = rows(spark, f"{extra};{HEAD}\n{line('no')}", f"﻿{HEAD};{extra}\r\n{line('yes')};{extra}\r\n", f" Buchung;{extra};{HEAD[8:]}\n01.02.2026;{extra};{line('z')[11:]}")
    assert got == [(1, 2, "yes"), (2, 2, "z")]
    assert [r.file_id for r in rejected_statement_files(frame).collect()] == [0]


def test_repeated_imports_add_nothing(spark, sf_dir, tmp_path):
    for job, name in ((imports.import_feed_batch, "feed"), (imports.import_csv_statements, "files")):
        ledger = str(tmp_path / name)
        first = job(spark, sf_dir, ledger, str(tmp_path / f"{name}-1")).count()
        assert first > 0
        assert job(spark, sf_dir, ledger, str(tmp_path / f"{name}-2")).count() == 0
        assert spark.read.parquet(ledger).count() == first
        assert spark.read.parquet(str(tmp_path / f"{name}-1" / "summary")).count() > 0
        assert not os.path.exists(ledger + ".lock")
