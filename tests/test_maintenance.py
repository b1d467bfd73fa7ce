"""Review edits, account validation, taxonomy sync and sinks. All values are made up for the tests."""

import datetime as dt

from saldora.operators import maintenance as M
from saldora.sources import schemas
from saldora.sources.sinks import export_csv
from tests.frames import frame, ledger


def test_edits_change_only_edited_cells(spark):
    led = ledger(spark, [{"iban": "A", "row_id": 1, "date": "2026-01-01", "context": "Alltag", "note": "n1"},
                         {"iban": "A", "row_id": 2, "date": "2026-01-01", "context": "Urlaub", "note": "n2"}])
    t = dt.datetime(2026, 2, 1)
    edits = frame(spark, schemas.BOOKING_EDITS, [
        {"iban": "A", "row_id": 1, "edited_at": t, "context": "Arbeit"},
        {"iban": "A", "row_id": 2, "edited_at": t, "note": ""},
        {"iban": "A", "row_id": 2, "edited_at": t - dt.timedelta(days=1), "note": "older"},
        {"iban": "Z", "row_id": 9, "edited_at": t, "note": "unknown row"},
    ])
    out = {r.row_id: (r.context, r.note) for r in M.apply_booking_edits(led, edits).collect()}
    assert out == {1: ("Arbeit", "n1"), 2: ("Urlaub", "")}
    diff = sorted((r.row_id, r.column, r.old_value, r.new_value) for r in M.diff_booking_edits(led, edits).collect())
    assert diff == [(1, "context", "Alltag", "Arbeit"), (2, "note", "n2", "")]


def test_account_requests_first_failing_reason(spark):
    now = dt.datetime(2026, 1, 1)
    reqs = frame(spark, schemas.ACCOUNT_REQUESTS, [
        {"request_id": 1, "Person": "P", "Bank": "B", "Konto": "Giro", "IBAN": "\tDE12345678901234567890 ",
         "requested_at": now},
        {"request_id": 2, "Person": "P", "Bank": "B", "Konto": "Giro", "IBAN": "DE12345678901234567890",
         "requested_at": now + dt.timedelta(hours=1)},
        {"request_id": 3, "Person": "", "Bank": "B", "Konto": "Giro", "IBAN": "DE99", "requested_at": now},
        {"request_id": 4, "Person": "P", "Bank": "B", "Konto": "Giro", "IBAN": "de12345678901234567890",
         "requested_at": now},
        {"request_id": 5, "Person": "P", "Bank": "B", "Konto": "Giro", "IBAN": "DE00000000000000000001",
         "requested_at": now},
        {"request_id": 6, "Person": " ", "Bank": "B", "Konto": "Giro", "IBAN": "DE 1234 5678 9012 3456",
         "requested_at": now},
    ])
    accs = frame(spark, schemas.ACCOUNTS, [{"Person": "P", "Bank": "B", "Konto": "Giro",
                                            "IBAN": "DE00000000000000000001"}])
    got = {r.request_id: (r.iban_clean, r.reason) for r in M.validate_accounts(reqs, accs).collect()}
    assert got == {1: ("DE12345678901234567890", None), 2: ("DE12345678901234567890", "repeat"),
                   3: ("DE99", "missing"), 4: ("de12345678901234567890", "format"),
                   5: ("DE00000000000000000001", "known"), 6: ("DE 1234 5678 9012 3456", "format")}
    reg = M.register_accounts(reqs, accs)
    assert reg.where("is_new").count() == 1
    assert M.register_accounts(reqs, reg.drop("is_new")).where("is_new").count() == 0


def test_sync_categories_strips_and_skips_empty(spark):
    led = ledger(spark, [{"iban": "A", "row_id": i, "date": "2026-01-01", "group": g, "category": c}
                         for i, (g, c) in enumerate([(" Wohnen ", "Miete"), ("Wohnen", " "), ("Neu", "Sache"),
                                                     (None, "x")])])
    cats = frame(spark, schemas.CATEGORIES, [{"group": "Wohnen", "category": "Miete"}])
    got = sorted((r.group, r.category, r.is_new) for r in M.sync_categories(led, cats).collect())
    assert got == [("Neu", "Sache", True), ("Wohnen", "Miete", False)]


def test_csv_export_round_trip(spark, tmp_path):
    df = ledger(spark, [{"iban": "A", "row_id": 1, "date": "2026-01-01", "amount": -1.5, "purpose": 'a, "b"'},
                        {"iban": "A", "row_id": 2, "date": "2026-01-02", "amount": None, "purpose": None}])
    back = export_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
