"""Labels for payees that were never labelled: right for most payees hidden from learning, and for every booking that needs one."""

from __future__ import annotations

from pyspark.sql import functions as F

from saldora.operators import labelling
from saldora.plans import planning
from saldora.sources.tables import ledger_scan
from tests.compare import duck
from tests.frames import ledger


def test_hidden_payees_get_their_pair(spark, sf_dir):
    rows = ledger_scan(spark, sf_dir, ["applicant", "purpose", "posting_text", "amount", "group", "category"]).where("`group` <> '' AND category <> ''").cache()
    draws = [labelling.hidden_share(rows, tenth).first() for tenth in (1, 4, 7)]
    assert sum(d.payees * d.right for d in draws) >= 0.8 * sum(d.payees for d in draws) > 0


def test_every_open_booking_of_an_unknown_payee_gets_a_known_pair(spark, sf_dir):
    con = duck(sf_dir)
    want = con.execute("""SELECT DISTINCT iban, row_id FROM bookings WHERE "group" IS NULL AND category IS NULL AND (applicant IS NULL OR applicant NOT IN (
        SELECT applicant FROM bookings WHERE applicant IS NOT NULL AND "group" IS NOT NULL AND category IS NOT NULL AND iban IN (SELECT "IBAN" FROM accounts)))""").fetchall()
    got = planning.label_unknown_payees(spark, sf_dir).collect()
    pairs = set(con.execute("""SELECT DISTINCT "group", category FROM bookings WHERE "group" <> '' AND category <> ''""").fetchall())
    assert want and sorted((r.iban, r.row_id) for r in got) == sorted(want) and {(r.group, r.category) for r in got} <= pairs


def test_bookings_without_any_known_sign(spark):
    """Made-up rows: the usual pair if nothing is known of a booking, and no labels without labelled bookings."""
    known = ledger(spark, [{"iban": "A", "row_id": k, "date": "2025-01-01", "amount": 5, "applicant": f"markt {k}", "group": "g", "category": "c"} for k in range(3)])
    blank = ledger(spark, [{"iban": "A", "row_id": 9, "date": "2025-01-01"}])
    assert [tuple(r) for r in labelling.suggest_labels(blank, labelling.learn_labels(known)).collect()] == [("A", 9, None, "g", "c")]
    assert labelling.suggest_labels(blank, labelling.learn_labels(known.where(F.lit(False)))).count() == 0


def test_rare_signs_are_looked_up_and_common_ones_shuffle_nothing(spark, monkeypatch):
    """Made-up rows: the labels are the same however many signs every task knows, and no pair of a booking is shuffled."""
    known = ledger(spark, [{"iban": "A", "row_id": k, "date": "2025-01-01", "amount": 5, "applicant": f"{kind} {'abcdef'[k % 6] * 3}", "purpose": f"{kind}kauf",
                            "group": "g", "category": kind} for k, kind in enumerate(["markt", "kino", "bahn"] * 4)])
    blank = ledger(spark, [{"iban": "B", "row_id": k, "date": "2025-01-01", "amount": 5, "applicant": f"{kind} neu", "purpose": text}
                           for k, (kind, text) in enumerate([("markt", None), ("kino", "xyz"), ("neu", "bahnkauf"), ("neu", None)])])
    model = labelling.learn_labels(known).cache()
    found = labelling.suggest_labels(blank, model)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    labels = sorted(map(tuple, found.collect()))
    assert [row[4] for row in labels[:3]] == ["markt", "kino", "bahn"]
    monkeypatch.setattr(labelling, "COMMON", 2)
    assert sorted(map(tuple, labelling.suggest_labels(blank, model).collect())) == labels
