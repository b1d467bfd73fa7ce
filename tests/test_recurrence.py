"""Detection, votes and averages on hand-worked cases."""

from saldora.operators import recurrence
from saldora.sources import schemas
from tests.frames import d, frame, ledger


def _tx(spark, amounts_dates, applicant="netzwerk gmbh"):
    return ledger(spark, [{"iban": "DE01", "row_id": i, "date": dt, "amount": a, "applicant": applicant,
                           "group": "G", "category": "C"} for i, (a, dt) in enumerate(amounts_dates)])


def test_monthly_pattern_median_and_variability(spark):
    rows = _tx(spark, [(-10, "2026-03-01"), (-10, "2026-03-31"), (-13, "2026-04-30")])
    (p,) = recurrence.detect_recurring(rows, d("2026-06-15")).collect()
    assert (p.interval_type, p.interval_num, float(p.amount), p.variability_pct, p.occurrences) == (
        "monatlich", 1, -10.0, 17.3, 3)


def test_fractional_median_gap_is_dropped(spark):
    rows = _tx(spark, [(-10, "2026-03-01"), (-10, "2026-03-09"), (-10, "2026-03-18")])
    assert recurrence.detect_recurring(rows, d("2026-06-15")).count() == 0


def test_same_day_repeats_give_zero_gaps(spark):
    rows = _tx(spark, [(-5, "2026-01-10"), (-5, "2026-01-10"), (-5, "2026-01-10"), (-5, "2026-02-10")])
    assert recurrence.detect_recurring(rows, d("2026-06-15")).count() == 0


def test_votes_tie_goes_to_smallest_pair(spark):
    rows = ledger(spark, [{"iban": "DE01", "row_id": i, "date": "2026-01-01", "applicant": "x", "group": g,
                           "category": c} for i, (g, c) in enumerate([("B", "x"), ("A", "y"), ("B", "x"), ("A", "y")])])
    (v,) = recurrence.category_votes(rows).collect()
    assert (v.group, v.category, v.votes) == ("A", "y", 2)


def test_average_divides_by_all_months(spark):
    rows = ledger(spark, [{"iban": "DE01", "row_id": 1, "date": "2026-02-03", "amount": -60, "group": "G",
                           "category": "C"}])
    cats = frame(spark, schemas.CATEGORIES, [{"group": "G", "category": "C"}, {"group": "G", "category": "D"}])
    got = {r.category: float(r.average) for r in recurrence.category_average(rows, cats, "2026-06-15", 6).collect()}
    assert got == {"C": -10.0, "D": 0.0}
