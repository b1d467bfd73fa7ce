"""Spellings of payees, against a comparison of all pairs. The invented names are made up for the test."""

from __future__ import annotations

import unicodedata
from collections import Counter

import numpy as np

from saldora.operators.payees import unify_payees
from saldora.plans import planning
from tests.compare import duck


def near(a: str, b: str) -> bool:
    if min(len(a), len(b)) < 8:
        return False
    if a.startswith(b + " ") or b.startswith(a + " "):
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(counts: dict[str, int]) -> set[tuple]:
    clean = {name: " ".join(unicodedata.normalize("NFC", name.lower()).split()) for name in counts}
    total = Counter()
    for name, n in counts.items():
        total[clean[name]] += n
    payee = {}
    for start in total:
        if start not in payee:
            group, waiting = {start}, [start]
            while waiting:
                new = {other for other in total if near(waiting[-1], other)} - group
                waiting = waiting[:-1] + list(new)
                group |= new
            payee |= dict.fromkeys(group, min(group, key=lambda name: (-total[name], name)))
    return {(name, payee[clean[name]], n) for name, n in counts.items()}


def test_equals_comparison_of_all_names(spark):
    random, names = np.random.default_rng(6), ["bäckerei müller", "stadtwerke", "", "  ", "kiosk", "kiosk1", "abcdefgh", "Stadtwerke  Nord ", "bäckerei müller"]
    for _ in range(150):
        name = list(random.choice(names))
        at = random.integers(len(name) + 1)
        name[at : at + random.integers(2)] = random.choice(["x", "y", "", " z", "É"])
        names.append("".join(name))
    counts = {name: int(random.integers(1, 5)) for name in names}
    rows = spark.createDataFrame([(name,) for name, n in counts.items() for _ in range(n)] + [(None,)], "applicant string")
    assert {tuple(r) for r in unify_payees(rows).collect()} == plain(counts)


def test_stored_payees(spark, sf_dir):
    counts = duck(sf_dir).execute("SELECT applicant, count(*) FROM (SELECT DISTINCT iban, row_id, applicant FROM bookings) WHERE applicant IS NOT NULL GROUP BY 1").fetchall()
    got = {tuple(r) for r in planning.unify_payees(spark, sf_dir).collect()}
    assert got == plain(dict(counts)) and len({payee for _, payee, _ in got}) < len(got)
