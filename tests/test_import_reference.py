"""The two import pipelines against plain-Python versions that process one delivery or file at a time."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from saldora.plans.imports import plan_feed_import, plan_statement_import
from saldora.operators import recurrence
from saldora.sources.tables import ledger_scan, read_table
from tests.test_ingest import python_parse

CENT = Decimal("0.01")


def _votes(ledger_rows, registered):
    counts = defaultdict(Counter)
    seen = set()
    for r in ledger_rows:
        if (r.iban, r.row_id) in seen or r.iban not in registered:
            continue
        seen.add((r.iban, r.row_id))
        if r.applicant is not None and r.group is not None and r.category is not None:
            counts[r.applicant][(r.group, r.category)] += 1
    return {a: min(c.items(), key=lambda kv: (-kv[1], kv[0]))[0] for a, c in counts.items()}


def _split(name):
    if name is None:
        return None, None
    low = name.lower()
    if "/" in low:
        a, b = low.split("/", 1)
        return a, b
    return low, None


def _amount(text):
    m = re.search(r"[-0-9.]+", text or "")
    if not m:
        return None
    try:
        return Decimal(m.group(0)).quantize(CENT, ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _earlier(*dates):
    known = [x for x in dates if x is not None]
    return min(known) if known else None


def _ledger_state(spark, sf_dir):
    rows = read_table(spark, sf_dir, "bookings").collect()
    registered = {r.IBAN for r in read_table(spark, sf_dir, "accounts").collect()}
    last, top = {}, {}
    for r in rows:
        last[r.iban] = max(last.get(r.iban, r.date), r.date)
        top[r.iban] = max(top.get(r.iban, r.row_id), r.row_id)
    return rows, registered, last, top


def python_feed_import(spark, sf_dir):
    rows, registered, last, top = _ledger_state(spark, sf_dir)
    votes = _votes(rows, registered)
    start = {i: d - dt.timedelta(days=28) for i, d in last.items()}
    ledger_keys = defaultdict(set)
    for r in rows:
        if r.date >= start[r.iban]:
            ledger_keys[r.iban].add((r.bank_reference or "", r.applicant_iban or "", r.purpose or ""))
    feed = read_table(spark, sf_dir, "feed_records").collect()
    deliveries = defaultdict(list)
    for r in feed:
        deliveries[(r.fetched_at, r.delivery_id)].append(r)
    seen, nxt, out = defaultdict(set), {i: t + 1 for i, t in top.items()}, []
    for key in sorted(deliveries):
        recs = sorted(deliveries[key], key=lambda r: r.seq)
        iban = recs[0].iban
        fetch_start = start.get(iban, dt.date(1970, 1, 1))
        keep = []
        for r in recs:
            k = (r.bank_reference or "", r.applicant_iban or "", r.purpose or "")
            used = r.guessed_entry_date if r.entry_date != r.guessed_entry_date else r.entry_date
            date = _earlier(r.date, used)
            if date < fetch_start:
                continue
            if k in ledger_keys[iban] or k in seen[iban]:
                continue
            keep.append((r, used, date))
        for r in recs:
            seen[iban].add((r.bank_reference or "", r.applicant_iban or "", r.purpose or ""))
        amounts = [_amount(r.amount) or Decimal(0) for r, _, _ in keep]
        for i, (r, used, date) in enumerate(keep):
            row_id = nxt.get(iban, 0)
            nxt[iban] = row_id + 1
            saldo = (r.closing_balance - sum(amounts[i + 1:], Decimal(0))).quantize(CENT)
            applicant, location = _split(r.applicant_name)
            group, category = votes.get(applicant, (None, None)) if applicant is not None else (None, None)
            out.append((iban, row_id, date, used, r.guessed_entry_date, _amount(r.amount), saldo, applicant, location,
                        r.purpose, group, category))
    return sorted(out)


def test_feed_import_matches_python(spark, sf_dir):
    feed = read_table(spark, sf_dir, "feed_records")
    votes = recurrence.category_votes(ledger_scan(spark, sf_dir, ["applicant", "group", "category"]))
    rows = plan_feed_import(spark, feed, read_table(spark, sf_dir, "bookings"), votes).rows
    got = sorted(tuple(r) for r in rows.select(
        "iban", "row_id", "date", "entry_date", "guessed_entry_date", "amount", "saldo", "applicant", "location",
        "purpose", "group", "category").collect())
    assert got == python_feed_import(spark, sf_dir) and len(got) > 0


def test_statement_import_matches_python(spark, sf_dir):
    files_df = read_table(spark, sf_dir, "statement_files")
    votes_df = recurrence.category_votes(ledger_scan(spark, sf_dir, ["applicant", "group", "category"]))
    run = plan_statement_import(spark, files_df, read_table(spark, sf_dir, "bookings"), votes_df)
    got = sorted(tuple(r) for r in run.rows.select(
        "iban", "row_id", "date", "entry_date", "amount", "saldo", "applicant", "location", "purpose", "group",
        "category").collect())

    rows, registered, _, top = _ledger_state(spark, sf_dir)
    votes = _votes(rows, registered)
    ledger_keys = defaultdict(set)
    for r in rows:
        if r.amount is not None:
            ledger_keys[r.iban].add((r.date, r.amount, r.purpose or ""))
    files = sorted(files_df.collect(), key=lambda f: (f.uploaded_at, f.file_id))
    earlier, nxt, want = defaultdict(set), {i: t + 1 for i, t in top.items()}, []
    for f in files:
        parsed = python_parse(f.file_id, bytes(f.content))
        keys, keep = [], []
        for (_, line_no, booking, entry, name, _posting, purpose, saldo, amount) in parsed:
            date = _earlier(booking, entry)
            k = (date, amount, purpose or "")
            keys.append(k)
            if k not in ledger_keys[f.iban] and k not in earlier[f.iban]:
                keep.append((line_no, date, entry, amount, saldo, name, purpose))
        earlier[f.iban].update(keys)
        for line_no, date, entry, amount, saldo, name, purpose in sorted(keep, key=lambda x: -x[0]):
            row_id = nxt.get(f.iban, 0)
            nxt[f.iban] = row_id + 1
            applicant, location = _split(name or "")
            group, category = votes.get(applicant, (None, None))
            want.append((f.iban, row_id, date, entry, amount, saldo, applicant, location, purpose, group, category))
    assert got == sorted(want) and len(got) > 0
