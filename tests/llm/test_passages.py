"""Removal of passages that earlier documents have, against a plain version. All texts are made up."""

import numpy as np
import pytest

from saldora.llm import passages


def plain(rows, window):
    """Each row's words, how many go, and the rest, window by window."""
    first = {}
    texts = [(k, (t or "").encode().split()) for k, t in rows]
    for k, words in texts:
        for i in range(len(words) - window + 1) if k is not None else ():
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, k), k)
    for k, words in texts:
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1) if k is not None else ():
            gone[i : i + window] |= first[tuple(words[i : i + window])] < k
        yield k, len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode()


@pytest.mark.parametrize("window,slice_bytes", [(13, 4_000_000), (13, 300), (5, 1000), (1, 1000)])
def test_equals_plain_version(spark, monkeypatch, window, slice_bytes):
    monkeypatch.setattr(passages, "SLICE", slice_bytes)
    random = np.random.default_rng(window)
    pieces = [" ".join(random.choice([f"w{k}" for k in range(40)], n)) for n in random.integers(3, 40, 30)]
    rows = [(k, "  ".join(random.choice(pieces, random.integers(0, 9)))) for k in random.permutation(60).tolist()]
    rows += [(70, None), (71, ""), (72, " \n\t "), (73, "a b c d\x1ce " * 9), (74, "a b c d\x1ce " * 7), (75, "la " * 3000), (76, "la " * 20)]
    rows += [(None, rows[0][1] + " end"), rows[3], (rows[4][0], pieces[0] + " and another text of this id " + pieces[1]), (2000, rows[5][1])]
    documents = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, hash string, place int").repartition(5)
    got = sorted((r.doc_id or -1, r.n_words, r.n_removed, r.text) for r in passages.without_repeats(documents, window).collect())
    assert got == sorted((k or -1, *rest) for k, *rest in plain(rows, window))


def test_covers_bring_any_two_places_together():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
