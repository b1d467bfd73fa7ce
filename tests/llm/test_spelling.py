"""Grouping of spelling variants, against a comparison of all words. All words are made up."""

import re
from collections import Counter

import numpy as np
import pytest

from saldora.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character makes one word of the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain(texts):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(upper) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, out = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        forms[word], out[word] = form, [n, len(others), form, counts.get(form)]
    for word in out:
        root = word
        while forms[root]:
            root = forms[root]
        out[word].append(root)
    return {w: tuple(row) for w, row in out.items()}


@pytest.mark.parametrize("per_turn", [8_000_000, 20])
def test_equals_comparison_of_all_words(spark, monkeypatch, per_turn):
    monkeypatch.setattr(spelling, "FILTER_WORDS", per_turn)
    random = np.random.default_rng(1)
    words = ["window", "straße", "Übermut", "àççéñt", "balloon", "aaaaaa", "letters", "x" * 300]
    for _ in range(120):
        word = list(random.choice(words))
        word[random.integers(len(word))] = random.choice([*"abcé", ""])
        words.append("".join(word))
    texts = [" ".join(np.repeat(w, int(3 * 1.9 ** random.integers(0, 9)))) + ", ABC-" + w.upper() for w in dict.fromkeys(words)]
    texts += [None, "", "日本 window×2 ÷ window", "window " * 5000]
    documents = spark.createDataFrame([(t, k) for k, t in enumerate(texts)], "text string, n int").repartition(3)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(documents).collect()}
    assert got == plain(texts)
    assert max(len(w) for w, row in got.items() if row[2]) > 8 and any(row[2] != row[4] for row in got.values() if row[2])


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
