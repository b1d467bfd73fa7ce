"""The corpus operators on small tables built here, against brute-force versions. All texts and values are made up."""

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from saldora.llm import html, mixing, near_text, packing, pii, quality, search, tokens, urls, vectors

WORDS = "river stone lamp green seven walk under bright paper cloud honest tiny garden metal quiet voice early bread north window".split()
ODD = [None, "", " ", "\n\n", "a", "  two  blanks\tand\ttabs ", "<|endoftext|> x", "é日本😀 ▁x", "x" * 5000, "same words here again now", "same words here again now"]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    texts = ODD + [prose(k, 40 + 13 * k) for k in range(20)]
    texts += [texts[-1] + " end", texts[-1], prose(99, 3000)]
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 4}", 1, "x") for k, t in enumerate(texts)]
    # Columns named like those the operators work with must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, taken string")


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


def test_mix_meets_targets(documents):
    rows = mixing.mix(documents).select("doc.*", "size", "source_size", "target", "taken").toDF(
        "doc_id", "text", "lang", "source", "a", "b", "size", "source_size", "target", "taken").toPandas()
    word = re.compile(r"[^\x20\x09-\x0D]+")
    assert (rows["size"] == rows.text.map(lambda t: len(word.findall(t or "")))).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    by = rows.groupby(rows.source.fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by.taken, by.target, atol=0.51) and np.isclose(by.target.sum(), 1.5 * by["size"].sum())


def test_mixed_documents_keep_columns(documents):
    mixed = mixing.mixed_documents(documents)
    assert mixed.schema == documents.schema
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_prefix_counts_equal_library(spark, documents):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = texts_of(documents)
    rows = tokens.prefix_tokens(documents).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(model.encode(t)) for k, t in known.items()}
    steps, text = next(r.steps for r in rows if r.doc_id == 7), known[7]
    assert [tokens.token_total(steps[:k]) for k in range(len(text) + 1)] == [len(model.encode(text[:k])) for k in range(len(text) + 1)]
    from pyspark.sql import functions as F

    cut = tokens.prefix_tokens(documents).select("doc_id", tokens.longest_prefix("steps", F.lit(10)).alias("n")).collect()
    assert all(len(model.encode(known[r.doc_id][: r.n])) <= 10 for r in cut)


def test_packing_is_a_round_trip(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(t, add_special_tokens=False).ids + [2] for k, t in texts_of(documents).items()}
    rows = packing.pack(documents, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    for r in rows.itertuples():
        assert zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert rows.groupby("doc_id").length.sum().to_dict() == {k: len(v) for k, v in ids.items()}
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) + 1


def brute_groups(ids, linked):
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_copies_equal_brute_force(spark):
    base = prose(1, 120).split()
    texts = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in range(0, 120, 9)] + [" ".join(base)] * 3
    texts += [" ".join(base[:60] + prose(5, 60).split()), None, "", "two words", "two  words", *[prose(k, 80) for k in range(200, 210)]]
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else frozenset() for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1, len(texts)) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    links, low = Counter(x for p in pairs for x in p), brute_groups(range(len(texts)), pairs)
    rows = near_text.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {k: (low[k], links[k]) for k in range(len(texts))}


def test_blocks_of_a_large_group_agree(spark, monkeypatch):
    base = prose(1, 120).split()
    texts = [(k, " ".join([*base[:k], "changed", *base[k + 1 :]])) for k in range(40)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    whole = sorted(near_text.near_copies(frame).collect())
    monkeypatch.setattr(near_text, "BLOCK", 7)
    assert sorted(near_text.near_copies(frame).collect()) == whole


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 16))
    data = [(k, (centres[k % 6] + random.normal(size=16) * 0.25).tolist(), k % 2) for k in range(150)]
    data += [(150, data[3][1], 1), (151, None, 1), (152, [0.0] * 16, 1), (153, [float("nan")] * 16, 1), (154, data[3][1], None), (155, [None] * 16, 0), (156, [], 0)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data[:151]}
    pairs = [(a, b) for a in usable for b in usable if a < b and data[a][2] == data[b][2] and usable[a] @ usable[b] >= 0.93]
    links, low = Counter(x for p in pairs for x in p), brute_groups(range(157), pairs)
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    for block in (1024, 16):
        monkeypatch.setattr(vectors, "BLOCK", block)
        rows = vectors.near_vectors(frame).collect()
        assert {r.vec_id: (r.component_id, r.n_links) for r in rows} == {k: (low[k], links[k]) for k in range(157)}


def test_search_finds_most_neighbours(spark):
    random = np.random.default_rng(4)
    data = random.normal(size=(600, 24))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)] + [(600, None), (620, [0.0] * 24)], "vec_id long, embedding array<double>")
    rows = search.nearest(frame, frame.filter("vec_id % 20 = 0"), k=10).toPandas()
    hits = 0
    for query, found in rows.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(found.vec_id))
        assert found.sort_values("rank").score.is_monotonic_decreasing and len(found) == 10
    assert hits / len(rows) >= 0.9 and rows.query_id.nunique() == 30
    assert search.nearest(frame.limit(0), frame, k=3).count() == 0


def test_one_short_vector_does_not_set_the_length(spark):
    from pyspark.sql import functions as F

    short = spark.range(30).orderBy(F.xxhash64(F.lit("sample"), "id")).first()[0]
    rows = [(k, [1.0, float(k)][: 1 if k == short else 2]) for k in range(30)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r.query_id for r in search.nearest(frame, frame, k=3).collect()} == set(range(30)) - {short}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    pages = ["https://A.Example.ORG/en/17?x=/de/", "http://b.com/de/x", "http://b.com/DE/x", "http://com.org", None, "no url", "http://notexample.org/en/1#a"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    got = {r.page_id: tuple(r[1:]) for r in urls.judge_urls(frame, rules).collect()}
    assert got == {
        0: ("a.example.org", "/en/17", "example.org/en/1", "block"), 1: ("b.com", "/de/x", "com/de/", "block"), 2: ("b.com", "/DE/x", None, "allow"),
        3: ("com.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("notexample.org", "/en/1", "org/", "allow"),
    }


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(4000).selectExpr("concat('k', id) key")
    listed = universe.filter("hash(key) % 5 = 0")
    cascade = urls.build_cascade(listed, universe, bits_per_key=4, hashes=2)
    from pyspark.sql import functions as F

    assert len(cascade.levels) > 2
    assert universe.filter(cascade.member(F.col("key")) != F.expr("hash(key) % 5 = 0")).count() == 0


def test_page_text(spark):
    page = ('<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">Accept</div><div class="post-12"><h1>Head &amp; line</h1>'
            '<p>First <b>bold</b>ly\n said.<p>Second<br>line<form>Name</form><script>var a="</p>";</script><ul><li>One<li>Two</ul></div>'
            '<div class="comments"><p>Reader says something long enough to count.</p></div><footer>End</footer></body></html>')
    frame = spark.createDataFrame([(1, "http://a.b/1", page), (2, None, None), (3, "x", ""), (4, "http://a.b/2", "plain text only"), (5, "http://a.b/3", page)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_text(frame).collect()}
    assert got[1] == got[5] == "Head & line First boldly said. Second line One Two"
    assert got[2] == got[3] == "" and got[4] == "plain text only"


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap">{}</div>', '<div class="site has-sidebar">{}</div>', '<div class="sidebar">{}</div>', '<form action="/">{}</form>', '<span class="widget">{}</span>',
])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_marked_containers_keep_the_main_text(around, tag):
    said = prose(5, 60)
    page = around.format(f'<div class="main-menu">Start</div><{tag}><p>{said}</p><form>Your name</form></{tag}><div class="cookie-notice">Accept</div>')
    parsed = html.Blocks(f"<html><body>{page}<div>Imprint</div></body></html>")
    assert html.text_below(parsed, html.best_path(parsed)) == said


def test_long_comments_are_not_the_main_text():
    said = prose(5, 60)
    page = html.Blocks(f'<body><div class="post"><p>{said}</p></div><div id="comments"><article class="comment-body"><p>{prose(6, 600)}</p></article></div></body>')
    assert html.text_below(page, html.best_path(page)) == said


@pytest.mark.parametrize("wrap", ["{}", '<div class="inner">{}</div>'])
def test_headline_and_lead_beside_the_text_are_kept(spark, wrap):
    def page(k):
        head, lead, body = prose(k, 8), prose(k + 10, 40), prose(k + 20, 900)
        inner = wrap.format(f'<div class="entry-content"><p>{body}</p></div>')
        return f"{head} {lead} {body}", (f'<body><div class="site"><div class="post"><h1>{head}</h1><p>{lead}</p>{inner}<div class="share">Share this</div></div>'
                                         '<div class="sidebar">About us</div></div><div>Imprint</div></body>')

    pages = {k: page(k) for k in range(3)}
    frame = spark.createDataFrame([(k, f"http://a.b/{k}", text) for k, (_, text) in pages.items()], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html.extract_text(frame).collect()} == {k: said for k, (said, _) in pages.items()}


def test_pseudonyms(spark):
    texts = ["Call +1 (974) 555-3436.", "card 4111 1111 1111 1111, again 4111111111111111", "4111111111111112 and 12.5 stay", "a.b@mail.example.com", "10.0.200.7",
             "born 1980-02-29, not 1980-02-30", "DE89 3704 0044 0532 0130 00", None, "", "no data"]
    got = [r.text for r in pii.without_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), key="k").collect()]
    assert got[2] == texts[2] and got[7:] == texts[7:]
    assert all(a != b and re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) for a, b in zip(texts[:2] + texts[3:4], got[:2] + got[3:4]))
    spaced, joined = re.findall(r"\d[\d ]+\d", got[1])
    assert spaced.replace(" ", "") == joined and sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(joined[::-1])) % 10 == 0
    account = got[6].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and got[6][:2] == "DE"
    assert got[5].endswith("not 1980-02-30") and got[5] != texts[5] and all(int(n) < 256 for n in got[4].split("."))


def test_numbers_followed_by_words_and_numbers(spark):
    # Published sample numbers and made-up ones; the part in brackets is personal.
    texts = ["[AT61 1904 3002 3457 3201] BIC X", "[BE68 5390 0754 7034] EUR 20", "[4111 1111 1111 1111] 123", "[4111111111111111] 12/27", "no 12345 [4111 1111 1111 1111]",
             "[4111 1111 1111 1111] [5500-0000-0000-0004] 7", "[4111 1111 1111 1111] [2024-05-17]", "[555-123-4567] [555-123-4568]", "4111 1111 1111 1112 123", "[4111 1111 1111 1111] 12th",
             "1 " * 5000 + "x"]
    plain = [re.sub(r"[\[\]]", "", t) for t in texts]
    got = [r.text for r in pii.without_personal_data(spark.createDataFrame([(t,) for t in plain], "text string"), key="k").collect()]
    for text, new in zip(texts, got):
        kept = re.split(r"\[.*?\]", text)
        found = re.fullmatch("(.+)".join(map(re.escape, kept)), new)
        assert found and all(a != b and re.sub(r"\w", "x", a) == re.sub(r"\w", "x", b) for a, b in zip(re.findall(r"\[(.*?)\]", text), found.groups())), (text[:80], new[:80])


def test_dates_with_the_day_first(spark):
    days = [f"{d:02}/{m:02}/1987" for m in range(1, 13) for d in range(1, 29)]
    texts = [*days, "31/02/1987", "12/25/1987", "25.12.1987", "1987-12-25"]
    got = [r.text for r in pii.without_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), key="k").collect()]
    assert got[len(days)] == "31/02/1987" and len(set(got)) == len(texts)
    assert all(a != b and re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for k, (a, b) in enumerate(zip(texts, got)) if k != len(days))
    assert all((int(a[:2]) > 12) == (int(b[:2]) > 12) for a, b in zip(days, got))


def test_permutation_is_one_to_one(spark):
    from pyspark.sql import functions as F

    codes = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("a")).select(pii.permute_text(F.col("a"), "k").alias("b"))
    assert codes.distinct().count() == 10_000


def test_quality_scores(spark):
    good = [(k, "\n".join(prose(100 * k + j, 12).capitalize() + "." for j in range(4))) for k in range(60)]
    bad = [(100 + k, "\n".join(" ".join(w + "###" for w in prose(7000 + 100 * k + j, 12).split()) for j in range(4))) for k in range(60)]
    frame = spark.createDataFrame([*good, *bad, (200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 100)) for k, _ in good + bad] + [(200, None)], "doc_id long, quality int")
    rows = quality.score_quality(frame, labels).select("doc.doc_id", "score", "predicted").collect()
    assert all(r.predicted == int(r.doc_id < 100) for r in rows if r.doc_id < 200)
    assert [r.score for r in rows if r.doc_id >= 200] == [0.5, 0.5]
    assert {r.score for r in quality.score_quality(frame, labels.limit(0)).collect()} == {0.5}


def test_deeply_nested_page_takes_linear_time():
    """Ten thousand open elements of each kind; the text is that of a shallow page."""
    for page in ("<div>x " * 10000, "<font>x " * 10000, "<font>" + "<div>x</font>" * 10000):
        start = time.process_time()
        blocks = html.Blocks(page)
        text = html.text_below(blocks, html.best_path(blocks))
        assert set(text.split()) == {"x"} and time.process_time() - start < 2


def test_social_security_pseudonyms_can_be_given_out(spark):
    """Made-up numbers: all pseudonyms are valid and distinct, equal with one key and others with another."""
    from pyspark.sql import functions as F

    numbers = spark.range(2000).select(F.format_string("%03d-%02d-%04d", 1 + F.col("id") % 665, 1 + F.col("id") % 99, 1 + F.col("id")).alias("text"))
    new = [r.text for r in pii.without_personal_data(numbers, "a secret of this test").collect()]
    assert len(set(new)) == 2000 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new)
    spark.conf.set(pii.KEY_SETTING, "a secret of this test")
    assert [r.text for r in pii.without_personal_data(numbers).collect()] == new
    spark.conf.unset(pii.KEY_SETTING)
    assert [r.text for r in pii.without_personal_data(numbers).collect()] != new


def test_words_and_punctuation_are_stored_apart():
    """Ids equal the library's for words with endings, also when the store is renewed again and again."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder, random = Tokenizer.from_file(path), packing.Encoder(path), np.random.default_rng(4)
    assert encoder.apart
    pieces = ["river", "Stone", "é", "x1", "don't", "'s", "日本", "²", "a.b", "...", "?!", ",", ".", ";", '"', "-", "\n", " ", " ", " "]
    for turn in range(60):
        texts = ["".join(random.choice(pieces, 50)) for _ in range(20)]
        if turn % 7 == 6:
            encoder.words, encoder.older = {}, encoder.words
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_mix_targets_follow_weights(spark):
    """Targets against a plain reckoning: shares by weight 5, 2, 1, 5, ..., none above twice a source's words."""
    sizes = {"a": 900, "b": 40, "c": 700, "d": 10, None: 300}
    rows = [(n, "w " * (size // 10), source) for n, (source, size) in enumerate((s, z) for s, z in sizes.items() for _ in range(10))]
    got = {r.source: r.target for r in mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc.source", "target").distinct().collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    want, left, total = {}, set(sizes), 1.5 * sum(sizes.values())
    while left:
        share = {s: total * weights[s] / sum(weights[o] for o in left) for s in left}
        full = {s for s in left if share[s] > 2 * sizes[s]}
        want |= {s: 2 * sizes[s] if full else share[s] for s in full or left}
        total -= sum(want[s] for s in full)
        left = left - full if full else set()
    assert got == pytest.approx(want)


def test_texts_that_repeat_a_doc_id_are_told_apart(spark):
    """The second text of id 1 has a near copy, the first has none."""
    one, two = prose(501, 200), prose(502, 200)
    rows = [(1, one), (1, two), (5, two + " end"), (7, prose(503, 200)), (7, prose(503, 200))]
    found = near_text.near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.class_id, r.n_links, r.kept) for r in found.collect()) == [(1, 1, 0, True), (1, 1, 1, True), (5, 1, 1, False), (7, 7, 1, True), (7, 7, 1, True)]


def test_pipeline_stages(spark, tmp_path):
    """Stages that filter return the columns of their input, drop what they should, and take an empty table."""
    import corpus_pipeline

    good, bad = "A clear sentence about rivers and towns. " * 12, "click here !!! buy now $$$ >>> free free free\n" * 12
    rows = [(k, f"{prose(k, 60)}. {good}" if k % 2 else bad + str(k), "en", "s") for k in range(60)] + [(100, f"{prose(1, 60)}. {good}", "en", "s")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(k, k % 2, 0) for k in range(60)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, documents, str(tmp_path))
    assert kept.schema == documents.schema and {r.doc_id for r in kept.collect()} == {*range(1, 60, 2), 100}
    single = corpus_pipeline.drop_copies(spark, kept, str(tmp_path))
    assert single.schema == documents.schema and len({r.text for r in single.collect()}) == single.count() < kept.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
