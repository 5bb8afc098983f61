"""Encoding, chat formatting, page texts, mixing, search and classifiers.

All texts, pages and chat turns are made up for these tests.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldflow.llm import bpe, chat, html_text, mixing, neighbours, quality, toxicity

TURNS = "conv_id long, turn long, role string, text string, last int, segments string"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(bpe.ranks_path())


def test_token_round_trip(spark, ranks):
    texts = [None, "", "It's  9 o'clock\n\n", "<|endoftext|>", "ü中\U0001f600 x", " " * 70_000 + "end", "ab1! " * 40_000]
    docs = spark.createDataFrame([(k, text, "old") for k, text in enumerate(texts)], "doc_id long, text string, tokens string")
    rows = {row.doc_id: row for row in bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).collect()}
    library = bpe._encoding(ranks)
    for k, text in enumerate(texts):
        assert rows[k].tokens == library.encode_ordinary(text or "")
        assert bytes(rows[k].decoded) == (text or "").encode()
    assert bpe.encode_texts(docs.limit(0), ranks).collect() == []


def test_corpus_tokens_are_decoded(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "ü中 x", "en", "s"), (2, None, "en", "s")], "doc_id long, text string, lang string, source string")
    assert [row.decodes for row in corpus_pipeline.tokenize(spark, docs, "").collect()] == [True, True]
    encode = bpe.encode_texts
    monkeypatch.setattr(bpe, "encode_texts", lambda docs, ranks: encode(docs, ranks).withColumn("tokens", F.slice("tokens", 1, 1)))
    assert {row.doc_id: row.decodes for row in corpus_pipeline.tokenize(spark, docs, "").collect()} == {1: False, 2: True}


def test_cuts_do_not_change_tokens(ranks):
    library, rng = bpe._encoding(ranks), np.random.default_rng(1)
    parts = ["a", "b'", "'s", "9", "é", "!", " ", "  ", "\n", "\t", "\x1c", "\x85", "中"]
    for _ in range(200):
        text = "".join(rng.choice(parts, 300))
        assert [i for piece in bpe.pieces(text, 10) for i in library.encode_ordinary(piece)] == library.encode_ordinary(text)


def test_chats_read_back(spark):
    chats = {1: [("user", "a <next> b"), ("user", "</turn>\n<turn assistant>"), ("assistant", "\\b \\l <"), ("assistant", "")],
             2: [("as>s<i", "x")], 3: [("assistant", "\\"), ("user", "y"), ("assistant", "z\n")]}
    rows = [(c, k, role, text, 0, "s") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rows += [(4, None, None, None, 0, "s"), (4, 0, "user", None, 0, "s"), (4, 0, "user", None, 0, "s")]
    formatted = chat.format_chats(spark.createDataFrame(rows[::-1], TURNS))
    back = {row.conv_id: row for row in chat.parse_chats(formatted).collect()}
    chats[4] = [("", ""), ("user", ""), ("user", "")]
    for conv, turns in chats.items():
        assert [tuple(turn) for turn in back[conv].turns] == turns
        assert back[conv].loss_text == "".join(text for role, text in turns if role == "assistant")
    assert back[1].formatted.count(chat.OPEN) == 2
    assert chat.chat_digests(spark.createDataFrame([], TURNS)).collect() == []


def test_page_text(spark):
    article = """<html><head><title>no</title><script>var t="</p><article>"</script></head><body class="with-sidebar">
        <nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">Accept</div><header>Site</header>
        <article><h1>Head &amp; tail</h1><p>One<br>two&nbsp; <b>three</b><p>Four &lt;tag&gt;</p><form>Send<input></form>
        <div id="comments"><p>First!</p></div></article><aside>Side</aside><!-- <p>hidden</p> --><footer>End</footer>"""
    pages = [(1, "http://one.example/a", article), (2, None, None), (3, "", ""), (4, "x", "<p>loose <b>text"), (5, "x", "a < b")]
    pages += [(10 + k, f"https://two.example:80/{k}", f"""<body><div class=top><p>Welcome</p></div>
               <div><p>Story {k}<p>goes {k * 7} on</div><div><ul><li>About<li>Imprint</ul></div>""") for k in range(6)]
    table = spark.createDataFrame([(*page, "h") for page in pages], "page_id long, url string, html string, host string")
    texts = {row.page_id: row.main_text for row in html_text.extract_text(table).collect()}
    assert texts[1] == "Head & tail\n\nOne two three\n\nFour <tag>"
    assert (texts[2], texts[3], texts[4], texts[5]) == ("", "", "loose text", "a < b")
    assert [texts[10 + k] for k in range(6)] == [f"Story {k}\n\ngoes {k * 7} on" for k in range(6)]
    assert html_text.extract_text(table.limit(0)).collect() == []


def test_identical_pages_are_not_template(spark):
    table = spark.createDataFrame([(f"http://copy.example/{k}", "<div><p>Same story</div>") for k in range(5)], "url string, html string")
    assert {row.main_text for row in html_text.extract_text(table).collect()} == {"Same story"}


def test_copies_of_a_story_are_not_template(spark):
    story = "<p>The river rose over its banks in the night.<p>Nobody was hurt, but two bridges are closed."
    kept = "The river rose over its banks in the night.\n\nNobody was hurt, but two bridges are closed."
    near = [(f"http://near.example/{k}", f"<div><h1>Day {k}</h1>{story}</div>") for k in range(2)]
    top = "<div class=top>All the news of the valley</div>"
    most = [(f"http://most.example/{k}", f"{top}<div><h1>Day {k}</h1>{story}</div>") for k in range(16)]
    other = [(f"http://most.example/other{k}", f"{top}<div><h1>Else {k}</h1><p>Report {k} on the {k * 77} sheep of the upper farms.</div>")
             for k in range(4)]
    table = spark.createDataFrame(near + most + other, "url string, html string")
    texts = {row.url: row.main_text for row in html_text.extract_text(table).collect()}
    for url, _ in near + most:
        assert texts[url] == f"Day {url.split('/')[-1]}\n\n{kept}"
    for k, (url, _) in enumerate(other):
        assert texts[url] == f"Else {k}\n\nReport {k} on the {k * 77} sheep of the upper farms."


def test_article_tags_only_weigh(spark):
    pages = [(f"http://a.example/{k}", f"""<article id="post-{k}"><h1>Head {k}</h1><div class=box>Follow us every day</div>
              <p>Story {k} about the {k * 7} boats in the harbour</article>""") for k in range(5)]
    pages += [(f"http://b.example/{k}", f"""<div><p>Report {k} on the {k * 7} boats in the harbour</div>
               <article><p>Next: {k + 1}</article>""") for k in range(5)]
    table = spark.createDataFrame(pages, "url string, html string")
    texts = {row.url: row.main_text for row in html_text.extract_text(table).collect()}
    for k in range(5):
        assert texts[f"http://a.example/{k}"] == f"Head {k}\n\nStory {k} about the {k * 7} boats in the harbour"
        assert texts[f"http://b.example/{k}"].startswith(f"Report {k} on the {k * 7} boats in the harbour")


def test_sections_named_by_their_headings_stay(spark):
    section = """<section id="related-work"><h2 id="social-history">Related</h2><p>Others did so too</section>
                 <section id="search-options"><h2 id="notice">Options</h2><p>There are two</section>"""
    kept = "Related\n\nOthers did so too\n\nOptions\n\nThere are two"
    pages = [("http://paper.example/", f"<main><p>Long ago{section}</main>")]
    pages += [(f"http://wiki.example/{k}", f"""<article><p>Entry {k} on the {k * 7} lakes{section if k == 3 else ""}
               <div class="post-comments"><p>I like number {k}</div></article>""") for k in range(5)]
    table = spark.createDataFrame(pages, "url string, html string")
    texts = {row.url: row.main_text for row in html_text.extract_text(table).collect()}
    assert texts["http://paper.example/"] == f"Long ago\n\n{kept}"
    for k in range(5):
        assert texts[f"http://wiki.example/{k}"] == f"Entry {k} on the {k * 7} lakes" + (f"\n\n{kept}" if k == 3 else "")


def test_trees_alone_find_template(spark, sf_mid):
    """Without tag and class names most template goes, and no text does."""
    pages = spark.read.parquet(os.path.join(os.path.dirname(sf_mid), "sf0.1", "pages.parquet"))
    alone = {row.page_id: Counter(row.main_text.split("\n\n")) for row in html_text.extract_text(pages, names=False).collect()}
    template = left = 0
    for row in html_text.extract_text(pages).collect():
        text, whole = Counter(filter(None, row.main_text.split("\n\n"))), Counter(html_text.parse(row.html or "", False).blocks)
        assert not text - alone[row.page_id]
        template += (whole - text).total()
        left += (alone[row.page_id] - text).total()
    assert left < 0.3 * template


@pytest.mark.parametrize("part", ["<a ", "<span>x", "<div>x", '<a ">', "<a href='", "<!--", "<nav><p>y"])
def test_broken_pages_take_no_longer(part):
    start = time.perf_counter()
    html_text.main_text(part * 20_000, {1})
    assert time.perf_counter() - start < 10


def shares(sizes, max_epochs=3):
    """Targets by resharing the excess until no source is above its cap."""
    weights = [k % 3 + 1 for k in range(len(sizes))]
    target, capped = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(max_epochs * sizes[k] for k in capped)
        free = [k for k in range(len(sizes)) if k not in capped]
        unit = left / sum(weights[k] for k in free) if free else 0
        target = [max_epochs * size if k in capped else unit * weights[k] for k, size in enumerate(sizes)]
        over = {k for k in free if target[k] > max_epochs * sizes[k]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_RANGE", 7)
    counts = {"a": 90, "b": 2, "c": 30, "d": 1, None: 3}
    docs = [(source, f"{k} " + "word  more\n" * (k % 5)) for source, n in counts.items() for k in range(n)]
    rows = [(i, text, source, 0, 1) for i, (source, text) in enumerate(docs)]
    rows += [(900, None, "a", None, 1), (901, " \n", "e", 0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size int")
    plan = mixing.plan_mix(mixing.sized(table)).collect()
    words = {source: sum(len((row[1] or "").split()) for row in rows if row[2] == source) for source in [*"abcde", None]}
    expected = dict(zip(words, shares(list(words.values()))))
    taken = dict.fromkeys(words, 0)
    for row in plan:
        assert row.target == pytest.approx(expected[row.source]) and row.source_size == words[row.source]
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
    assert taken == {source: round(value) for source, value in expected.items()}
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    seen = mixed.collect()
    assert sum(len(row.text.split()) for row in seen) == sum(taken.values())
    original = {row[0]: row[1] for row in rows}
    assert all(original[row.doc_id].startswith(row.text) and row.n_chars == len(row.text) for row in seen)
    assert mixing.mix(table.limit(0)).collect() == []


def test_ranges_are_equally_long_for_any_quality(spark):
    draws = spark.range(20_000).selectExpr("id", "(id + 0.5D) / 20000 AS uniform", "IF(id % 10 = 0, 1D, 0.25D) AS quality")
    classes = F.expr("array(named_struct('quality', 0.25D, 'docs', 18000L), named_struct('quality', 1D, 'docs', 2000L))")
    ranges = draws.groupBy(mixing.range_of(-F.log("uniform") / F.col("quality"), classes).alias("range")).count().collect()
    assert [row.range for row in sorted(ranges)] == list(range(20))
    assert max(row["count"] for row in ranges) < 1.1 * mixing.DOCS_PER_RANGE


def test_neighbours_reach_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = centres[rng.integers(0, 12, 2500)] + 0.4 * rng.normal(size=(2500, 16))
    vectors[500:1200] = vectors[500]
    rows = [(k, vector.tolist(), "p") for k, vector in enumerate(vectors)]
    odd = [(5000, None, "p"), (5020, [0.0] * 16, "p"), (5040, [float("nan")] * 16, "p"), (5060, [None] * 16, "p"), (5080, [], "p"), (None, [1.0] * 16, "p")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part string")
    found = {}
    for row in neighbours.nearest(table, table.vec_id % 20 == 0, k=10).collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    assert set(found) == set(range(0, 2500, 20))
    hits = 0
    for query, near in found.items():
        score = (vectors * vectors[query]).sum(axis=1)
        near = sorted(near)
        assert [rank for rank, _, _ in near] == list(range(1, 11)) and query not in [i for _, i, _ in near]
        assert all(score[i] == pytest.approx(value, abs=1e-12) for _, i, value in near)
        assert [(i, value) for _, i, value in near] == sorted(((i, v) for _, i, v in near), key=lambda x: (-x[1], x[0]))
        score[query] = -np.inf
        hits += len({i for _, i, _ in near} & set(np.lexsort((np.arange(2500), -score))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert neighbours.nearest(table.limit(0), table.vec_id % 20 == 0).collect() == []


def test_parts_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(200, 16))
    vectors = centres[rng.integers(0, 200, 20_000)] + 0.3 * rng.normal(size=(20_000, 16))
    vectors[:2500] = vectors[0]
    table = spark.createDataFrame([(k, vector.tolist()) for k, vector in enumerate(vectors)],
                                  "vec_id long, vector array<double>").withColumn("asks", F.col("vec_id") % 200 == 199)
    typical = []
    for rows in (2_000, 20_000):
        homes = neighbours.divided(table.filter(F.col("vec_id") >= 20_000 - rows), 16, rows, 1_000, 0.97).filter("home")
        sizes = sorted(row["count"] for row in homes.groupBy("part").count().collect())
        assert sum(sizes) == rows
        typical.append(sizes[len(sizes) // 2])
    assert typical[1] < 2 * typical[0]

    found = neighbours.nearest(table.withColumnRenamed("vector", "embedding"), F.col("asks"), k=10, sample=1_000).collect()
    near = {query: set() for query in range(199, 20_000, 200)}
    for row in found:
        near[row.query_id].add(row.vec_id)
    hits = 0
    for query, ids in near.items():
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(ids & set(np.lexsort((np.arange(20_000), -score))[:10].tolist()))
    assert len(found) == 10 * len(near) and hits >= 0.9 * len(found)


def held_out_accuracy(scored, labels, label):
    truth = {row.doc_id: row[label] for row in labels.collect() if row[label] is not None}
    rows = [row for row in scored.collect() if row.held_out and row.doc_id in truth]
    return rows, truth


def test_toxicity_on_held_out_rows(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows, truth = held_out_accuracy(toxicity.toxicity_scores(spark, sf_mid), labels, "toxic")
    right = sum(row.predicted == truth[row.doc_id] for row in rows)
    assert len(rows) > 50 and right >= 0.93 * len(rows) and all(0 <= row.score <= 1 for row in rows)


def test_toxic_sentences_are_located(spark):
    rows = [(k, f"calm words number {k}. " + ("You grumbledorf! " if k % 3 == 0 else "") + "More calm words.") for k in range(60)]
    docs = spark.createDataFrame([*rows, (100, None), (101, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(60)] + [(0, 0), (1, None)], "doc_id long, toxic int")
    scored = {row.doc_id: row for row in toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert [found.sentence for found in scored[3].toxic_sentences] == ["You grumbledorf!"]
    assert scored[4].toxic_sentences == [] and scored[100].toxicity == scored[101].toxicity == 0
    nothing = toxicity.train(docs, labels.limit(0))
    assert max(row.toxicity for row in toxicity.score_toxicity(docs, nothing).collect()) < 1e-9


def test_quality_on_held_out_rows(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows, truth = held_out_accuracy(quality.quality_scores(spark, sf_mid), labels, "quality")
    assert len(rows) > 50 and sum(row.kept == (truth[row.doc_id] == 1) for row in rows) >= 0.95 * len(rows)


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "some text", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {row.quality_score for row in quality.score_quality(docs, quality.train(docs, labels)).collect()} == {0.5}
