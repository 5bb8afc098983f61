"""Exact, near and substring deduplication against brute-force versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldflow.llm import exact_dedup, near_dedup, substring_dedup
from fieldflow.llm.components import connected_components
from tests.compare import compare

DOCS = "doc_id long, text string, digest string, body string"
WORDS = [f"w{k}" for k in range(60)]


def make_docs(spark, rows):
    """Extra columns carry the names that the operators use inside."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    """Prose with edits, copies, shared passages, and odd rows."""
    rng = random.Random(3)
    passage = " ".join(rng.choices(WORDS, k=50))
    texts = []
    for _ in range(40):
        base = rng.choices(WORDS, k=rng.randint(30, 120))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append("\n ".join(copy))
    texts += [f"start {k} {passage} end {k}" for k in range(5)] + ["loop " * 90]
    texts += [None, "", " \t\n", "One", "one", "two words", "Two  Words", "a b", "a b", "x" * 70_000]
    return list(enumerate(texts)) + [(3, texts[3])]


def test_exact_copies(spark, rows):
    marked = exact_dedup.mark_copies(make_docs(spark, rows)).collect()
    bodies = {i: re.sub(r"[\x20\x09-\x0D]", "", text or "") for i, text in rows}
    length = {i: len(text or "") for i, text in rows}
    sizes = Counter(bodies[i] for i, _ in rows)
    assert len(marked) == len(rows)
    for row in marked:
        same = [i for i, body in bodies.items() if body == bodies[row.doc_id]]
        assert row.keep_id == min(same, key=lambda i: (-length[i], i))
        assert row.group_size == sizes[bodies[row.doc_id]]
        assert row.text_sha256 == hashlib.sha256(bodies[row.doc_id].encode()).hexdigest()
    assert sum(row.kept for row in marked) == len(sizes)
    kept = exact_dedup.drop_copies(make_docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "body"]
    assert sorted(row.doc_id for row in kept.collect()) == sorted({row.keep_id for row in marked})


def test_members_of_one_text_stay_spread(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PARTITIONS_PER_SALT", 1)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    docs = spark.range(0, 160, 1, 16).selectExpr("id AS doc_id", "'same text' AS text")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        marked = exact_dedup.mark_copies(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(marked) == 160 and {(row.keep_id, row.group_size) for row in marked} == {(0, 160)}
    assert len({row.task for row in marked}) > 2


def test_copies_are_dropped_before_the_shuffle(spark):
    docs = spark.range(0, 90, 1, 3).selectExpr("id AS doc_id", "'same text' AS text")
    kept = exact_dedup.drop_copies(docs)
    assert [row.doc_id for row in kept.collect()] == [0]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    first = plan.splitlines()[::-1]
    assert "partial_min_by" in next(line for line in first if "Aggregate" in line or "Window" in line or "Exchange" in line)


def test_exact_copies_match_sql(spark, sf_small):
    ok, why = compare(exact_dedup.exact_duplicates(spark, sf_small), exact_dedup.EXACT_DUPLICATES_SQL, sf_small)
    assert ok, why


def near_components(rows, length, percent):
    def words(text):
        return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()

    sets = {}
    for i, text in rows:
        found = words(text)
        sets[i] = {tuple(found[k:k + length]) for k in range(max(len(found) - length + 1, 1))} if found else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if at == old else at for i, at in label.items()}
    return label, sets


@pytest.mark.parametrize("length, percent, block", [(5, 80, 1000), (3, 85, 3)])
def test_near_duplicates(spark, rows, monkeypatch, length, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    label, sets = near_components(rows, length, percent)
    found = near_dedup.near_duplicates(make_docs(spark, rows), length, percent).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: row.component_id for row in found} == label
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(s) for i, s in sets.items()}
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_chained_texts_are_compared_in_their_buckets(spark, monkeypatch):
    """Each text shares half of its words with the next one."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 50)
    chain = [" ".join(f"c{k // 9 if k % 9 else k}" for k in range(n * 12, n * 12 + 40)) for n in range(3_000)]
    rows = list(enumerate(chain)) + [(9_000, chain[5] + " end"), (9_001, chain[1_700])]
    docs = make_docs(spark, rows)
    sketches = near_dedup.sketch_documents(docs.select("doc_id", "text"), 1)
    classes = sketches.select(F.col("doc_id").alias("id"), "n_shingles", "buckets").filter("id <> 9001")
    copies = near_dedup._candidate_groups(classes).select("id", F.inline("places")).agg(F.sum("blocks"), F.count_distinct("id")).first()
    assert copies[1] > 500 and copies[0] < 12 * copies[1]
    found = {row.doc_id: row.component_id for row in near_dedup.near_duplicates(docs, 1, 95).collect()}
    label, _ = near_components([row for row in rows if row[0] < 40 or row[0] > 8_999 or 1_690 < row[0] < 1_710], 1, 95)
    assert {i: found[i] for i in label} == label


def test_near_duplicates_keep_rows_without_id(spark):
    docs = make_docs(spark, [(None, "same text here"), (None, "same text here"), (1, "same text here"), (2, "same text here")])
    assert sorted((row.doc_id is None, row.doc_id) for row in near_dedup.drop_near_duplicates(docs).collect()
                  if row.doc_id) == [(False, 1)]
    assert near_dedup.drop_near_duplicates(docs).count() == 3


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(50, 50), (60, 61), (61, 60)]
    found = {row.id: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 30)} | {60: 60, 61: 60}


@pytest.mark.parametrize("home_chars", [4_000_000, 3_000])
def test_repeated_passages(spark, rows, monkeypatch, home_chars):
    monkeypatch.setattr(substring_dedup, "HOME_CHARS", home_chars)
    monkeypatch.setattr(substring_dedup, "BLOCK_CHARS", home_chars * 2)
    texts = [(text or "").encode().split() for _, text in rows]
    starts = Counter(tuple(words[k:k + 35]) for words in texts for k in range(len(words) - 34))
    expected = []
    for (i, _), words in zip(rows, texts):
        gone = {at for k in range(len(words) - 34) if starts[tuple(words[k:k + 35])] > 1 for at in range(k, k + 35)}
        expected.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    found = [tuple(row) for row in substring_dedup.remove_repeats(make_docs(spark, rows)).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(row[2] for row in found) > 500


def test_short_windows_are_refused(spark):
    with pytest.raises(ValueError):
        substring_dedup.remove_repeats(make_docs(spark, []), window=20)


def test_empty_tables(spark):
    empty = make_docs(spark, [])
    for result in (exact_dedup.mark_copies(empty), exact_dedup.drop_copies(empty), near_dedup.near_duplicates(empty),
                   near_dedup.drop_near_duplicates(empty), substring_dedup.remove_repeats(empty)):
        assert result.collect() == []


def test_same_result_over_a_whole_table(spark, sf_mid):
    """Copies found exactly are near duplicates too."""
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text")
    near = {row.doc_id: row.component_id for row in near_dedup.near_duplicates(docs).collect()}
    words = {row.doc_id: (row.text or "").lower().split() for row in docs.collect()}
    groups = {}
    for i, found in words.items():
        if found:
            groups.setdefault(tuple(found), set()).add(near[i])
    assert all(len(components) == 1 for components in groups.values())
