"""Token counts, fill-in-the-middle and hard negatives against plain versions.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldflow.llm import bpe, fill_in_middle, hard_negatives, token_counts

ODD_TEXTS = [None, "", " \t\n", "One\ntwo", "Ünï\n中文\U0001f600 x\n\nlast", "\n", "a\r\nb\n", "x" * 70_000, "it's 9 o'clock.\x85\xa0ΣΑΣ é ́",
             "<|endoftext|> and <|startoftext|>x", "holds <P> itself\nand more", "ab1,中。 " * 30_000, "1" * 40_000, " " * 50_000 + "end"]


def make_docs(spark, texts):
    """The extra columns have names that the operators use inside."""
    return spark.createDataFrame([(k, text, "r", [1], "f") for k, text in enumerate(texts)],
                                 "doc_id long, text string, row string, draws array<int>, count string")


@pytest.fixture(scope="module")
def tokenizer_file():
    return token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))


def test_token_counts_equal_the_library(spark, sf_small, tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "PIECE_CHARS", 50)
    texts = ODD_TEXTS + [row.text for row in spark.read.parquet(os.path.join(sf_small, "documents.parquet")).collect()]
    docs = make_docs(spark, texts)
    counted = token_counts.with_token_counts(docs, tokenizer_file)
    assert counted.columns == [*docs.columns, "n_tokens"]
    library = token_counts._tokenizer(tokenizer_file)
    found = {row.doc_id: row.n_tokens for row in counted.collect()}
    assert found == {k: len(library.encode(text or "", add_special_tokens=False)) for k, text in enumerate(texts)}
    assert token_counts.with_token_counts(docs.limit(0), tokenizer_file).collect() == []


def test_known_words_are_bounded(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 5)
    counter = token_counts.TokenCounter(token_counts._tokenizer(tokenizer_file))
    for words in (["a", "b", "c"], ["c", "d", "e", "f"], [str(k) * 2 for k in range(9)], ["a", "x" * 100]):
        expected = [len(counter.tokenizer.encode(word, add_special_tokens=False)) for word in words]
        assert counter.sizes(words).tolist() == expected and len(counter.known) <= 5


@pytest.mark.parametrize("space", [" ", "\t", "\n", "　"])
def test_very_long_white_space_is_encoded(space):
    library = bpe._encoding(bpe.read_ranks(bpe.ranks_path()))
    for text in (space * 30_000, "a" + space * 30_000, space * 30_000 + "b", f"a,{space * 30_000}\n 9{space * 20_000}!"):
        assert bpe.encode(text, library).tolist() == library.encode_ordinary(text)
    for text in (space * 3_000_000, f"start{space * 3_000_000}end"):
        assert library.decode_bytes(bpe.encode(text, library).tolist()).decode() == text


def rearranged(doc_id, text, pattern, rate=100):
    """The output as stated: units by regular expression, cuts from the hash."""
    text = text or ""
    units = re.findall(pattern, text, re.S)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return len(units), "plain", None, None, text
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("character", ".")])
def test_fill_in_middle(spark, unit, pattern):
    texts = ODD_TEXTS + ["é\nb\U0001f600\n中", "<", "S>\n<", "tail\n<S"] * 25
    docs = make_docs(spark, texts)
    for percent in (100, 60):
        made = fill_in_middle.fill_in_middle(docs, unit=unit, percent=percent)
        assert made.columns == [*docs.columns, "fim"]
        back = made.withColumn("back", fill_in_middle.restored(F.col("fim.text"), F.col("fim.form"))).collect()
        assert len(back) == len(texts) and {row.fim.form for row in back} == {"plain", "psm", "spm"}
        for row in back:
            assert tuple(row.fim) == rearranged(row.doc_id, row.text, pattern, percent)
            assert row.back == (row.text or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0), unit=unit).collect() == []


def test_ambiguous_marks_are_refused(spark):
    for marks in (("<P>", "<P>", "<M>"), ("aba", "x", "y"), ("<P>", "x<P>", "<M>"), ("ab", "bc", "x")):
        with pytest.raises(ValueError):
            fill_in_middle.fill_in_middle(make_docs(spark, []), marks=marks)


def mined(rows, anchors, positives, negatives):
    """Every pair compared, in whole numbers."""
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    found = set()
    for anchor in set(anchors) & set(whole):
        label, query = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, (_, vector) in whole.items() if i != anchor)
        near = [(s, i) for s, i in scores if whole[i][0] == label][:positives]
        for p, positive in near:
            hard = [(s, i) for s, i in scores if whole[i][0] != label and -80 * p <= -100 * s <= -100 * p][:negatives]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("spread, sample", [(0.2, 600), (0.2, 50), (1.0, 600)])
def test_hard_negatives(spark, monkeypatch, spread, sample):
    monkeypatch.setattr(hard_negatives, "LEAF_POINTS", 12)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 9)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(9, 6))
    vectors = centres[rng.integers(0, 9, 800)] + spread * rng.normal(size=(800, 6))
    vectors[100:300] = vectors[100]
    rows = [(k, int(label), vector.tolist()) for k, (label, vector) in enumerate(zip(rng.integers(0, 3, 800), vectors))]
    rows += [(900, None, [1.0] * 6), (910, 1, None), (920, 1, [float("nan")] * 6), (930, 1, [1.0, None]), (940, 1, [0.0] * 6),
             (950, 2, [1.5, 2.0]), (960, 2, []), (970, 7, [1.0] * 6), (980, 1, [-3.0] * 6)]
    table = spark.createDataFrame([*rows, rows[20], rows[30]], "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, positives=4, negatives=3, sample=sample)
    result = [tuple(row) for row in found.collect()]
    expected = mined(rows, range(0, 1000, 10), 4, 3)
    assert len(result) == len(set(result)) and set(result) == expected and len(expected) > 200
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_far_subtrees_are_left_out():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(20, 8)) * 50, 60, axis=0) + rng.normal(size=(1200, 8))
    square = float((vectors * vectors).sum(axis=1).max())
    long = hard_negatives.lengthened(vectors, square)
    tree = hard_negatives.grow(long[rng.permutation(1200)], square)
    leaf = hard_negatives.descend(tree, long)
    anchors = np.column_stack([vectors[::60], np.zeros(20)])
    gaps = hard_negatives.distances(anchors, long)
    most = np.sort(gaps, axis=1)[:, 20]
    met = hard_negatives.reachable(tree, anchors, np.zeros(20), most)
    assert all(met[k, leaf[gaps[k] <= most[k]]].all() for k in range(20))
    assert met.mean() < 0.7
