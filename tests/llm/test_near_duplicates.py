"""Near-duplicate groups against a brute-force comparison of all full shingle sets."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskweave.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component by comparing every pair of rows."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: a large group of uneven near copies, exact copies, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = draw.choices(vocabulary, k=120)
    texts = []
    for _ in range(250):  # 0 to 9 changed words: many pairs of copies lie under the threshold
        copy = list(base)
        for at in draw.sample(range(120), draw.randrange(10)):
            copy[at] = draw.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 90))) for _ in range(150)]
    texts += ["same text Again and again"] * 40 + ["SAME  text again\nand again", None, "", " \n\t", "a", "A", "a b c d", "a b c", "É b c d e f", "é b c d e f"]
    texts.append(" ".join(["long"] * 60_000))
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_equals_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("id", F.lit("other")).withColumn("keys", F.lit(1))
    found = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected(rows)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_empty_and_null_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "one two three four five six"), (3, "one two three four five six"), (3, "one two three four five six"), (4, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [(0, 2, 0, True), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True)]


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    first, second, third = (" ".join(f"{mark}{i}" for i in range(80)) for mark in "abc")
    rows = [(1, first), (1, first), (3, second), (2, second), (3, third), (4, None), (None, "d e f")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {(1, first), (2, second), (3, third), (4, None), (None, "d e f")} and len(kept) == 5
