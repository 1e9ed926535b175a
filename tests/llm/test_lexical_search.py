"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, top):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_texts, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for query, text in queries:
        asked.setdefault(query, set()).update(terms(text))
    rows = []
    for query, of in asked.items():
        scored = []
        for (doc, count), n in zip(counts, lengths):
            scale = 100 - 90 + 90 * n * n_texts // max(n_terms, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * scale)) for t in of if count[t])
            if score > 0:
                scored.append((-score, doc is None, doc, -score))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(query, rank, doc, -score) for rank, (score, _, doc, _) in enumerate(scored[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def docs():
    """Invented texts with frequent and rare words, copies (so that scores tie), and odd rows."""
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(draw.choices(vocabulary, weights, k=draw.randrange(1, 200))) for _ in range(900)]
    texts += [texts[3]] * 30 + [None, "", " .,", "W1 w1-W2", "é É", " ".join(["w7 w300"] * 60_000)]
    draw.shuffle(texts)
    return list(enumerate(texts))


QUERIES = [(1, "w1 w2, w3 W50"), (2, "w7"), (3, None), (4, "unknown words"), (5, " ".join(f"w{i}" for i in range(0, 400, 3))), (6, "É w300"), (1, "w9 w1"), (7, "")]


@pytest.mark.parametrize(("top", "block_terms"), [(10, 500_000), (3, 20), (5000, 500_000)])
def test_equals_scores_of_all_documents(spark, docs, top, block_terms):
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumns({"id": F.lit(1), "score": F.lit("x"), "query": F.lit(0)})
    asked = spark.createDataFrame(QUERIES, "item_id long, text string").withColumn("weight", F.lit(1))
    found = search(table, asked, top, block_terms=block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(docs, QUERIES, top))


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "one two"), (None, "two")], "item_id string, text string")
    assert search(empty, asked).collect() == []
    rows = [(None, "one two"), (5, "one two"), (5, "one two"), (6, "three"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert search(docs, spark.createDataFrame([], "item_id string, text string")).collect() == []
    found = [(r.item_id, r["rank"], r.doc_id) for r in search(docs, asked).collect()]
    assert sorted(found, key=str) == sorted([("a", 1, 5), ("a", 2, 5), ("a", 3, None), (None, 1, 5), (None, 2, 5), (None, 3, None)], key=str)
