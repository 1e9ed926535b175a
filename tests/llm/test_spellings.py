"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskweave.llm.spellings import count_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    words = {w: n for w, n in counts if n >= 3 and len(w) >= 5}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(around[word]), words.get(form[word])))
    return rows


@pytest.fixture(scope="module")
def counts():
    """Invented words over a small alphabet, so that many are near each other, with repeated letters and ties."""
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randrange(4, 9))) for _ in range(500)} | {"a" * k for k in range(4, 12)} | {"hello", "helo", "helloo", "hallo"}
    return [(w, draw.choice([1, 2, 3, 4, 6, 8, 16, 50, 200])) for w in sorted(words)]


@pytest.mark.parametrize("start", ["", "ba" * 60])
def test_equals_brute_force(spark, counts, start):
    """With the long start, rotations are compared by their hashes."""
    words = [(start + word, n) for word, n in counts]
    found = spelling_variants(spark.createDataFrame([*words, (None, 9)], "word string, n long").repartition(4).withColumn("id", F.lit(1)))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len({r.word for r in rows}) and {tuple(r) for r in rows} == expected(words)


def test_words_of_odd_documents(spark):
    texts = [(1, "Hello hello, HELLO wor1d worlds"), (2, None), (3, ""), (3, "École École naïve ÉCOLE"), (None, "hello" + "x" * 100_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("word", F.lit(1))
    plain = Counter(w for _, t in texts for w in re.findall(r"[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 5)
    assert dict(map(tuple, count_words(docs).collect())) == plain
    cut = count_words(docs, lambda doc, word: word[:-1] if doc == 1 else word)
    assert dict(map(tuple, cut.where("word like 'h%' and n > 1").collect())) == {}
    assert dict(map(tuple, cut.where("word = 'world'").collect())) == {"world": 1}


def test_very_long_and_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    long = "ab" * 100_000
    found = {len(r.word): r for r in spelling_variants(spark.createDataFrame([(long, 9), (long[:-1], 3), ("short", 3)], "word string, n long")).collect()}
    assert (found[199_999].root == long, found[199_999].n_near, found[200_000].n_near, found[5].n_near) == (True, 1, 1, 0)
