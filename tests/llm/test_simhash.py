"""SimHash groups against a comparison of all pairs of fingerprints."""

import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from riskweave.llm import components as graph
from riskweave.llm import simhash
from riskweave.llm.simhash import fingerprint, simhash_groups, similar_fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest node reachable, by comparing every pair."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies with a few changed words, repeated rows, and odd ones."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(2000)]
    base = draw.choices(vocabulary, k=300)
    found = []
    for _ in range(120):
        copy = list(base)
        for at in draw.sample(range(300), draw.randrange(5)):
            copy[at] = draw.choice(vocabulary)
        found.append(" ".join(copy))
    found += [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 60))) for _ in range(60)]
    found += [None, "", " \n\t", "a", "A", "a b", "É b c", "é b c", "x\x1cy z", "same Words here again", "SAME words\there again", " ".join(["long"] * 150_000)]
    draw.shuffle(found)
    return found


def test_fingerprints_follow_the_definition(texts):
    assert [fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("pairwise", [32, 1])
def test_groups_equal_brute_force(spark, texts, pairwise):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumns({"id": F.lit("x"), "print": F.lit(1), "fingerprint": F.lit(2)})
    found = {r.doc_id: r for r in simhash_groups(docs, pairwise=pairwise).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}


@pytest.mark.parametrize("pairwise", [32, 1])
def test_links_connect_all_close_fingerprints(spark, pairwise):
    """Random changes of one to eight bits around a few centres, the sign bit included."""
    draw = random.Random(9)
    prints = set()
    for centre in [draw.getrandbits(64) for _ in range(4)]:
        for _ in range(60):
            changed = centre
            for bit in draw.sample(range(64), draw.randrange(1, 8)):
                changed ^= 1 << bit
            prints.add(changed)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = {tuple(r) for r in similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), pairwise).collect()}
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    both = links | {(b, a) for a, b in links}
    assert components(signed, lambda a, b: (a, b) in both) == components(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)


def test_missing_and_repeated_ids(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "one two three"), (3, "one two three"), (3, "one two three"), (5, None), (4, "")]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found if r.doc_id) == [(3, 3), (3, 3), (4, 4), (5, 4)]
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_no_table_is_gathered_on_the_driver(spark, monkeypatch):
    """Broadcasts would hold tables that grow with the texts, also where those of a test are small."""
    plans = []
    store = simhash.materialize

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(simhash, "materialize", noted)
    monkeypatch.setattr(graph, "materialize", noted)
    docs = spark.createDataFrame([(i, f"some words of text {i % 7}") for i in range(50)], "doc_id long, text string")
    found = simhash_groups(docs, pairwise=1)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) >= 3
    assert not any("Broadcast" in plan for plan in plans)
