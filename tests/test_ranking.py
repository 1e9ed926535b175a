"""Ranking helpers against brute force on small tables with heavy ties."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskweave.operators import ranking


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    # Made-up scores with many ties, two groups, labels about 20% positive.
    return [(g, f"T{i:05d}", rnd.choice([0.1, 0.2, 0.2, 0.5, 0.5, 0.5, 0.9]), int(rnd.random() < 0.2)) for i in range(n) for g in ("a",) ] + [
        ("b", f"U{i:05d}", rnd.random(), int(rnd.random() < 0.3)) for i in range(n // 2)
    ]


@pytest.mark.parametrize("direct", [100_000, 4])  # tie groups counted id by id, or by ranges of ids first
def test_top_k_capture_matches_sort(spark, direct):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, tid string, s double, y int")
    ks_list = [(g, i, k) for g in ("a", "b") for i, k in enumerate([0, 1, 5, 37, 100, 199, 200, 399, 400, 1000])]
    ks = spark.createDataFrame(ks_list, "g string, kid int, k long")
    got = {(r["g"], r["kid"]): r["positives"] for r in ranking.top_k_capture(df, ["g"], "s", "tid", "y", ks, direct=direct).collect()}
    for g, kid, k in ks_list:
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))
        assert got[(g, kid)] == sum(r[3] for r in ordered[:k]), (g, k)


def test_top_k_capture_of_odd_ids(spark):
    """One score for all: ids of unlike lengths and alphabets, one the start of another; and no rows at all."""
    ids = ["", "a", "ab", "abc", "abcd", "abcde", "abcdefgh", "abcdefgi", "b", "é", "éa", "日本", "日本語の長い名前", "日本語の長い名札", "\U0001f600"]
    rows = [(t, 1, int(i % 3 == 0)) for i, t in enumerate(sorted(ids))]
    ks = spark.createDataFrame([(k, k) for k in range(len(rows) + 2)], "kid int, k long")
    table = spark.createDataFrame(rows, "tid string, s int, y int")
    for direct in (1, 100):
        got = {r["k"]: r["positives"] for r in ranking.top_k_capture(table, [], "s", "tid", "y", ks, direct=direct).collect()}
        assert got == {k: sum(y for *_, y in rows[:k]) for k in range(len(rows) + 2)}
    assert {r["positives"] for r in ranking.top_k_capture(table.limit(0), [], "s", "tid", "y", ks).collect()} == {0}


@pytest.mark.parametrize("reach", [3, 0])  # without reach the brackets miss, and every value is counted
def test_bracketed_quantiles_match_numpy(spark, monkeypatch, reach):
    monkeypatch.setattr(ranking, "BRACKET_REACH", reach)
    rnd = np.random.default_rng(5)
    groups = {"smooth": rnd.normal(size=6000), "tied": rnd.integers(0, 9, 5000).astype(float), "mostly zero": np.append(np.zeros(4000), rnd.exponential(5, 900)), "small": rnd.normal(size=7), "one": np.ones(1)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, value double").repartition(5)
    qs = [0.0, 0.25, 0.5, 0.501, 0.95, 0.999, 1.0]
    got = {(r["g"], r["q"]): r["quantile"] for r in ranking.exact_quantiles_long(df, ["g"], qs, accuracy=100).collect()}
    assert len(got) == len(groups) * len(qs)
    for g, q in got:
        assert got[g, q] == pytest.approx(np.quantile(groups[g], q), rel=1e-12, abs=1e-15)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.exponential(10, 500).round(1), np.zeros(50), [1e7]])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    qs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.95, 0.999, 1.0]
    got = {r["q"]: r["quantile"] for r in ranking.exact_quantiles(df, ["v"], qs).collect()}
    for q in qs:
        assert got[q] == pytest.approx(np.percentile(vals, q * 100), rel=1e-12)


def test_cumulative_counts_brute_force(spark):
    rnd = random.Random(1)
    vals = [rnd.randint(0, 50) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v int").groupBy("v").agg(F.count("*").alias("n"))
    out = ranking.cumulative_counts(df, [], "v", ["n"], buckets=8)
    for r in out.collect():
        assert r["n_before"] == sum(1 for x in vals if x < r["v"])
        assert r["n_upto"] == sum(1 for x in vals if x <= r["v"])
    out = ranking.cumulative_counts(df, [], "v", ["n"], descending=True, buckets=8)
    for r in out.collect():
        assert r["n_before"] == sum(1 for x in vals if x > r["v"])


def test_rank_rows_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 3, f"k{i:04d}", (i * 7) % 11) for i in range(500)], "g int, k string, s int")
    ranked = ranking.rank_rows(df, ["g"], [F.col("s").desc(), F.col("k").asc()]).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r["g"], []).append(r)
    for rows in by_group.values():
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        ordered = sorted(rows, key=lambda r: (-r["s"], r["k"]))
        assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_floor_rate_integer_exact(spark):
    df = spark.createDataFrame([(150000,), (7,), (0,)], "n long")
    got = [r[0] for r in df.select(ranking.floor_rate(F.col("n"), 0.07)).collect()]
    assert got == [10500, 0, 0]
