"""Nearest-neighbour mutual information against a brute-force 1-D implementation."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskweave.operators import association, neighbors


def _digamma(n):
    return sum(1.0 / j for j in range(1, n)) - 0.5772156649015329


def brute_mi(x, y, k=3):
    n = len(x)
    counts = {c: int(np.sum(y == c)) for c in np.unique(y)}
    keep = np.array([counts[c] > 1 for c in y])
    x, y = x[keep], y[keep]
    n = len(x)
    psi_k, psi_c, psi_m = [], [], []
    for i in range(n):
        same = np.abs(x[y == y[i]] - x[i])
        same = np.sort(same)[1:]
        kk = min(k, counts[y[i]] - 1)
        r = same[kk - 1]
        m = int(np.sum(np.abs(x - x[i]) < r))
        psi_k.append(_digamma(kk))
        psi_c.append(_digamma(counts[y[i]]))
        psi_m.append(_digamma(max(m, 1)))
    return max(0.0, _digamma(n) + np.mean(psi_k) - np.mean(psi_c) - np.mean(psi_m))


def test_knn_mi_matches_brute_force(spark, sf001, tmp_path):
    import duckdb

    rows = duckdb.sql(
        f"SELECT transaction_id, is_fraud, distance_from_home_km FROM (SELECT DISTINCT * FROM read_parquet('{sf001}/card_txns.parquet')) "
        "WHERE distance_from_home_km IS NOT NULL ORDER BY transaction_id LIMIT 1500"
    ).fetchall()
    # A small folder holding just these rows, so Spark and the brute force see the same points.
    folder = tmp_path / "mini"
    folder.mkdir()
    spark.createDataFrame(rows, "transaction_id string, is_fraud int, distance_from_home_km double").write.parquet(str(folder / "card_txns.parquet"))
    got = association.mutual_information_knn(spark, str(folder), features=("distance_from_home_km",)).first()
    jittered = spark.read.parquet(str(folder / "card_txns.parquet")).select("transaction_id", "is_fraud", "distance_from_home_km").collect()
    x = np.array([r[2] for r in jittered], dtype=float)
    y = np.array([r[1] for r in jittered])
    scale = max(1.0, float(np.mean(np.abs(x))))
    ids = [r[0] for r in jittered]
    u = spark.createDataFrame([(i,) for i in ids], "transaction_id string").select(
        "transaction_id", (F.pmod(F.xxhash64(F.lit(42), F.lit("distance_from_home_km"), F.col("transaction_id")), F.lit(1 << 30)) / float(1 << 30) - 0.5).alias("u")
    ).collect()
    jit = {r[0]: r[1] for r in u}
    xj = np.array([v + 1e-10 * scale * jit[i] for v, i in zip(x, ids)])
    assert math.isclose(got["mi"], brute_mi(xj, y), rel_tol=1e-9, abs_tol=1e-12)
    assert got["n"] == len(rows)


def test_points_at_the_ends_of_ranges_are_counted_like_all_others(spark):
    draw = np.random.default_rng(8)
    x = np.concatenate([draw.lognormal(0, 2, 400), np.repeat([3.0, 7.0], 20)])
    label = (draw.random(440) < 0.06).astype(int)
    assert label.sum() > 3
    points = spark.createDataFrame([(0, int(y), float(v)) for y, v in zip(label, x)], "feature int, label int, x double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        found = neighbors.points_within_reach(points, len(x), 3).groupBy("m").agg(F.sum("n")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    reach = [np.sort(np.abs(x[label == y] - v))[3] for y, v in zip(label, x)]
    expected = Counter(int(np.sum(x < v + r) - np.sum(x <= v - r)) for v, r in zip(x, reach))
    assert {m: n for m, n in found} == expected
