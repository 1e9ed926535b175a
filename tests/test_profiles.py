import math
import os

import duckdb
import numpy as np
import pytest

from riskweave.config import NUMERIC_COLUMNS
from riskweave.functions.special import normal_cdf_array
from riskweave.operators import association as a
from riskweave.operators import distributions as d
from riskweave.operators import profile as p
from riskweave.operators.checks import split_balance
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (p.class_balance, p.CLASS_BALANCE_SQL),
    (p.duplicate_count, p.DUPLICATE_COUNT_SQL),
    (p.value_ranges, p.VALUE_RANGES_SQL),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL),
    (p.category_frequencies, p.CATEGORY_FREQUENCIES_SQL),
    (p.tail_quantiles, p.TAIL_QUANTILES_SQL),
    (p.class_moments, p.CLASS_MOMENTS_SQL),
    (d.shape_stats, d.SHAPE_STATS_SQL),
    (d.class_box_stats, d.CLASS_BOX_STATS_SQL),
    (d.class_histograms, d.CLASS_HISTOGRAMS_SQL),
    (a.zscore_outliers, a.ZSCORE_OUTLIERS_SQL),
    (a.iqr_outliers, a.IQR_OUTLIERS_SQL),
    (a.anomaly_overlap, a.ANOMALY_OVERLAP_SQL),
    (a.cohens_d, a.COHENS_D_SQL),
    (a.contingency_table, a.CONTINGENCY_TABLE_SQL),
    (a.cramers_v, a.CRAMERS_V_SQL),
    (a.mutual_information_binned, a.MUTUAL_INFORMATION_BINNED_SQL),
    (a.correlation_matrix, a.CORRELATION_MATRIX_SQL),
    (a.point_biserial, a.POINT_BISERIAL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(fn(spark, base), sql, base, rel=1e-7)


def _complete_matrix(base):
    cols = ", ".join(f"{c}::DOUBLE" for c in NUMERIC_COLUMNS)
    cond = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in NUMERIC_COLUMNS)
    sql = f"SELECT {cols} FROM (SELECT DISTINCT * FROM read_parquet('{base}/card_txns.parquet')) WHERE {cond}"
    return duckdb.sql(sql).fetchnumpy()


def test_vif_matches_least_squares(spark, sf001):
    data = _complete_matrix(sf001)
    x = np.column_stack([data[k] for k in data])
    got = {r["column_name"]: r for r in a.vif(spark, sf001).collect()}
    for j, c in enumerate(NUMERIC_COLUMNS):
        y = x[:, j]
        others = np.column_stack([np.ones(len(y)), np.delete(x, j, axis=1)])
        coef, *_ = np.linalg.lstsq(others, y, rcond=None)
        resid = y - others @ coef
        r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
        assert got[c]["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)
        assert got[c]["vif"] == pytest.approx(1 / (1 - r2), rel=1e-6)


def test_vif_uncentered_matches_inverse_gram(spark, sf001):
    data = _complete_matrix(sf001)
    x = np.column_stack([data[k] for k in data])
    g = x.T @ x
    inv = np.linalg.inv(g)
    got = {r["column_name"]: r["vif"] for r in a.vif_uncentered(spark, sf001).collect()}
    for j, c in enumerate(NUMERIC_COLUMNS):
        assert got[c] == pytest.approx(g[j, j] * inv[j, j], rel=1e-6)


def test_correlated_pairs_is_upper_triangle_filter(spark, sf001):
    rows = a.correlated_pairs(spark, sf001, limit=0.0).collect()
    order = {c: i for i, c in enumerate(NUMERIC_COLUMNS)}
    assert all(order[r["col_a"]] < order[r["col_b"]] for r in rows)
    assert all(abs(r["r"]) > 0.0 for r in rows)


def test_ks_and_omnibus_are_sane(spark, sf001):
    ks = {r["column_name"]: r for r in d.ks_normality(spark, sf001).collect()}
    assert set(ks) == set(NUMERIC_COLUMNS)
    for r in ks.values():
        assert 0 <= r["ks_stat"] <= 1 and 0 <= r["p_value"] <= 1
        assert r["is_normal"] == (r["ks_stat"] < 0.05)
    om = {r["column_name"]: r for r in d.omnibus_normality(spark, sf001).collect()}
    assert om["transaction_amount"]["k2"] > 100 and om["transaction_amount"]["p_value"] < 1e-6


def test_ks_matches_brute_force(spark, sf001):

    v = duckdb.sql(f"SELECT transaction_amount FROM (SELECT DISTINCT * FROM read_parquet('{sf001}/card_txns.parquet')) WHERE transaction_amount IS NOT NULL").fetchnumpy()["transaction_amount"]
    z = np.sort((v - v.mean()) / v.std(ddof=1))
    n = len(z)
    cdf = np.array([0.5 * math.erfc(-t / math.sqrt(2)) for t in z])
    dplus = np.max(np.arange(1, n + 1) / n - cdf)
    dminus = np.max(cdf - np.arange(0, n) / n)
    got = {r["column_name"]: r["ks_stat"] for r in d.ks_normality(spark, sf001).collect()}
    assert got["transaction_amount"] == pytest.approx(max(dplus, dminus), rel=1e-9)


def test_normal_cdf_is_accurate_in_both_tails():
    z = np.linspace(-37, 37, 5001)
    assert np.allclose(normal_cdf_array(z), [0.5 * math.erfc(-t / math.sqrt(2)) for t in z], rtol=1e-12, atol=0)
    assert np.isnan(normal_cdf_array(np.array([np.nan])))[0] and list(normal_cdf_array(np.array([-np.inf, 0, np.inf]))) == [0, 0.5, 1]


def test_split_balance_flags_a_split_with_another_rate(spark):
    rows = [("train", i % 10 == 0) for i in range(1000)] + [("test", i % 5 == 0) for i in range(20)]
    splits = spark.createDataFrame([(name, int(fraud)) for name, fraud in rows], "split string, is_fraud int")
    found = {r["split"]: (r["rows"], round(r["fraud_rate"], 6), r["passed"]) for r in split_balance(splits, tol=0.01).collect()}
    assert found == {"train": (1000, 0.1, True), "test": (20, 0.2, False)}


def test_qq_points_shape(spark, sf001):
    rows = d.qq_points(spark, sf001, cols=("credit_score",), n=500).collect()
    assert len(rows) == 500
    vals = [r["ordered_value"] for r in sorted(rows, key=lambda r: r["sample_rank"])]
    assert vals == sorted(vals)
    assert 0.9 < rows[0]["r"] <= 1.0


def test_approx_counts_within_tolerance(spark, sf001):
    exact = {r["column_name"]: r["distinct_count"] for r in p.distinct_counts(spark, sf001).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in p.approx_distinct_counts(spark, sf001).collect()}
    for c, e in exact.items():
        if e < 100:
            assert approx[c] == e, c
        else:
            assert abs(approx[c] - e) <= 0.05 * e, c


def test_pearson_matrix_keeps_pairs_without_data(spark):
    from riskweave.operators.association import pearson_matrix

    # Made-up rows: c is always null, b is constant, a has a NaN.
    df = spark.createDataFrame(
        [(1.0, 2.0, None), (2.0, 2.0, None), (4.0, 2.0, None), (float("nan"), 2.0, None)], "a double, b double, c double"
    )
    got = {(r["col_a"], r["col_b"]): r["r"] for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "a")] == 1.0
    assert all(got[k] is None for k in got if k != ("a", "a"))


@pytest.mark.parametrize("few", [0, 3, 2000])  # no column, some, or all as sets
def test_distinct_counts_of_odd_values(spark, few):
    rows = [(0.0, "a", 1, None), (-0.0, "A", 1, None), (float("nan"), "", 2, None), (float("nan"), None, None, None), (1.5, "a", 3, None), (None, "b", 4, None)]
    df = spark.createDataFrame(rows, "x double, s string, i int, empty string")
    assert {tuple(r) for r in p.count_distinct_values(df, few).collect()} == {("x", 3), ("s", 4), ("i", 4), ("empty", 0)}
    assert {r["distinct_count"] for r in p.count_distinct_values(df.limit(0), few).collect()} == {0}


def test_table_profile_and_distinct_counts(spark, sf001):
    """Missing and distinct values as counted from the stored file, where NaN is missing but a value of its own."""
    columns, stored = duck_rows("SELECT * FROM card_txns", sf001)
    profiled = {r["column_name"]: r for r in p.table_profile(spark, sf001).collect()}
    distinct = {r["column_name"]: r["distinct_count"] for r in p.distinct_counts(spark, sf001).collect()}
    assert set(profiled) == set(distinct) == set(columns)
    for name, values in zip(columns, zip(*stored)):
        present = [v for v in values if v is not None]
        numbers = [v for v in present if v == v]
        r = profiled[name]
        assert (r["null_count"], r["row_count"], r["column_count"]) == (len(values) - len(numbers), len(stored), len(columns))
        assert distinct[name] == len(set(numbers)) + (len(numbers) < len(present)), name
    assert profiled["is_fraud"]["data_type"] == "int" and profiled["received_at"]["data_type"] == "timestamp"


def test_correlations_merged_over_tasks_match_numpy(spark):
    """Large offsets, missing values, a constant, and a column that is constant wherever another has values."""
    rnd = np.random.default_rng(11)
    x = rnd.normal(size=900)
    y = np.where(rnd.random(900) < 0.3, np.nan, 1e6 + x + rnd.normal(size=900))
    half = np.where(np.isnan(y), x, 0.1)
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(x, y, half, np.full(900, 0.3))], "x double, y double, half double, one double").repartition(7)
    got = {(r["col_a"], r["col_b"]): r["r"] for r in a.pearson_matrix(df, ["x", "y", "half", "one"]).collect()}
    both = ~np.isnan(y)
    assert len(got) == 16 and got["x", "y"] == got["y", "x"] == pytest.approx(np.corrcoef(x[both], y[both])[0, 1], rel=1e-8)
    assert got["x", "half"] == pytest.approx(np.corrcoef(x, half)[0, 1], rel=1e-10)
    assert got["y", "half"] is None and got["one", "one"] is None and got["x", "one"] is None and got["x", "x"] == 1
