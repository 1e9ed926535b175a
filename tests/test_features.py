import os

import duckdb
import pytest
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, FLAG_COLUMNS
from riskweave.ml.features import FeatureEncoder, one_hot
from riskweave.operators import checks, features, sampling
from riskweave.plans import published
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_engineer_features_match_sql(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(features.engineer_features(spark, base), features.ENGINEER_FEATURES_SQL, base)
    assert_same_rows(features.simplified_features(spark, base), features.SIMPLIFIED_FEATURES_SQL, base)


def test_linear_vector_layout(spark, sf001):
    df, names = features._encoded(spark, sf001, "linear")
    rows = df.limit(50).collect()
    assert len(names) == 56 and all(len(r["features"]) == 56 for r in rows)
    assert names[:3] == ["transaction_amount", "account_balance", "account_age_years"]
    assert "merchant_category_jewelry" in names and names[-1] == "high_value_transaction"
    # Standardized columns have mean 0 over all rows (nulls count as 0).
    means = df.select(F.avg(F.col("features")[5]).alias("m")).collect()[0]["m"]
    assert abs(means) < 1e-6


def test_tree_vector_layout(spark, sf001):
    df, names = features._encoded(spark, sf001, "tree")
    assert len(names) == 53
    assert names[36:42] == ["is_weekend", "is_night_transaction", "is_international", "pin_changed_recently", "high_risk_attempts", "high_value_transaction"]
    widths = {len(r["features"]) for r in df.limit(100).collect()}
    assert widths == {53}


def test_each_category_is_looked_up_once_a_row(spark, sf001):
    """More copies of the look-up make the generated code too long to be compiled."""
    for encode in (features.encode_linear_features, features.encode_tree_features):
        plan = encode(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("array_position(") == len(CATEGORY_COLUMNS)


def test_one_hot_marks_known_levels_only(spark):
    rows = spark.createDataFrame([("a",), ("c",), ("x",), (None,)], "level string")
    found = rows.select(one_hot(F.col("level"), ["a", "b", "c"]), one_hot(F.col("level"), [])).collect()
    assert [tuple(r) for r in found] == [([1, 0, 0], []), ([0, 0, 1], []), ([0, 0, 0], []), ([0, 0, 0], [])]


def test_stratified_sample_exact(spark, sf001):
    s = sampling.stratified_sample(spark, sf001, n=2000)
    got = {r["is_fraud"]: r["c"] for r in s.groupBy("is_fraud").agg(F.count("*").alias("c")).collect()}
    n, f = duckdb.sql(f"SELECT count(*), sum(is_fraud) FROM (SELECT DISTINCT transaction_id, is_fraud FROM read_parquet('{sf001}/card_txns.parquet'))").fetchall()[0]
    assert sum(got.values()) == 2000
    exact_f = 2000 * f / n
    assert got[1] in (int(exact_f), int(exact_f) + 1)
    assert s.select("transaction_id").distinct().count() == 2000


def test_samples_of_small_tables(spark):
    """A sample as large as the table, or larger, is the whole table; a sample is part of every larger one."""
    rows = spark.createDataFrame([(f"t{i}", int(i % 10 == 0)) for i in range(3000)], "transaction_id string, is_fraud int")
    ids = lambda n: {r.transaction_id for r in sampling.stratified_quota_sample(rows, n).collect()}
    assert len(ids(3000)) == len(ids(10_000)) == 3000
    first = sorted(ids(100))
    assert len(first) == 100 and sum(int(i[1:]) % 10 == 0 for i in first) == 10 and set(first) <= ids(1000)
    assert sampling.stratified_quota_sample(rows.limit(0), 5).collect() == []


def test_splits_exact_and_partitioning_independent(spark, sf001):
    s = sampling.build_model_splits(spark, sf001)
    counts = {(r["split"], r["is_fraud"]): r["c"] for r in s.groupBy("split", "is_fraud").agg(F.count("*").alias("c")).collect()}
    for cls in (0, 1):
        n = sum(v for (sp, c), v in counts.items() if c == cls)
        test = (2 * 15 * n + 100) // 200
        val = (2 * 1765 * (n - test) + 10000) // 20000
        assert counts[("test", cls)] == test
        assert counts[("validation", cls)] == val
    assert s.count() == s.select("transaction_id").distinct().count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sampling.build_model_splits(spark, sf001)
        diff = s.join(again.withColumnRenamed("split", "s2"), ["transaction_id", "is_fraud"]).where(F.col("split") != F.col("s2")).count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert diff == 0


def test_input_contract_and_bands(spark, sf001, odd):
    rep = {r["check"]: r for r in checks.check_input_contract(spark, sf001).collect()}
    assert rep["required_columns"]["passed"] and rep["rows"]["passed"]
    assert rep["repeated_ids"]["observed"] > 0 and not rep["repeated_ids"]["passed"]
    with pytest.raises(checks.CheckFailed):
        checks.check_input_contract(spark, odd, strict=True)
    bands = checks.check_signal_bands(spark, sf001).collect()
    assert {r["feature"] for r in bands} == {"high_risk_attempts", "night_international", "high_risk_merchant"}


def test_category_levels_bounded_and_sorted(spark):
    from riskweave.ml.features import category_levels

    df = spark.createDataFrame(
        [(" Jewelry", "card"), ("jewelry", None), ("ATM Withdrawal", ""), (None, "wallet")],
        "merchant_category string, payment_method string",
    )
    cols = ["merchant_category", "payment_method"]
    assert category_levels(df, cols) == {"merchant_category": ["atm withdrawal", "jewelry"], "payment_method": ["card", "wallet"]}
    with_null = category_levels(df, cols, null_level="\uffff")
    assert with_null["merchant_category"][-1] == "\uffff" and len(with_null["payment_method"]) == 3
    with pytest.raises(ValueError):
        category_levels(df, cols, max_levels=1)


def test_names_match_the_encoded_vectors(spark, odd):
    names = {}
    for r in published.encoded_feature_names(spark, odd).collect():
        names.setdefault(r.layout, {})[r.position] = r.feature
    assert set(names) == {"linear", "tree", "tree_v1"}
    for layout, of in names.items():
        assert sorted(of) == list(range(len(of))) and len(set(of.values())) == len(of)
    for layout, job in (("linear", published.encode_linear_features), ("tree", published.encode_tree_features)):
        row = job(spark, odd).join(spark.read.parquet(f"{odd}/card_txns.parquet").where("country is not null"), "transaction_id").first()
        set_country = [f for i, f in names[layout].items() if f.startswith("country_") and row.features[i] == 1]
        assert len(row.features) == len(names[layout]) and set_country == [f"country_{row.country.strip().lower()}"]


def test_repeats_are_looked_up_once_for_all_layouts(spark, sf001, monkeypatch):
    looked_up, find = [], features.unique_transactions
    monkeypatch.setattr(features, "unique_transactions", lambda *args: looked_up.append(args) or find(*args))
    published.encoded_feature_names(spark, sf001.replace("sf0.01", "sf0.001"))
    assert len(looked_up) == 1


def test_statistics_of_the_linear_layout_serve_the_others(spark):
    rows = _rows(spark, [None])
    linear = FeatureEncoder(layout="linear").fit(rows)
    vectors = lambda model: [r["features"] for r in model.transform_array(rows).orderBy("transaction_amount").collect()]
    for layout in ("tree", "tree_v1"):
        own = FeatureEncoder(layout=layout, treeMissing=-1.0).fit(rows)
        shared = linear.for_layout(layout, -1.0)
        assert vectors(shared) == vectors(own) and shared.feature_names() == own.feature_names()


def test_nan_counts_as_missing(spark):
    """One NaN leaves the scaled values of all other rows as they were; invented rows."""
    columns = [*FeatureEncoder(layout="linear").fit(_rows(spark, [None])).fitted["mean"]]
    with_null, with_nan = (FeatureEncoder(layout="linear").fit(_rows(spark, [v])).fitted for v in (None, float("nan")))
    assert "transaction_amount" in columns and with_null == with_nan and with_nan["sd"]["transaction_amount"] > 0


def test_many_category_levels(spark):
    """20,000 invented cities as levels: each row has exactly one of them set."""
    rows = _rows(spark, []).drop("country").crossJoin(spark.range(20_000).select(F.format_string("c%05d", "id").alias("country")).union(spark.createDataFrame([(None,)], "country string")))
    rows = rows.where("transaction_amount = 10")
    model = FeatureEncoder(layout="tree").fit(rows)
    names = model.feature_names()
    some = model.transform_array(rows.where("country is null or country in ('c00000', 'c12345', 'c19999')")).select("country", "features").collect()
    found = {r.country: [f for f, v in zip(names, r.features) if f.startswith("country_") and v == 1] for r in some}
    assert found == {None: [], **{c: [f"country_{c}"] for c in ("c00000", "c12345", "c19999")}}
    assert len(names) == 20_000 + 3 + 17 and {len(r.features) for r in some} == {len(names)}


def _rows(spark, extra):
    amounts = [10.0, 20.0, 400.0, *extra]
    kinds = {"transaction_amount": "double", "account_balance": "double", "account_age_years": "double", "distance_from_home_km": "double", "time_since_last_txn_hrs": "double"}
    kinds |= dict.fromkeys(["customer_age", "credit_score", "num_prev_transactions", "transaction_freq_monthly", "hour_of_day", "failed_attempts", *FLAG_COLUMNS], "int")
    kinds |= dict.fromkeys(CATEGORY_COLUMNS, "string")
    rows = [(a, *(1.0 * i for _ in range(4)), *(i % 2 for _ in range(len(kinds) - 5 - len(CATEGORY_COLUMNS))), *("a" for _ in CATEGORY_COLUMNS)) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {k}" for c, k in kinds.items()))
