"""Customer history against a self-join, and rows whose history is known."""

import datetime

import pytest

from riskweave.operators import behavior
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_a_self_join(spark, scale):
    base = data_dir(scale)
    assert_same_rows(behavior.customer_behavior_features(spark, base), behavior.CUSTOMER_BEHAVIOR_FEATURES_SQL, base, rel=1e-7)


def test_history_crosses_midnight_and_skips_ties(spark):
    # Made-up transactions of two customers.
    rows = [
        ("t1", "a", "2024-01-31", "23:10:00", 10.0, "Travel"),
        ("t2", "a", "31/01/2024", "23:40", 30.0, " travel "),
        ("t3", "a", "2024-02-01", "0:10", None, None),
        ("t4", "a", "2024-02-01", "00:10:00", float("nan"), "Grocery"),
        ("t5", "a", "2024-02-01", None, 5.0, "Travel"),
        ("t6", "b", "2024-02-01", "0:11", 5.0, "Travel"),
        ("t7", "a", "2024-02-02", "23:00", 5.0, "TRAVEL"),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date string, transaction_time string, transaction_amount double, merchant_category string")
    found = {r["transaction_id"]: tuple(r)[3:] for r in behavior.behavior_features(df).collect()}
    assert found == {
        "t1": (0, 0, None, None, 0, 0),
        "t2": (1, 1, 0.5, 10.0, 1, 1),
        "t3": (2, 2, 0.5, 20.0, None, 0),
        "t4": (2, 2, 0.5, 20.0, 0, 0),
        "t5": (None,) * 6,
        "t6": (0, 0, None, None, 0, 0),
        "t7": (4, 0, pytest.approx(46 + 50 / 60), 20.0, 2, 2),
    }
    at = behavior.behavior_features(df).where("transaction_id = 't3'").selectExpr("unix_seconds(event_time)").first()[0]
    assert at == datetime.datetime(2024, 2, 1, 0, 10, tzinfo=datetime.timezone.utc).timestamp()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rapid_sequences_match_reference_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(behavior.rapid_transaction_sequences(spark, base), behavior.RAPID_TRANSACTION_SEQUENCES_SQL, base)


def test_rapid_sequences_cross_days(spark):
    # Made-up transactions: one run of "a" over two midnights, gaps of exactly an hour and of a second more.
    times = [f"2024-01-31 {h:02}:30:00" for h in range(22, 24)] + [f"2024-02-01 {h:02}:30:00" for h in range(24)] + ["2024-02-02 00:30:00", "2024-02-02 01:30:01", "2024-02-02 01:30:01"]
    rows = [("a", *t.split(), 0.1, "Travel" if i % 2 else " travel", i % 2) for i, t in enumerate(times)]
    rows += [("b", "2024-02-01", "10:00:00", 1.0, None, 0), ("b", "2024-02-01", None, 1.0, None, 0), (None, "2024-02-01", "10:00", 1.0, None, 0), (None, "2024-02-01", "10:00", 1.0, None, 0)]
    rows += [("c", "2024-02-01", "9:00", None, None, 1), ("c", "01/02/2024", "09:00:00", float("nan"), "", 1)]
    df = spark.createDataFrame(rows, "customer_id string, transaction_date string, transaction_time string, transaction_amount double, merchant_category string, is_fraud int")
    found = behavior.rapid_sequences(df).selectExpr("customer_id", "date_format(started_at, 'dd HH:mm:ss')", "date_format(ended_at, 'dd HH:mm:ss')", "transactions", "total_amount", "merchants", "fraud_cases")
    assert sorted(map(tuple, found.collect())) == [
        ("a", "02 01:30:01", "02 01:30:01", 2, 0.2, 1, 1),
        ("a", "31 22:30:00", "02 00:30:00", 27, 2.7, 1, 13),
        ("c", "01 09:00:00", "01 09:00:00", 2, 0.0, 0, 2),
    ]


def test_transactions_are_parsed_once(spark, sf001):
    """All histories are read from the stored events, not from the transaction table again."""
    plan = behavior.customer_behavior_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "transaction_date" not in plan
