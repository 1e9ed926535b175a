import os

import pytest

from riskweave.operators import rules as r
from tests.helpers import assert_same_rows

CASES = [
    (r.failed_attempts_sweep, r.FAILED_ATTEMPTS_SWEEP_SQL),
    (r.failed_attempts_percentile_capture, r.FAILED_ATTEMPTS_PERCENTILE_CAPTURE_SQL),
    (r.risk_score_percentile_capture, r.RISK_SCORE_PERCENTILE_CAPTURE_SQL),
    (r.risk_score_distribution, r.RISK_SCORE_DISTRIBUTION_SQL),
    (r.risk_score_cutoff, r.RISK_SCORE_CUTOFF_SQL),
    (r.risk_score_sweep, r.RISK_SCORE_SWEEP_SQL),
    (r.rule_cost, r.RULE_COST_SQL),
    (r.rule_review_queue, r.RULE_REVIEW_QUEUE_SQL),
    (r.capture_curve, r.CAPTURE_CURVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(fn(spark, base), sql, base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_capture_curve_on_a_continuous_column(spark, scale):
    from riskweave.operators.sqltext import UNIQUE_TXNS

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    brute = f"""WITH {UNIQUE_TXNS},
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t),
g AS (SELECT transaction_amount AS v, count(*) AS c, count(*) FILTER (WHERE is_fraud = 1) AS f
      FROM t WHERE transaction_amount IS NOT NULL AND NOT isnan(transaction_amount) GROUP BY 1)
SELECT v AS transaction_amount, sum(f) OVER (ORDER BY v DESC) * 100.0 / p AS pct_fraud_captured,
       sum(c) OVER (ORDER BY v DESC) * 100.0 / n AS pct_flagged
FROM g, o"""
    assert_same_rows(r.capture_curve(spark, base, col="transaction_amount"), brute, base)


def test_percentile_capture_without_values_flags_nothing(spark):
    from pyspark.sql import functions as F

    # Made-up rows whose scored column is entirely null.
    df = spark.createDataFrame([(None, 1), (None, 0), (None, 0)], "s int, is_fraud int")
    rows = r.percentile_capture(df, F.col("s")).collect()
    assert [(x["flag_status"], x["total_transactions"], x["fraud_count"]) for x in rows] == [("Bottom 90% Not Flagged", 3, 1)]
