"""Rule back-tests: what a review rule flags, what it catches, and at what cost.

All rules are evaluated in one pass: each report is a single conditional
aggregate (``count_if`` per rule or cut-off) over the de-duplicated
transactions, turned into rows afterwards with ``inline``.  Cumulative
figures ("at this value or above") are taken over the handful of aggregated
rows, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.functions.columns import half_up, high_risk_attempts, high_risk_merchant, hundredths, pct_half_up, product, risk_score
from riskweave.operators import sqltext as q
from riskweave.operators.ranking import cumulative_counts, exact_quantiles_long, floor_rate, top_k_capture
from riskweave.operators.segments import rate_counts
from riskweave.session import store_once
from riskweave.sources.tables import transactions


def with_risk_score(df: DataFrame, name: str = "risk_score") -> DataFrame:
    return df.withColumn(name, risk_score())


def failed_attempts_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per failed-attempts count and what a rule at each count or above catches."""
    df = transactions(spark, base).where(F.col("failed_attempts").isNotNull())
    g = rate_counts(df, {"failed_attempts": F.col("failed_attempts")})
    # The window runs over the aggregated rows: one per distinct count.
    up = Window.orderBy(F.desc("failed_attempts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy("failed_attempts")
    total = Window.partitionBy()
    rate_h = hundredths("fraud_count", "total_transactions")
    x = g.withColumns(
        {
            "_rate_h": rate_h,
            "fraud_captured_at_threshold": F.sum("fraud_count").over(up).cast("long"),
            "txns_flagged_at_threshold": F.sum("total_transactions").over(up).cast("long"),
            "_all_fraud": F.sum("fraud_count").over(total),
        }
    )
    x = x.withColumn("_prev_h", F.lag("_rate_h").over(asc))
    return x.select(
        "failed_attempts",
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        (F.col("total_transactions") - F.col("fraud_count")).alias("legit_count"),
        F.coalesce((F.col("_rate_h") - F.col("_prev_h")) / 100.0, F.lit(0.0)).alias("rate_change_pp"),
        "fraud_captured_at_threshold",
        "txns_flagged_at_threshold",
        (F.col("txns_flagged_at_threshold") - F.col("fraud_captured_at_threshold")).alias("legit_blocked_at_threshold"),
        pct_half_up("fraud_captured_at_threshold", "_all_fraud").alias("pct_fraud_captured"),
        pct_half_up(
            F.col("txns_flagged_at_threshold") - F.col("fraud_captured_at_threshold"), "txns_flagged_at_threshold"
        ).alias("false_positive_rate_pct"),
    ).orderBy("failed_attempts")


def percentile_capture(df: DataFrame, value: Column, q90: float = 0.90) -> DataFrame:
    """Flag rows at or above the interpolated percentile of ``value`` (all ties flagged).

    The percentile is exact and computed over range buckets of distinct
    values, so a continuous column never gathers into one aggregation buffer.
    With no non-null value the cut is null and no row is flagged.
    """
    x = df.select(value.alias("_v"), "is_fraud")
    v = F.col("_v").cast("double")
    longdf = x.select(F.lit("_v").alias("column_name"), v.alias("value")).where(v.isNotNull() & ~F.isnan(v))
    cut = exact_quantiles_long(longdf, ["column_name"], [q90]).agg(F.max("quantile").alias("_cut"))
    status = F.when(F.col("_v") >= F.col("_cut"), "Top 10% Flagged").otherwise("Bottom 90% Not Flagged")
    g = rate_counts(x.crossJoin(F.broadcast(cut)), {"flag_status": status})
    tot = g.agg(F.sum("total_transactions").alias("_n"), F.sum("fraud_count").alias("_p"))
    legit = F.col("total_transactions") - F.col("fraud_count")
    return (
        g.crossJoin(F.broadcast(tot))
        .select(
            "flag_status",
            "total_transactions",
            "fraud_count",
            pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
            legit.alias("legit_count"),
            pct_half_up("total_transactions", "_n").alias("pct_of_all_transactions"),
            pct_half_up("fraud_count", "_p").alias("pct_of_fraud_captured"),
            half_up(product("fraud_count", "_n"), product("total_transactions", "_p"), 2).alias("lift_over_random"),
            pct_half_up(legit, "total_transactions").alias("false_positive_rate_pct"),
        )
        .orderBy(F.desc("fraud_rate_pct"))
    )


def failed_attempts_percentile_capture(spark: SparkSession, base: str) -> DataFrame:
    """Fraud captured by flagging rows at or above the 90th percentile of failed attempts."""
    return percentile_capture(transactions(spark, base), F.col("failed_attempts"))


def risk_score_percentile_capture(spark: SparkSession, base: str) -> DataFrame:
    """Fraud captured by flagging rows at or above the 90th percentile of the compound score."""
    return percentile_capture(transactions(spark, base), risk_score())


def risk_score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Fraud count and rate for each value of the compound risk score."""
    g = rate_counts(transactions(spark, base), {"risk_score": risk_score()})
    return g.select(
        "risk_score", "total_transactions", "fraud_count", pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct")
    ).orderBy(F.desc("risk_score"))


def risk_score_cutoff(spark: SparkSession, base: str, min_score: int = 4) -> DataFrame:
    """One row: what a review rule at ``min_score`` or more flags and catches."""
    df = transactions(spark, base).select(risk_score().alias("s"), "is_fraud")
    flagged = F.col("s") >= min_score
    fraud = F.col("is_fraud") == 1
    a = df.agg(
        F.count_if(flagged & fraud).alias("fraud_caught_score4plus"),
        F.count_if(flagged).alias("txns_flagged"),
        F.count_if(fraud).alias("_p"),
    )
    return a.select(
        "fraud_caught_score4plus",
        "txns_flagged",
        pct_half_up("fraud_caught_score4plus", "_p").alias("pct_fraud_captured"),
        pct_half_up("fraud_caught_score4plus", "txns_flagged").alias("fraud_rate_in_flagged"),
    )


def risk_score_sweep(spark: SparkSession, base: str, cuts=(3, 4, 5, 6, 7)) -> DataFrame:
    """Rows flagged and fraud caught at each compound-score cut-off (one pass, one row per cut)."""
    df = transactions(spark, base).select(risk_score().alias("s"), "is_fraud")
    fraud = F.col("is_fraud") == 1
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(fraud).alias("_p")]
    for c in cuts:
        aggs += [F.count_if(F.col("s") >= c).alias(f"f{c}"), F.count_if((F.col("s") >= c) & fraud).alias(f"c{c}")]
    a = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f"Score {c}+").alias("threshold"), F.col(f"f{c}").alias("flagged"), F.col(f"c{c}").alias("caught")) for c in cuts]
    )
    x = a.select("_n", "_p", F.inline(rows))
    return x.select(
        "threshold",
        F.col("flagged").alias("txns_flagged"),
        F.coalesce(pct_half_up("flagged", "_n"), F.lit(0.0)).alias("pct_of_dataset"),
        F.col("caught").alias("fraud_caught"),
        F.coalesce(pct_half_up("caught", "_p"), F.lit(0.0)).alias("pct_fraud_captured"),
        pct_half_up("caught", "flagged").alias("fraud_rate_pct"),
    )


def default_rules() -> list[tuple[str, Column]]:
    """The six overlapping review rules; a null flag or count never matches."""
    night = F.col("is_night_transaction") == 1
    intl = F.col("is_international") == 1
    return [
        ("Rule 1: failed_attempts >= 2", high_risk_attempts() == 1),
        ("Rule 2: is_night_transaction = 1", F.coalesce(night, F.lit(False))),
        ("Rule 3: is_international = 1", F.coalesce(intl, F.lit(False))),
        ("Rule 4: pin_changed_recently = 1", F.coalesce(F.col("pin_changed_recently") == 1, F.lit(False))),
        ("Rule 5: night AND international", F.coalesce(night & intl, F.lit(False))),
        ("Rule 6: ATM/Jewelry/Crypto merchant", high_risk_merchant() == 1),
    ]


def rule_cost(spark: SparkSession, base: str, rules=None) -> DataFrame:
    """Back-test overlapping rules in one scan: flagged, caught, blocked and cost per catch."""
    rules = rules or default_rules()
    df = transactions(spark, base)
    fraud = F.col("is_fraud") == 1
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(fraud).alias("_p")]
    for i, (_, cond) in enumerate(rules):
        aggs += [F.count_if(cond).alias(f"f{i}"), F.count_if(cond & fraud).alias(f"c{i}")]
    a = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule_name"), F.col(f"f{i}").alias("flagged"), F.col(f"c{i}").alias("caught")) for i, (name, _) in enumerate(rules)]
    )
    x = a.select("_n", "_p", F.inline(rows)).where(F.col("flagged") > 0)
    legit = F.col("flagged") - F.col("caught")
    return x.select(
        "rule_name",
        F.col("flagged").alias("txns_flagged"),
        pct_half_up("flagged", "_n").alias("pct_of_all_txns"),
        F.col("caught").alias("fraud_caught"),
        legit.alias("legit_blocked"),
        pct_half_up("caught", "flagged").alias("fraud_rate_in_flagged"),
        pct_half_up("caught", "_p").alias("recall_pct"),
        pct_half_up(legit, "flagged").alias("false_positive_rate_pct"),
        half_up(legit, "caught", 1).alias("legit_blocked_per_fraud"),
    ).orderBy("false_positive_rate_pct")


def queue_capture(df: DataFrame, score: str, rate: float = 0.10, group_cols=()) -> DataFrame:
    """Capture and lift of a queue taking the top ``rate`` share by score (ties by transaction_id).

    Returns (group..., N, P, k, fraud_caught).  k = floor(N * rate) in integers.
    """
    g = list(group_cols)
    tot = df.groupBy(*g).agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col("is_fraud") == 1).alias("P"))
    ks = tot.select(*g, F.lit(0).alias("kid"), floor_rate(F.col("N"), rate).alias("k"))
    caught = top_k_capture(df, g, score, "transaction_id", "is_fraud", ks)
    return tot.join(caught, g).select(*g, "N", "P", "k", F.col("positives").alias("fraud_caught")) if g else (
        tot.crossJoin(caught).select("N", "P", "k", F.col("positives").alias("fraud_caught"))
    )


def capture_and_lift(caught: DataFrame) -> list[Column]:
    """Fraud_10pct and Lift_10pct from (N, P, k, fraud_caught); unrounded, null on zero denominators."""
    fc = F.col("fraud_caught").cast("double")
    return [
        F.try_divide(fc * 100.0, F.col("P").cast("double")).alias("Fraud_10pct"),
        F.try_divide(F.try_divide(fc, F.col("k").cast("double")), F.try_divide(F.col("P").cast("double"), F.col("N").cast("double"))).alias("Lift_10pct"),
    ]


def rule_review_queue(spark: SparkSession, base: str, rate: float = 0.10) -> DataFrame:
    """Capture and lift of a review queue of the top ``rate`` of transactions by compound score."""
    df = transactions(spark, base).select("transaction_id", "is_fraud", risk_score().alias("risk_score"))
    c = queue_capture(store_once(df, "rule-scores"), "risk_score", rate)
    return c.select(F.lit("Rules").alias("Model"), F.col("k").alias("flagged"), "fraud_caught", *capture_and_lift(c))


def capture_curve(spark: SparkSession, base: str, col: str = "failed_attempts") -> DataFrame:
    """Share of fraud caught and of rows flagged when flagging each value or more."""
    df = transactions(spark, base)
    g = rate_counts(df, {col: F.col(col)})
    tot = g.agg(F.sum("total_transactions").alias("_n"), F.sum("fraud_count").alias("_p"))
    present = g.where(F.col(col).isNotNull())
    # Running sums from the highest value down, over range buckets of the distinct values,
    # so a continuous column does not funnel every distinct value into one task.
    x = cumulative_counts(present, [], col, ["fraud_count", "total_transactions"], descending=True)
    return x.crossJoin(F.broadcast(tot)).select(
        col,
        (F.col("fraud_count_upto") * 100.0 / F.col("_p")).alias("pct_fraud_captured"),
        (F.col("total_transactions_upto") * 100.0 / F.col("_n")).alias("pct_flagged"),
    ).orderBy(col)


# --- reference SQL (DuckDB) ----------------------------------------------------------------

FAILED_ATTEMPTS_SWEEP_SQL = f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT failed_attempts, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
      FROM t WHERE failed_attempts IS NOT NULL GROUP BY 1),
c AS (SELECT *, {q.hundredths('fraud_count', 'total_transactions')} AS rate_h,
             sum(fraud_count) OVER (ORDER BY failed_attempts DESC) AS cf,
             sum(total_transactions) OVER (ORDER BY failed_attempts DESC) AS cn,
             sum(fraud_count) OVER () AS p FROM g)
SELECT failed_attempts, total_transactions, fraud_count, {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       total_transactions - fraud_count AS legit_count,
       coalesce((rate_h - lag(rate_h) OVER (ORDER BY failed_attempts)) / 100.0, 0.0) AS rate_change_pp,
       cf::BIGINT AS fraud_captured_at_threshold, cn::BIGINT AS txns_flagged_at_threshold,
       (cn - cf)::BIGINT AS legit_blocked_at_threshold, {q.pct('cf', 'p')} AS pct_fraud_captured,
       {q.pct('cn - cf', 'cn')} AS false_positive_rate_pct
FROM c"""


def _percentile_capture_sql(value: str) -> str:
    return f"""WITH {q.UNIQUE_TXNS},
v AS (SELECT {value} AS v, is_fraud FROM t),
th AS (SELECT quantile_cont(v, 0.90) AS cut FROM v),
g AS (SELECT CASE WHEN v >= cut THEN 'Top 10% Flagged' ELSE 'Bottom 90% Not Flagged' END AS flag_status,
             count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM v, th GROUP BY 1),
o AS (SELECT sum(total_transactions) AS n, sum(fraud_count) AS p FROM g)
SELECT flag_status, total_transactions, fraud_count, {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       total_transactions - fraud_count AS legit_count, {q.pct('total_transactions', 'n')} AS pct_of_all_transactions,
       {q.pct('fraud_count', 'p')} AS pct_of_fraud_captured,
       {q.ratio('fraud_count * n', 'total_transactions * p', 2)} AS lift_over_random,
       {q.pct('total_transactions - fraud_count', 'total_transactions')} AS false_positive_rate_pct
FROM g, o"""


FAILED_ATTEMPTS_PERCENTILE_CAPTURE_SQL = _percentile_capture_sql("failed_attempts")
RISK_SCORE_PERCENTILE_CAPTURE_SQL = _percentile_capture_sql(q.RISK_SCORE)

RISK_SCORE_DISTRIBUTION_SQL = f"""WITH {q.UNIQUE_TXNS}
SELECT {q.RISK_SCORE}::INT AS risk_score, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {q.pct('count(*) FILTER (WHERE is_fraud = 1)', 'count(*)')} AS fraud_rate_pct FROM t GROUP BY 1"""

RISK_SCORE_CUTOFF_SQL = f"""WITH {q.UNIQUE_TXNS},
a AS (SELECT count(*) FILTER (WHERE {q.RISK_SCORE} >= 4 AND is_fraud = 1) AS c,
             count(*) FILTER (WHERE {q.RISK_SCORE} >= 4) AS f, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t)
SELECT c AS fraud_caught_score4plus, f AS txns_flagged, {q.pct('c', 'p')} AS pct_fraud_captured,
       {q.pct('c', 'f')} AS fraud_rate_in_flagged FROM a"""

RISK_SCORE_SWEEP_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS (SELECT {q.RISK_SCORE} AS s, is_fraud FROM t),
cuts AS (SELECT * FROM range(3, 8) r(c)),
a AS (SELECT c, count(s.s) AS f, count(s.s) FILTER (WHERE is_fraud = 1) AS k FROM cuts LEFT JOIN s ON s.s >= c GROUP BY c),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t)
SELECT 'Score ' || c || '+' AS threshold, f AS txns_flagged, coalesce({q.pct('f', 'n')}, 0.0) AS pct_of_dataset,
       k AS fraud_caught, coalesce({q.pct('k', 'p')}, 0.0) AS pct_fraud_captured, {q.pct('k', 'f')} AS fraud_rate_pct
FROM a, o"""

_RULES_SQL = [
    ("Rule 1: failed_attempts >= 2", "failed_attempts >= 2"),
    ("Rule 2: is_night_transaction = 1", "is_night_transaction = 1"),
    ("Rule 3: is_international = 1", "is_international = 1"),
    ("Rule 4: pin_changed_recently = 1", "pin_changed_recently = 1"),
    ("Rule 5: night AND international", "is_night_transaction = 1 AND is_international = 1"),
    ("Rule 6: ATM/Jewelry/Crypto merchant", "lower(trim(merchant_category)) IN ('atm withdrawal', 'jewelry', 'crypto exchange')"),
]

RULE_COST_SQL = f"""WITH {q.UNIQUE_TXNS},
r AS ({' UNION ALL '.join(f"SELECT '{n}' AS rule_name, count(*) AS f, count(*) FILTER (WHERE is_fraud = 1) AS c FROM t WHERE {cond}" for n, cond in _RULES_SQL)}),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t)
SELECT rule_name, f AS txns_flagged, {q.pct('f', 'n')} AS pct_of_all_txns, c AS fraud_caught, f - c AS legit_blocked,
       {q.pct('c', 'f')} AS fraud_rate_in_flagged, {q.pct('c', 'p')} AS recall_pct,
       {q.pct('f - c', 'f')} AS false_positive_rate_pct, {q.ratio('f - c', 'c', 1)} AS legit_blocked_per_fraud
FROM r, o WHERE f > 0"""

RULE_REVIEW_QUEUE_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS (SELECT transaction_id, is_fraud, {q.RISK_SCORE} AS s FROM t),
r AS (SELECT *, row_number() OVER (ORDER BY s DESC, transaction_id ASC) AS rk, count(*) OVER () AS n,
             count(*) FILTER (WHERE is_fraud = 1) OVER () AS p FROM s),
k AS (SELECT any_value(n) AS n, any_value(p) AS p, any_value(n) * 10 // 100 AS k FROM r),
c AS (SELECT count(*) FILTER (WHERE is_fraud = 1 AND rk <= (SELECT k FROM k)) AS caught FROM r)
SELECT 'Rules' AS Model, k AS flagged, caught AS fraud_caught,
       CASE WHEN p > 0 THEN caught * 100.0 / p END AS Fraud_10pct,
       CASE WHEN k > 0 AND p > 0 THEN (caught / k) / (p / n) END AS Lift_10pct
FROM k, c"""

CAPTURE_CURVE_SQL = f"""WITH {q.UNIQUE_TXNS},
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t),
v AS (SELECT DISTINCT failed_attempts AS v FROM t WHERE failed_attempts IS NOT NULL)
SELECT v AS failed_attempts,
       (SELECT count(*) FILTER (WHERE is_fraud = 1 AND failed_attempts >= v) FROM t) * 100.0 / p AS pct_fraud_captured,
       (SELECT count(*) FILTER (WHERE failed_attempts >= v) FROM t) * 100.0 / n AS pct_flagged
FROM v, o"""
