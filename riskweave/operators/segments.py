"""Segment reports: fraud counts and rates per segment against the overall rate.

Every report is one pass over the de-duplicated transactions: a grouped
aggregate (partial aggregation on the map side, then a shuffle of at most a
few hundred group rows).  Overall totals come from the grouped rows through a
one-row aggregate that is broadcast back, so the raw rows are never scanned
twice and no window ever runs over unaggregated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS
from riskweave.functions.columns import cents, half_up, hundredths, norm_text, parse_txn_date, pct_half_up
from riskweave.operators import sqltext as q
from riskweave.sources.tables import transactions


def rate_counts(df: DataFrame, keys: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """Row and fraud counts per segment (the rate block before ratios)."""
    aggs = [
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
    ]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*aggs)


def with_totals(grouped: DataFrame, cols=("total_transactions", "fraud_count"), names=("all_rows", "all_fraud")) -> DataFrame:
    """Attach report-wide sums of the grouped rows (a broadcast one-row table)."""
    totals = grouped.agg(*[F.sum(c).cast("long").alias(n) for c, n in zip(cols, names)])
    return grouped.crossJoin(F.broadcast(totals))


def rate_report(grouped: DataFrame, key_cols: list[str], overall_name: str = "overall_fraud_rate") -> DataFrame:
    """Rate block with the overall rate and the difference in points."""
    g = with_totals(grouped)
    seg_h = hundredths("fraud_count", "total_transactions")
    all_h = hundredths("all_fraud", "all_rows")
    return g.select(
        *key_cols,
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        pct_half_up("all_fraud", "all_rows").alias(overall_name),
        ((seg_h - all_h) / 100.0).alias("diff_from_avg_pp"),
    )


def _bucket(conditions: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, label in conditions:
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def age_bucket(c: Column) -> Column:
    return _bucket(
        [
            (c.between(18, 25), "1. 18-25"),
            (c.between(26, 35), "2. 26-35"),
            (c.between(36, 50), "3. 36-50"),
            (c.between(51, 65), "4. 51-65"),
            (c > 65, "5. 65+"),
        ]
    )


def credit_bucket(c: Column) -> Column:
    return _bucket(
        [
            (c.between(300, 499), "1. 300-499 (Poor)"),
            (c.between(500, 649), "2. 500-649 (Fair)"),
            (c.between(650, 749), "3. 650-749 (Good)"),
            (c.between(750, 850), "4. 750-850 (Excellent)"),
        ]
    )


def tenure_bucket(c: Column) -> Column:
    return _bucket(
        [
            (c < 1, "1. Under 1 year"),
            (c.between(1, 3), "2. 1-3 years"),
            (c.between(3, 7), "3. 3-7 years"),
            (c > 7, "4. 7+ years"),
        ]
    )


def distance_bucket(c: Column) -> Column:
    return _bucket(
        [
            (c.between(0, 9.99), "1. 0-10km"),
            (c.between(10, 19.99), "2. 10-20km"),
            (c.between(20, 39.99), "3. 20-40km"),
            (c.between(40, 59.99), "4. 40-60km"),
            (c.between(60, 99.99), "5. 60-100km"),
            (c >= 100, "6. 100km+"),
        ]
    )


def bucket_rate_report(df: DataFrame, name: str, bucket: Column) -> DataFrame:
    """Rate report over a labelled bucketing; the null bucket is kept."""
    return rate_report(rate_counts(df, {name: bucket}), [name]).orderBy(F.col(name).asc_nulls_last())


# --- reports over the transaction table -------------------------------------------------


def rate_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Fraud count and rate per merchant category against the overall rate."""
    df = transactions(spark, base)
    out = rate_report(rate_counts(df, {"merchant_category": norm_text("merchant_category")}), ["merchant_category"])
    return out.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_last("merchant_category"))


def rate_by_age(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per customer age band."""
    return bucket_rate_report(transactions(spark, base), "age_bucket", age_bucket(F.col("customer_age")))


def rate_by_credit(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per credit-score band."""
    return bucket_rate_report(transactions(spark, base), "credit_bucket", credit_bucket(F.col("credit_score")))


def rate_by_tenure(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per account-age band (first matching band wins)."""
    return bucket_rate_report(transactions(spark, base), "tenure_bucket", tenure_bucket(F.col("account_age_years")))


def rate_by_distance(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per distance-from-home band; values in the gaps fall in the null band."""
    return bucket_rate_report(
        transactions(spark, base), "distance_bucket", distance_bucket(F.col("distance_from_home_km"))
    )


def channel_pair_counts(df: DataFrame) -> DataFrame:
    """Counts per (payment method, device type): the one aggregate both channel reports use."""
    return rate_counts(df, {"payment_method": norm_text("payment_method"), "device_type": norm_text("device_type")})


def rate_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate per payment method and per device type, stacked in one table.

    Both analyses roll up one small pair aggregate, so the transactions are
    scanned and shuffled once.
    """
    pairs = channel_pair_counts(transactions(spark, base))
    sums = [F.sum("total_transactions").cast("long").alias("total_transactions"), F.sum("fraud_count").cast("long").alias("fraud_count")]
    pay = pairs.groupBy(F.lit("Payment Method").alias("analysis_type"), F.col("payment_method").alias("category")).agg(*sums)
    dev = pairs.groupBy(F.lit("Device Type").alias("analysis_type"), F.col("device_type").alias("category")).agg(*sums)
    both = pay.unionByName(dev)
    overall = pairs.agg(F.sum("total_transactions").alias("all_rows"), F.sum("fraud_count").alias("all_fraud"))
    out = both.crossJoin(F.broadcast(overall)).select(
        "analysis_type",
        "category",
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        ((hundredths("fraud_count", "total_transactions") - hundredths("all_fraud", "all_rows")) / 100.0).alias(
            "diff_from_avg_pp"
        ),
    )
    return out.orderBy(F.desc("analysis_type"), F.desc("fraud_rate_pct"), F.asc_nulls_last("category"))


def top_channel_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k payment x device pairs with the highest fraud rate (no minimum support)."""
    pairs = channel_pair_counts(transactions(spark, base))
    rep = rate_report(pairs, ["payment_method", "device_type"]).drop("overall_fraud_rate")
    return rep.orderBy(
        F.desc("fraud_rate_pct"), F.desc("fraud_count"), F.asc_nulls_last("payment_method"), F.asc_nulls_last("device_type")
    ).limit(k)


def night_international_interaction(spark: SparkSession, base: str) -> DataFrame:
    """Rates of the four night x international segments against an additive expectation."""
    df = transactions(spark, base).where(F.col("is_night_transaction").isNotNull() & F.col("is_international").isNotNull())
    g = rate_counts(df, {"night": F.col("is_night_transaction") == 1, "intl": F.col("is_international") == 1})
    marg = g.agg(
        F.sum("total_transactions").alias("all_rows"),
        F.sum("fraud_count").alias("all_fraud"),
        F.sum(F.when(F.col("night"), F.col("total_transactions")).otherwise(0)).alias("night_rows"),
        F.sum(F.when(F.col("night"), F.col("fraud_count")).otherwise(0)).alias("night_fraud"),
        F.sum(F.when(F.col("intl"), F.col("total_transactions")).otherwise(0)).alias("intl_rows"),
        F.sum(F.when(F.col("intl"), F.col("fraud_count")).otherwise(0)).alias("intl_fraud"),
    )
    seg = F.concat(
        F.when(F.col("night"), "Night").otherwise("Day"), F.lit(" + "), F.when(F.col("intl"), "International").otherwise("Domestic")
    )
    rate_h = hundredths("fraud_count", "total_transactions")
    all_h = hundredths("all_fraud", "all_rows")
    expect_h = hundredths("night_fraud", "night_rows") + hundredths("intl_fraud", "intl_rows") - all_h
    out = g.crossJoin(F.broadcast(marg)).select(
        seg.alias("segment"),
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        (all_h / 100.0).alias("overall_rate"),
        ((rate_h - all_h) / 100.0).alias("diff_from_avg_pp"),
        (expect_h / 100.0).alias("additive_expectation"),
        ((rate_h - expect_h) / 100.0).alias("actual_vs_expected_pp"),
    )
    return out.orderBy("segment")


def pin_change_signal(spark: SparkSession, base: str) -> DataFrame:
    """A recent PIN change as a single review signal: rate, lift, precision, recall."""
    df = transactions(spark, base)
    label = F.when(F.col("pin_changed_recently") == 1, "PIN Changed Recently").otherwise("No PIN Change")
    g = with_totals(rate_counts(df, {"segment_label": label}))
    all_h = hundredths("all_fraud", "all_rows")
    legit = F.col("total_transactions") - F.col("fraud_count")
    return g.select(
        "segment_label",
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        legit.alias("legit_count"),
        (all_h / 100.0).alias("overall_fraud_rate"),
        ((hundredths("fraud_count", "total_transactions") - all_h) / 100.0).alias("diff_from_avg_pp"),
        half_up(F.col("fraud_count") * 10000, F.col("total_transactions") * all_h, 2).alias("relative_lift_x"),
        pct_half_up("fraud_count", "total_transactions").alias("rule_precision_pct"),
        pct_half_up("fraud_count", "all_fraud").alias("rule_recall_pct"),
        half_up(legit, "fraud_count", 1).alias("legit_blocked_per_fraud_caught"),
    ).orderBy(F.desc("fraud_rate_pct"))


def pin_failed_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Fraud caught by a PIN change alone, two or more failures alone, and both."""
    df = transactions(spark, base)
    pin = F.coalesce(F.col("pin_changed_recently") == 1, F.lit(False))
    failed = F.coalesce(F.col("failed_attempts") >= 2, F.lit(False))
    g = with_totals(rate_counts(df, {"pin": pin, "failed": failed}))
    seg = (
        F.when(F.col("pin") & ~F.col("failed"), "PIN Change Only")
        .when(F.col("failed") & ~F.col("pin"), "Failed Attempts >= 2 Only")
        .when(F.col("pin") & F.col("failed"), "BOTH: PIN Change + Failed >= 2")
    )
    legit = F.col("total_transactions") - F.col("fraud_count")
    out = g.select(
        seg.alias("segment"),
        "total_transactions",
        "fraud_count",
        pct_half_up("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        pct_half_up("fraud_count", "all_fraud").alias("pct_of_all_fraud"),
        half_up(legit, "fraud_count", 1).alias("legit_per_fraud_caught"),
    )
    return out.where(F.col("segment").isNotNull()).orderBy(F.desc("fraud_rate_pct"))


def _loss_counts(df: DataFrame, key: str) -> DataFrame:
    fraud = F.col("is_fraud") == 1
    amt = cents("transaction_amount")
    return df.groupBy(norm_text(key).alias(key)).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud).alias("fraud_cases"),
        F.coalesce(F.sum(F.when(fraud, amt)), F.lit(0)).cast("long").alias("loss_cents"),
        F.count(F.when(fraud, amt)).alias("fraud_amounts"),
        F.count(F.when(~fraud, amt)).alias("legit_amounts"),
        F.coalesce(F.sum(F.when(~fraud, amt)), F.lit(0)).cast("long").alias("legit_cents"),
    )


def loss_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Fraud cases, rate and money lost per country, with shares of loss and volume."""
    g = _loss_counts(transactions(spark, base), "country")
    totals = g.agg(F.sum("loss_cents").alias("all_loss"), F.sum("total_transactions").alias("all_rows"))
    out = g.crossJoin(F.broadcast(totals)).select(
        "country",
        "total_transactions",
        "fraud_cases",
        pct_half_up("fraud_cases", "total_transactions").alias("fraud_rate_pct"),
        (F.col("loss_cents") / 100.0).alias("total_fraud_loss_usd"),
        half_up("loss_cents", F.lit(100000000), 3).alias("total_fraud_loss_millions"),
        _mean_amount("loss_cents", "fraud_amounts").alias("avg_fraud_amount"),
        F.when(F.col("all_loss") != 0, pct_half_up("loss_cents", F.abs(F.col("all_loss")))).alias("pct_of_total_loss"),
        pct_half_up("total_transactions", "all_rows").alias("pct_of_total_volume"),
    )
    cols = [
        "country", "total_transactions", "fraud_cases", "fraud_rate_pct", "total_fraud_loss_usd",
        "total_fraud_loss_millions", "avg_fraud_amount", "pct_of_total_loss", "pct_of_total_volume",
    ]
    return out.select(*cols).orderBy(F.desc("total_fraud_loss_usd"), F.asc_nulls_last("country"))


def _mean_amount(cents_col: str, n_col: str) -> Column:
    """Mean of cents rounded half-up to whole cents, in dollars."""
    return F.round(half_up(cents_col, n_col, 0) / 100.0, 2)


def loss_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Fraud cases, rate and loss per merchant category with a fraud profile label."""
    g = _loss_counts(transactions(spark, base), "merchant_category")
    totals = g.agg(F.sum("loss_cents").alias("all_loss"))
    out = g.crossJoin(F.broadcast(totals)).select(
        "merchant_category",
        "total_transactions",
        "fraud_cases",
        (F.col("total_transactions") - F.col("fraud_cases")).alias("legit_transactions"),
        pct_half_up("fraud_cases", "total_transactions").alias("fraud_rate_pct"),
        (F.col("loss_cents") / 100.0).alias("total_fraud_loss_usd"),
        half_up("loss_cents", F.lit(100000000), 3).alias("total_loss_millions"),
        _mean_amount("loss_cents", "fraud_amounts").alias("avg_fraud_amount"),
        _mean_amount("legit_cents", "legit_amounts").alias("avg_legit_amount"),
        F.when(F.col("all_loss") != 0, pct_half_up("loss_cents", F.abs(F.col("all_loss")))).alias("pct_of_total_loss"),
    )
    profile = (
        F.when((F.col("fraud_rate_pct") > 7) & (F.col("avg_fraud_amount") < 200), "HIGH-RATE / LOW-VALUE")
        .when(F.col("avg_fraud_amount") > 300, "HIGH-VALUE / MODERATE-RATE")
        .otherwise("BASELINE")
    )
    return out.withColumn("fraud_profile", profile).orderBy(F.desc("total_fraud_loss_usd"), F.asc_nulls_last("merchant_category"))


def rate_by_category_level(spark: SparkSession, base: str, cols=CATEGORY_COLUMNS) -> DataFrame:
    """Fraud rate of every level of the categorical columns, marking levels above the overall rate.

    The columns are stacked into (feature, level) rows inside the scan, so all
    four features share one aggregate.
    """
    df = transactions(spark, base)
    stacked = df.select(
        "is_fraud",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), norm_text(c).alias("level")) for c in cols])).alias("s"),
    ).select("s.feature", "s.level", "is_fraud")
    g = rate_counts(stacked, {"feature": F.col("feature"), "level": F.col("level")})
    overall = df.agg(F.avg(F.col("is_fraud").cast("double")).alias("overall"))
    out = g.crossJoin(F.broadcast(overall)).select(
        "feature",
        "level",
        "total_transactions",
        "fraud_count",
        (F.col("fraud_count") / F.col("total_transactions")).alias("fraud_rate"),
        (F.col("fraud_count") * F.lit(1.0) / F.col("total_transactions") > F.col("overall")).alias("above_overall"),
    )
    return out.orderBy("feature", F.desc("fraud_rate"), F.asc_nulls_last("level"))


def _plain_rate(g: DataFrame, key: str) -> DataFrame:
    return g.select(key, "total_transactions", "fraud_count", (F.col("fraud_count") / F.col("total_transactions")).alias("fraud_rate"))


def rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Fraud count and rate per hour of day (null hour is its own group)."""
    g = rate_counts(transactions(spark, base), {"hour_of_day": F.col("hour_of_day")})
    return _plain_rate(g, "hour_of_day").orderBy(F.asc_nulls_last("hour_of_day"))


def rate_by_weekend(spark: SparkSession, base: str) -> DataFrame:
    """Fraud count and rate on weekdays and weekends."""
    day = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    return _plain_rate(rate_counts(transactions(spark, base), {"day_type": day}), "day_type").orderBy("day_type")


def monthly_fraud_trend(spark: SparkSession, base: str) -> DataFrame:
    """Fraud count and rate per calendar month; months with no rows are not filled."""
    df = transactions(spark, base).withColumn("_d", parse_txn_date("transaction_date")).where(F.col("_d").isNotNull())
    g = rate_counts(df, {"month": F.date_format("_d", "yyyy-MM")})
    return _plain_rate(g, "month").orderBy("month")


DISTANCE_EDGES = (0.0, 10.0, 20.0, 40.0, 60.0, 100.0, 300.0)


def rate_by_interval(df: DataFrame, col: str, edges=DISTANCE_EDGES) -> DataFrame:
    """Fraud rate (4 places) in left-closed bins; empty bins and out-of-range rows are dropped."""
    c = F.col(col)
    lower = upper = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (c >= lo) & (c < hi)
        lower = F.when(cond, F.lit(float(lo))) if lower is None else lower.when(cond, F.lit(float(lo)))
        upper = F.when(cond, F.lit(float(hi))) if upper is None else upper.when(cond, F.lit(float(hi)))
    g = rate_counts(df.where(c.isNotNull()), {"bin_lower": lower, "bin_upper": upper}).where(F.col("bin_lower").isNotNull())
    return g.select(
        "bin_lower", "bin_upper", "total_transactions", "fraud_count",
        half_up("fraud_count", "total_transactions", 4).alias("fraud_rate"),
    ).orderBy("bin_lower")


def rate_by_distance_interval(spark: SparkSession, base: str) -> DataFrame:
    """Fraud rate in left-closed distance-from-home bins up to 300 km."""
    return rate_by_interval(transactions(spark, base), "distance_from_home_km")


def fraud_type_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each stored fraud type among fraud rows."""
    fr = transactions(spark, base).where(F.col("is_fraud") == 1)
    g = fr.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("fraud_count"))
    tot = g.agg(F.sum("fraud_count").alias("all_fraud"))
    return (
        g.crossJoin(F.broadcast(tot))
        .select("fraud_type", "fraud_count", (F.col("fraud_count") * 100.0 / F.col("all_fraud")).alias("share_pct"))
        .orderBy(F.desc("fraud_count"), F.asc_nulls_last("fraud_type"))
    )


# --- reference SQL (DuckDB) ----------------------------------------------------------------


def _rate_sql(key_expr: str, key: str, overall: str = "overall_fraud_rate") -> str:
    return f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT {key_expr} AS {key}, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM t GROUP BY 1),
o AS (SELECT sum(total_transactions) AS n, sum(fraud_count) AS p FROM g)
SELECT {key}, total_transactions, fraud_count,
       {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       {q.pct('p', 'n')} AS {overall},
       ({q.hundredths('fraud_count', 'total_transactions')} - {q.hundredths('p', 'n')}) / 100.0 AS diff_from_avg_pp
FROM g, o"""


RATE_BY_MERCHANT_SQL = _rate_sql(q.norm("merchant_category"), "merchant_category")

RATE_BY_AGE_SQL = _rate_sql(
    "CASE WHEN customer_age BETWEEN 18 AND 25 THEN '1. 18-25' WHEN customer_age BETWEEN 26 AND 35 THEN '2. 26-35' "
    "WHEN customer_age BETWEEN 36 AND 50 THEN '3. 36-50' WHEN customer_age BETWEEN 51 AND 65 THEN '4. 51-65' "
    "WHEN customer_age > 65 THEN '5. 65+' END",
    "age_bucket",
)

RATE_BY_CREDIT_SQL = _rate_sql(
    "CASE WHEN credit_score BETWEEN 300 AND 499 THEN '1. 300-499 (Poor)' WHEN credit_score BETWEEN 500 AND 649 "
    "THEN '2. 500-649 (Fair)' WHEN credit_score BETWEEN 650 AND 749 THEN '3. 650-749 (Good)' "
    "WHEN credit_score BETWEEN 750 AND 850 THEN '4. 750-850 (Excellent)' END",
    "credit_bucket",
)

RATE_BY_TENURE_SQL = _rate_sql(
    "CASE WHEN account_age_years < 1 THEN '1. Under 1 year' WHEN account_age_years BETWEEN 1 AND 3 THEN '2. 1-3 years' "
    "WHEN account_age_years BETWEEN 3 AND 7 THEN '3. 3-7 years' WHEN account_age_years > 7 THEN '4. 7+ years' END",
    "tenure_bucket",
)

RATE_BY_DISTANCE_SQL = _rate_sql(
    "CASE WHEN distance_from_home_km BETWEEN 0 AND 9.99 THEN '1. 0-10km' "
    "WHEN distance_from_home_km BETWEEN 10 AND 19.99 THEN '2. 10-20km' "
    "WHEN distance_from_home_km BETWEEN 20 AND 39.99 THEN '3. 20-40km' "
    "WHEN distance_from_home_km BETWEEN 40 AND 59.99 THEN '4. 40-60km' "
    "WHEN distance_from_home_km BETWEEN 60 AND 99.99 THEN '5. 60-100km' "
    "WHEN distance_from_home_km >= 100 THEN '6. 100km+' END",
    "distance_bucket",
)

RATE_BY_CHANNEL_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS (SELECT 'Payment Method' AS analysis_type, {q.norm('payment_method')} AS category, is_fraud FROM t
      UNION ALL SELECT 'Device Type', {q.norm('device_type')}, is_fraud FROM t),
g AS (SELECT analysis_type, category, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM s GROUP BY 1, 2),
o AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM t)
SELECT analysis_type, category, total_transactions, fraud_count,
       {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       ({q.hundredths('fraud_count', 'total_transactions')} - {q.hundredths('p', 'n')}) / 100.0 AS diff_from_avg_pp
FROM g, o"""

TOP_CHANNEL_PAIRS_SQL = f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT {q.norm('payment_method')} AS payment_method, {q.norm('device_type')} AS device_type,
             count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM t GROUP BY 1, 2),
o AS (SELECT sum(total_transactions) AS n, sum(fraud_count) AS p FROM g)
SELECT payment_method, device_type, total_transactions, fraud_count,
       {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       ({q.hundredths('fraud_count', 'total_transactions')} - {q.hundredths('p', 'n')}) / 100.0 AS diff_from_avg_pp
FROM g, o ORDER BY fraud_rate_pct DESC, fraud_count DESC, payment_method ASC NULLS LAST, device_type ASC NULLS LAST
LIMIT 10"""

NIGHT_INTERNATIONAL_INTERACTION_SQL = f"""WITH {q.UNIQUE_TXNS},
f AS (SELECT * FROM t WHERE is_night_transaction IS NOT NULL AND is_international IS NOT NULL),
g AS (SELECT is_night_transaction = 1 AS night, is_international = 1 AS intl, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM f GROUP BY 1, 2),
m AS (SELECT {q.hundredths("count(*) FILTER (WHERE is_fraud = 1)", "count(*)")} AS all_h,
             {q.hundredths("count(*) FILTER (WHERE is_fraud = 1 AND is_night_transaction = 1)", "count(*) FILTER (WHERE is_night_transaction = 1)")} AS night_h,
             {q.hundredths("count(*) FILTER (WHERE is_fraud = 1 AND is_international = 1)", "count(*) FILTER (WHERE is_international = 1)")} AS intl_h
      FROM f)
SELECT CASE WHEN night THEN 'Night' ELSE 'Day' END || ' + ' || CASE WHEN intl THEN 'International' ELSE 'Domestic' END AS segment,
       total_transactions, fraud_count, {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       all_h / 100.0 AS overall_rate,
       ({q.hundredths('fraud_count', 'total_transactions')} - all_h) / 100.0 AS diff_from_avg_pp,
       (night_h + intl_h - all_h) / 100.0 AS additive_expectation,
       ({q.hundredths('fraud_count', 'total_transactions')} - (night_h + intl_h - all_h)) / 100.0 AS actual_vs_expected_pp
FROM g, m"""

PIN_CHANGE_SIGNAL_SQL = f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT CASE WHEN pin_changed_recently = 1 THEN 'PIN Changed Recently' ELSE 'No PIN Change' END AS segment_label,
             count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM t GROUP BY 1),
o AS (SELECT sum(total_transactions) AS n, sum(fraud_count) AS p FROM g),
h AS (SELECT g.*, n, p, {q.hundredths('p', 'n')} AS all_h FROM g, o)
SELECT segment_label, total_transactions, fraud_count, {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       total_transactions - fraud_count AS legit_count, all_h / 100.0 AS overall_fraud_rate,
       ({q.hundredths('fraud_count', 'total_transactions')} - all_h) / 100.0 AS diff_from_avg_pp,
       {q.ratio('fraud_count * 10000', 'total_transactions * all_h', 2)} AS relative_lift_x,
       {q.pct('fraud_count', 'total_transactions')} AS rule_precision_pct,
       {q.pct('fraud_count', 'p')} AS rule_recall_pct,
       {q.ratio('total_transactions - fraud_count', 'fraud_count', 1)} AS legit_blocked_per_fraud_caught
FROM h"""

PIN_FAILED_OVERLAP_SQL = f"""WITH {q.UNIQUE_TXNS},
c AS (SELECT coalesce(pin_changed_recently = 1, false) AS pin, coalesce(failed_attempts >= 2, false) AS failed, is_fraud FROM t),
g AS (SELECT CASE WHEN pin AND NOT failed THEN 'PIN Change Only' WHEN failed AND NOT pin THEN 'Failed Attempts >= 2 Only'
                  WHEN pin AND failed THEN 'BOTH: PIN Change + Failed >= 2' END AS segment,
             count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count FROM c GROUP BY 1),
o AS (SELECT count(*) FILTER (WHERE is_fraud = 1) AS p FROM t)
SELECT segment, total_transactions, fraud_count, {q.pct('fraud_count', 'total_transactions')} AS fraud_rate_pct,
       {q.pct('fraud_count', 'p')} AS pct_of_all_fraud,
       {q.ratio('total_transactions - fraud_count', 'fraud_count', 1)} AS legit_per_fraud_caught
FROM g, o WHERE segment IS NOT NULL"""

_CENTS = "CAST(round(CAST(transaction_amount AS DECIMAL(20,2)) * 100) AS BIGINT)"


def _loss_sql(key: str) -> str:
    return f"""g AS (SELECT {q.norm(key)} AS {key}, count(*) AS total_transactions,
             count(*) FILTER (WHERE is_fraud = 1) AS fraud_cases,
             coalesce(sum({_CENTS}) FILTER (WHERE is_fraud = 1), 0) AS loss_cents,
             count(transaction_amount) FILTER (WHERE is_fraud = 1) AS fraud_amounts,
             coalesce(sum({_CENTS}) FILTER (WHERE is_fraud = 0), 0) AS legit_cents,
             count(transaction_amount) FILTER (WHERE is_fraud = 0) AS legit_amounts
      FROM t GROUP BY 1),
o AS (SELECT sum(loss_cents) AS all_loss, sum(total_transactions) AS n FROM g)"""


def _signed_ratio(num: str, den: str, places: int, scale: int = 1) -> str:
    f = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num}) * {2 * scale * f} + ({den})) // (2 * ({den}))) / {f}.0 END"
    )


LOSS_BY_COUNTRY_SQL = f"""WITH {q.UNIQUE_TXNS}, {_loss_sql('country')}
SELECT country, total_transactions, fraud_cases, {q.pct('fraud_cases', 'total_transactions')} AS fraud_rate_pct,
       loss_cents / 100.0 AS total_fraud_loss_usd,
       {_signed_ratio('loss_cents', '100000000', 3)} AS total_fraud_loss_millions,
       round({_signed_ratio('loss_cents', 'fraud_amounts', 0)} / 100.0, 2) AS avg_fraud_amount,
       CASE WHEN all_loss <> 0 THEN {_signed_ratio('loss_cents', 'abs(all_loss)', 2, 100)} END AS pct_of_total_loss,
       {q.pct('total_transactions', 'n')} AS pct_of_total_volume
FROM g, o"""

LOSS_BY_MERCHANT_SQL = f"""WITH {q.UNIQUE_TXNS}, {_loss_sql('merchant_category')},
r AS (SELECT merchant_category, total_transactions, fraud_cases, total_transactions - fraud_cases AS legit_transactions,
       {q.pct('fraud_cases', 'total_transactions')} AS fraud_rate_pct,
       loss_cents / 100.0 AS total_fraud_loss_usd,
       {_signed_ratio('loss_cents', '100000000', 3)} AS total_loss_millions,
       round({_signed_ratio('loss_cents', 'fraud_amounts', 0)} / 100.0, 2) AS avg_fraud_amount,
       round({_signed_ratio('legit_cents', 'legit_amounts', 0)} / 100.0, 2) AS avg_legit_amount,
       CASE WHEN all_loss <> 0 THEN {_signed_ratio('loss_cents', 'abs(all_loss)', 2, 100)} END AS pct_of_total_loss
FROM g, o)
SELECT *, CASE WHEN fraud_rate_pct > 7 AND avg_fraud_amount < 200 THEN 'HIGH-RATE / LOW-VALUE'
               WHEN avg_fraud_amount > 300 THEN 'HIGH-VALUE / MODERATE-RATE' ELSE 'BASELINE' END AS fraud_profile
FROM r"""

RATE_BY_CATEGORY_LEVEL_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {q.norm(c)} AS level, is_fraud FROM t" for c in CATEGORY_COLUMNS)}),
g AS (SELECT feature, level, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
      FROM s GROUP BY 1, 2),
o AS (SELECT avg(is_fraud::DOUBLE) AS overall FROM t)
SELECT feature, level, total_transactions, fraud_count, fraud_count / total_transactions AS fraud_rate,
       fraud_count / total_transactions > overall AS above_overall FROM g, o"""

RATE_BY_HOUR_SQL = f"""WITH {q.UNIQUE_TXNS}
SELECT hour_of_day, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate FROM t GROUP BY 1"""

RATE_BY_WEEKEND_SQL = f"""WITH {q.UNIQUE_TXNS}
SELECT CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS day_type, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate FROM t GROUP BY 1"""

MONTHLY_FRAUD_TREND_SQL = f"""WITH {q.UNIQUE_TXNS},
d AS (SELECT coalesce(CASE WHEN regexp_full_match(transaction_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
                      CASE WHEN regexp_full_match(transaction_date, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(transaction_date, '%d/%m/%Y') END) AS d,
             is_fraud FROM t)
SELECT strftime(d, '%Y-%m') AS month, count(*) AS total_transactions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate FROM d WHERE d IS NOT NULL GROUP BY 1"""

RATE_BY_DISTANCE_INTERVAL_SQL = f"""WITH {q.UNIQUE_TXNS},
b AS (SELECT CASE {' '.join(f'WHEN distance_from_home_km >= {lo} AND distance_from_home_km < {hi} THEN {float(lo)}' for lo, hi in zip(DISTANCE_EDGES[:-1], DISTANCE_EDGES[1:]))} END AS bin_lower,
             CASE {' '.join(f'WHEN distance_from_home_km >= {lo} AND distance_from_home_km < {hi} THEN {float(hi)}' for lo, hi in zip(DISTANCE_EDGES[:-1], DISTANCE_EDGES[1:]))} END AS bin_upper,
             is_fraud FROM t)
SELECT bin_lower::DOUBLE AS bin_lower, bin_upper::DOUBLE AS bin_upper, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
       {q.ratio("count(*) FILTER (WHERE is_fraud = 1)", "count(*)", 4)} AS fraud_rate
FROM b WHERE bin_lower IS NOT NULL GROUP BY 1, 2"""

FRAUD_TYPE_BREAKDOWN_SQL = f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT fraud_type, count(*) AS fraud_count FROM t WHERE is_fraud = 1 GROUP BY 1)
SELECT fraud_type, fraud_count, fraud_count * 100.0 / sum(fraud_count) OVER () AS share_pct FROM g"""
