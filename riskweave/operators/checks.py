"""Data-quality and modeling-contract checks.

Each check returns rows of (check, observed, expected, passed) computed in one
aggregate; a strict mode fails the job when any check fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import ANALYSIS_COLUMNS, NON_FEATURE_COLUMNS
from riskweave.ml.features import engineered_columns
from riskweave.sources.tables import raw_transactions, transactions


class CheckFailed(AssertionError):
    """Raised by strict checks."""


def enforce(report: DataFrame, strict: bool) -> DataFrame:
    """In strict mode, fail when any row has ``passed = false``; return the report either way."""
    if strict:
        failed = [r["check"] if "check" in r.asDict() else r[0] for r in report.where(~F.col("passed")).collect()]
        if failed:
            raise CheckFailed(f"failed checks: {failed}")
    return report


def input_contract(df: DataFrame, strict: bool = False, rate_band=(1.0, 20.0)) -> DataFrame:
    """Columns, keys, labels and fraud rate of a stored transaction table."""
    present = sum(1 for c in ANALYSIS_COLUMNS if c in df.columns)
    ids = df.select("transaction_id", "is_fraud").dropDuplicates(["transaction_id"])
    a = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_fraud").isNull()).alias("null_labels"),
        F.count_if(F.col("is_fraud").isNotNull() & ~F.col("is_fraud").isin(0, 1)).alias("bad_labels"),
    ).crossJoin(ids.agg(F.count(F.lit(1)).alias("ids"), (F.avg(F.col("is_fraud").cast("double")) * 100).alias("rate")))
    lo, hi = rate_band
    def check(name, observed, expected, passed):
        return F.struct(
            F.lit(name).alias("check"), observed.cast("double").alias("observed"), F.lit(expected).alias("expected"), passed.alias("passed")
        )

    rows = F.array(
        check("required_columns", F.lit(float(present)), str(len(ANALYSIS_COLUMNS)), F.lit(present == len(ANALYSIS_COLUMNS))),
        check("rows", F.col("rows"), "> 0", F.col("rows") > 0),
        check("repeated_ids", F.col("rows") - F.col("ids"), "0", F.col("rows") == F.col("ids")),
        check("null_labels", F.col("null_labels"), "0", F.col("null_labels") == 0),
        check("bad_labels", F.col("bad_labels"), "0", F.col("bad_labels") == 0),
        check("fraud_rate_pct", F.col("rate"), f"{lo:g}–{hi:g}", F.coalesce(F.col("rate").between(lo, hi), F.lit(False))),
    )
    return enforce(a.select(F.inline(rows)), strict)


def check_input_contract(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Validate the stored transaction table before modeling."""
    return input_contract(raw_transactions(spark, base), strict)


SIGNAL_BANDS = (("high_risk_attempts", 0.13, 0.16), ("night_international", 0.11, 0.14), ("high_risk_merchant", 0.08, 0.095))


def check_signal_bands(spark: SparkSession, base: str, bands=SIGNAL_BANDS, strict: bool = False) -> DataFrame:
    """Fraud rate where each engineered flag is 1 must lie in its closed band."""
    df = transactions(spark, base).withColumns(engineered_columns(None))  # no band needs the amount cut-off
    a = df.agg(*[F.avg(F.when(F.col(f) == 1, F.col("is_fraud").cast("double"))).alias(f) for f, _, _ in bands])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("fraud_rate"), F.lit(lo).alias("low"), F.lit(hi).alias("high")) for f, lo, hi in bands])
    out = a.select(F.inline(rows)).withColumn("passed", F.coalesce(F.col("fraud_rate").between(F.col("low"), F.col("high")), F.lit(False)))
    if strict:
        enforce(out.withColumnRenamed("feature", "check"), True)
    return out


def drop_non_features(df: DataFrame, keep_key: bool = True) -> DataFrame:
    """Remove identifiers, date, time, city and the label-leaking fraud type (the key may stay)."""
    drop = [c for c in NON_FEATURE_COLUMNS if not (keep_key and c == "transaction_id")]
    return df.drop(*drop)


# Narrow storage types: 0/1 flags, counts and hours as tinyint, bounded integers as smallint, measures as float.
NARROW_TYPES = {
    "hour_of_day": "tinyint", "is_weekend": "tinyint", "is_night_transaction": "tinyint", "is_international": "tinyint",
    "failed_attempts": "tinyint", "pin_changed_recently": "tinyint", "is_fraud": "tinyint",
    "customer_age": "smallint", "credit_score": "smallint", "num_prev_transactions": "smallint", "transaction_freq_monthly": "smallint",
    "account_age_years": "float", "account_balance": "float", "transaction_amount": "float",
    "distance_from_home_km": "float", "time_since_last_txn_hrs": "float",
}


def narrow_types(df: DataFrame, types: dict[str, str] = NARROW_TYPES) -> DataFrame:
    """Cast columns to smaller types and parse the event date.

    Uses Spark's ANSI casts, so a value that overflows its new type fails the
    job rather than wrapping around.  Columns not named keep their type.
    """
    from riskweave.functions.columns import parse_txn_date

    out = df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})
    if "transaction_date" in df.columns and dict(df.dtypes)["transaction_date"] != "date":
        out = out.withColumn("transaction_date", parse_txn_date("transaction_date"))
    return out


def split_balance(splits: DataFrame, tol: float = 0.001) -> DataFrame:
    """Size and fraud rate per split; each rate must be strictly within ``tol`` of the overall rate."""
    g = splits.groupBy("split").agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"))
    overall = splits.agg(F.avg(F.col("is_fraud").cast("double")).alias("overall_rate"))
    return g.crossJoin(F.broadcast(overall)).withColumn("passed", F.abs(F.col("fraud_rate") - F.col("overall_rate")) < tol)
