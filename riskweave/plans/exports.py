"""Published outputs of the evaluation: comparison and threshold tables, score export and dashboard extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import PRODUCTION_MODEL_ID, RAW_FEATURES, TIER_1, TIER_EDGES
from riskweave.operators import evaluation
from riskweave.operators.checks import CheckFailed
from riskweave.sources.scores import scored_transactions
from riskweave.sources.tables import transactions


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def publish(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Compute a result once, export it as headed CSV and return its stored rows."""
    df.write.mode("overwrite").parquet(f"{path}_rows")
    stored = df.sparkSession.read.parquet(f"{path}_rows")
    write_csv(stored, path, single_file)
    return stored


def audit_export(spark: SparkSession, path: str) -> DataFrame:
    """Re-read a headed CSV export: its row count, column count and the columns holding nulls."""
    df = spark.read.option("header", True).csv(path)
    a = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns]).first().asDict()
    rows = a.pop("rows")
    with_nulls = sorted(c for c, n in a.items() if n)
    return spark.createDataFrame([(path, rows, len(df.columns), with_nulls)], "path string, rows long, columns int, columns_with_nulls array<string>")


def run_final_evaluation(spark: SparkSession, base: str, out: str, rate_band=(1.0, 20.0)) -> DataFrame:
    """Check the test fraud rate, then publish the test-set comparison as one headed CSV file."""
    scored = scored_transactions(spark, base, "test")
    rate = scored.select("transaction_id", "is_fraud").dropDuplicates(["transaction_id"]).agg(F.avg(F.col("is_fraud").cast("double")) * 100).first()[0]
    if rate is None or not (rate_band[0] <= rate <= rate_band[1]):
        raise CheckFailed(f"test fraud rate {rate} outside {rate_band}")
    return publish(evaluation.final_model_evaluation(spark, base), f"{out}/test_set_comparison", single_file=True)


def run_threshold_table(spark: SparkSession, base: str, out: str) -> DataFrame:
    return publish(evaluation.threshold_decision_table(spark, base), f"{out}/threshold_decision_table", single_file=True)


def run_export_risk_tiers(spark: SparkSession, base: str, out: str, edges=TIER_EDGES, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """Publish the score export and dashboard extract, check tier 1, and audit the export."""
    evaluation.export_risk_tiers(spark, base, edges, model_id).write.mode("overwrite").parquet(f"{out}/tiers")
    tiers = spark.read.parquet(f"{out}/tiers")
    write_csv(tiers, f"{out}/score_export")
    extract = transactions(spark, base).select("transaction_id", *RAW_FEATURES).join(tiers, "transaction_id")
    write_csv(extract.select(*RAW_FEATURES, "is_fraud", "fraud_probability", "risk_tier"), f"{out}/dashboard_extract")
    check = tiers.agg(F.count_if(F.col("risk_tier") == TIER_1).alias("t1"), F.count_if(F.col("fraud_probability") >= edges[1]).alias("hi")).first()
    if check["t1"] != check["hi"]:
        raise CheckFailed(f"tier 1 holds {check['t1']} rows but {check['hi']} scores are at or above {edges[1]}")
    return audit_export(spark, f"{out}/score_export").unionByName(audit_export(spark, f"{out}/dashboard_extract"))
