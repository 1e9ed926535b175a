"""Explanations of the production model: per-row tree attributions and their ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.ml.models import SEED, production_model
from riskweave.ml.trees import ensemble_shap
from riskweave.operators.sampling import stratified_quota_sample


def attributions(spark: SparkSession, model, names: list[str], rows: DataFrame) -> DataFrame:
    """(transaction_id, is_fraud, base_value, log_odds, shap array) for each row.

    ``log_odds`` equals ``base_value`` plus the sum of the attributions.
    """
    ens = model.stages[-1].ensemble()
    base_value = 2.0 * ens.expected_margin()
    vectors = model.stages[0].transform(rows).select("transaction_id", "is_fraud", vector_to_array("features").alias("features"))

    def per_batch(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["features"].to_numpy())
            phi = ensemble_shap(ens, x)
            margin = 2.0 * ens.margin(x)
            yield pd.DataFrame(
                {
                    "transaction_id": pdf["transaction_id"],
                    "is_fraud": pdf["is_fraud"],
                    "base_value": base_value,
                    "log_odds": margin,
                    "shap": list(phi),
                }
            )

    return vectors.mapInPandas(per_batch, "transaction_id string, is_fraud int, base_value double, log_odds double, shap array<double>")


def explanation_sample(splits: DataFrame, n: int = 10000, seed: int = SEED) -> DataFrame:
    """A stratified sample of validation rows (all of them when there are fewer)."""
    val = splits.where(F.col("split") == "validation")
    chosen = stratified_quota_sample(val.select("transaction_id", "is_fraud"), n, seed).select("transaction_id")
    return val.join(chosen, "transaction_id")


def shap_values(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """Per-row attributions of the production model on a stratified validation sample."""
    model, names, splits, _ = production_model(spark, base)
    return attributions(spark, model, names, explanation_sample(splits, n))


def rank_attributions(values: DataFrame, names: list[str]) -> DataFrame:
    """Mean absolute attribution per feature with a 1-based rank (ties by feature name)."""
    spark = values.sparkSession
    per = values.select(F.posexplode("shap").alias("pos", "v")).groupBy("pos").agg(F.avg(F.abs("v")).alias("mean_abs_shap"))
    lookup = spark.createDataFrame(list(enumerate(names)), "pos int, feature string")
    # The ranking window runs over one row per model feature.
    w = Window.orderBy(F.desc("mean_abs_shap"), F.asc("feature"))
    return lookup.join(per, "pos").select("feature", "mean_abs_shap").withColumn("rank", F.row_number().over(w).cast("int")).orderBy("rank")


def shap_importance(spark: SparkSession, base: str, n: int = 10000) -> DataFrame:
    """Mean absolute attribution of each production-model feature, ranked."""
    model, names, splits, _ = production_model(spark, base)
    return rank_attributions(attributions(spark, model, names, explanation_sample(splits, n)), names)


def write_shap_importance(spark: SparkSession, base: str, path: str) -> None:
    shap_importance(spark, base).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


# Expected placement of features in the attribution ranking: top (rank <= 10), mid (11-40), zero (> 40).
FEATURE_EXPECTATIONS = (
    ("failed_attempts", "top"),
    ("is_night_transaction", "top"),
    ("is_international", "top"),
    ("high_risk_attempts", "top"),
    ("pin_changed_recently", "mid"),
    ("time_since_last_txn_hrs", "mid"),
    ("is_weekend", "zero"),
    ("distance_from_home_km", "zero"),
)
RANK_BANDS = {"top": (1, 10), "mid": (11, 40), "zero": (41, 10**9)}


def feature_rank_check(ranking: DataFrame, expectations=FEATURE_EXPECTATIONS) -> DataFrame:
    spark = ranking.sparkSession
    exp = spark.createDataFrame(
        [(f, e, RANK_BANDS[e][0], RANK_BANDS[e][1]) for f, e in expectations], "feature string, expectation string, lo int, hi int"
    )
    x = exp.join(ranking.select("feature", "rank"), "feature", "left")
    return x.select("feature", "expectation", "rank", F.coalesce(F.col("rank").between(F.col("lo"), F.col("hi")), F.lit(False)).alias("passed"))


def check_feature_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Does the attribution ranking agree with what the exploratory analysis expects?"""
    return feature_rank_check(shap_importance(spark, base))
