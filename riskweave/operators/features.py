"""Feature operators over the transaction table: engineered flags and design vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, RAW_FEATURES
from riskweave.ml.features import ENGINEERED, LAYOUTS, FeatureEncoder, FeatureEncoderModel, add_engineered, category_levels, layout_names
from riskweave.operators import sqltext
from riskweave.sources.tables import raw_transactions, transactions, unique_transactions


def engineer_features(spark: SparkSession, base: str) -> DataFrame:
    """The five engineered risk features per transaction (amount cut-off from this batch's p95)."""
    df = add_engineered(transactions(spark, base))
    return df.select("transaction_id", *[F.col(c).cast("int").alias(c) for c in ENGINEERED])


def simplified_features(spark: SparkSession, base: str) -> DataFrame:
    """The reduced feature set whose risk score is the share of three signals (0, 1/3, 2/3, 1)."""
    df = add_engineered(transactions(spark, base))
    simple = (F.coalesce(F.col("is_night_transaction"), F.lit(0)) + F.coalesce(F.col("is_international"), F.lit(0)) + F.col("high_risk_attempts")) / 3.0
    return df.select(
        "transaction_id", "high_risk_attempts", "night_international", "high_risk_merchant", simple.alias("simple_risk_score"), "high_value_transaction"
    )


#: Each transaction once, and a linear encoder fitted on them: what the vectors of every layout are made from.
Prepared = tuple[DataFrame, FeatureEncoderModel]


def prepare_encoding(spark: SparkSession, base: str) -> Prepared:
    """Find repeated transactions and fit the statistics once, to encode several layouts."""
    rows = unique_transactions(spark, base, "transaction_id", *RAW_FEATURES)
    return rows, FeatureEncoder(layout="linear").fit(rows)


def _encoded(spark: SparkSession, base: str, layout: str, prepared: Prepared | None = None) -> tuple[DataFrame, list[str]]:
    if prepared:
        rows, model = prepared[0], prepared[1].for_layout(layout)
    else:
        model = FeatureEncoder(layout=layout).fit(unique_transactions(spark, base, "transaction_id", *RAW_FEATURES))
        rows = transactions(spark, base)
    return model.transform_array(rows).select("transaction_id", "features"), model.feature_names()


def encode_linear_features(spark: SparkSession, base: str, prepared: Prepared | None = None) -> DataFrame:
    """The logistic model's design vector (scaled numerics, indicators, flags) per transaction."""
    return _encoded(spark, base, "linear", prepared)[0]


def encode_tree_features(spark: SparkSession, base: str, prepared: Prepared | None = None) -> DataFrame:
    """The production boosted model's design vector (indicators, flags, raw numerics) per transaction."""
    return _encoded(spark, base, "tree", prepared)[0]


def encoded_feature_names(spark: SparkSession, base: str, layouts=tuple(LAYOUTS)) -> DataFrame:
    """The name of every position of each layout's vector: (layout, position, feature)."""
    levels = category_levels(raw_transactions(spark, base), CATEGORY_COLUMNS)
    named = [(layout, i, name) for layout in layouts for i, name in enumerate(layout_names(layout, levels))]
    return spark.createDataFrame(named, "layout string, position int, feature string")


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_ENGINEERED_SQL = """WITH t AS (SELECT DISTINCT * FROM card_txns),
cut AS (SELECT quantile_cont(transaction_amount, 0.95) AS p95 FROM t WHERE NOT isnan(transaction_amount)),
e AS (SELECT transaction_id, is_night_transaction, is_international,
             coalesce(CAST(failed_attempts >= 2 AS INT), 0) AS high_risk_attempts,
             CAST(coalesce(is_night_transaction, 0) = 1 AND coalesce(is_international, 0) = 1 AS INT) AS night_international,
             coalesce(CAST(lower(trim(merchant_category)) IN ('atm withdrawal', 'jewelry', 'crypto exchange') AS INT), 0) AS high_risk_merchant,
             {score}::INT AS compound_risk_score,
             coalesce(CAST(transaction_amount >= p95 AS INT), 0) AS high_value_transaction
      FROM t, cut)"""

ENGINEER_FEATURES_SQL = _ENGINEERED_SQL.format(score=sqltext.RISK_SCORE) + """
SELECT transaction_id, high_risk_attempts, night_international, high_risk_merchant, compound_risk_score, high_value_transaction FROM e"""

SIMPLIFIED_FEATURES_SQL = _ENGINEERED_SQL.format(score="0") + """
SELECT transaction_id, high_risk_attempts, night_international, high_risk_merchant,
       (coalesce(is_night_transaction, 0) + coalesce(is_international, 0) + high_risk_attempts) / 3.0 AS simple_risk_score,
       high_value_transaction FROM e"""
