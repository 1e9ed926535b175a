"""The scored-transaction table built from the score log.

``score_log`` may hold exact repeats and re-scores.  Per (transaction, model)
the row with the latest ``scored_at`` wins; rows sharing that timestamp are
identical, so ``max_by`` is deterministic.  Null scores and transactions that
are not in ``card_txns`` are dropped.  Both inputs are shuffled on
``transaction_id`` only: the score log is partitioned by the key before the
"latest" aggregate (which accepts that partitioning), so the join with the
labels needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.tables import labels, read_table

SCORE_COLUMNS = ("transaction_id", "model_id", "Model", "eval_set", "fraud_probability", "is_fraud")


def latest_scores(score_log: DataFrame) -> DataFrame:
    """One row per (transaction_id, model_id): the most recently logged score."""
    latest = (
        score_log.repartition("transaction_id")
        .groupBy("transaction_id", "model_id")
        .agg(F.max_by(F.struct("fraud_probability", "eval_set"), "scored_at").alias("_s"))
    )
    return latest.select("transaction_id", "model_id", "_s.eval_set", "_s.fraud_probability")


def model_names(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_registry").select("model_id", F.col("model_name").alias("Model"))


def scored_transactions(spark: SparkSession, base: str, eval_set: str | None = "test", model_ids=None) -> DataFrame:
    """Latest valid score per (transaction, model) with its label and model name.

    The model registry is a fixed catalogue (one row per trained model), so
    its join is left to Spark's size-based broadcast choice.
    """
    log = read_table(spark, base, "score_log")
    if eval_set is not None:
        log = log.where(F.col("eval_set") == eval_set)
    if model_ids is not None:
        log = log.where(F.col("model_id").isin(list(model_ids)))
    scores = latest_scores(log).where(F.col("fraud_probability").isNotNull())
    joined = scores.join(labels(spark, base), "transaction_id")
    return joined.join(model_names(spark, base), "model_id").select(*SCORE_COLUMNS)


# Reference SQL fragment: the same table in DuckDB.
SCORED_SQL = """lab AS (SELECT DISTINCT transaction_id, is_fraud FROM card_txns),
latest AS (SELECT transaction_id, model_id, arg_max_null(fraud_probability, scored_at) AS fraud_probability,
                  arg_max(eval_set, scored_at) AS eval_set
           FROM (SELECT DISTINCT * FROM score_log) GROUP BY 1, 2),
sc AS (SELECT l.transaction_id, l.model_id, m.model_name AS Model, l.eval_set, l.fraud_probability, lab.is_fraud
       FROM latest l JOIN lab USING (transaction_id) JOIN model_registry m USING (model_id)
       WHERE l.fraud_probability IS NOT NULL)"""
