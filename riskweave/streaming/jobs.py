"""Structured Streaming jobs over arriving transactions and feed lines.

All jobs checkpoint their progress, so a stopped query restarts where it
left off.  Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` writer whose output for an epoch is a pure function of the
input seen so far, so re-running an epoch after a failure changes nothing.

* ``run_feed_upsert_stream``: each micro-batch writes its typed records and
  quarantined lines under its epoch (overwritten on a re-run).  Lines that
  arrive before their file's header wait and are parsed with it.  A trigger
  never touches the transaction table: reading merges the stored rows with
  all records, in the total order of the batch upsert, so the result does not
  depend on batch boundaries, file order or restarts.
* ``run_daily_counts_stream``: de-duplicates arriving transactions by id
  (state keyed by id; optionally bounded by an arrival-time horizon), marks
  rows received 8 or more days after the start of their event date as late,
  and keeps per-date counts in complete mode.
* ``run_rule_alerts_stream``: de-duplicates by id and appends one alert per
  transaction whose compound score reaches the cut-off.
* ``run_score_stream``: applies a saved scoring pipeline to arriving rows
  and appends scores with review tiers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import TIER_EDGES
from riskweave.functions.columns import half_up, parse_txn_date, risk_score
from riskweave.session import ensure_checkpoint_dir
from riskweave.sources.feed import merge_candidates, parse_feed_lines, publish_table
from riskweave.sources.tables import raw_transactions, table_path

FEED_SCHEMA = "file_name string, line_no bigint, line string"


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's checkpoint location."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stream_source(spark: SparkSession, reader, path: str) -> DataFrame:
    """Read Parquet files as a stream from a folder, or from one file through its folder and name."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


# --- feed upsert ------------------------------------------------------------------------------


def apply_feed_batch(spark: SparkSession, state_root: str, batch: DataFrame, epoch: int) -> None:
    """Write one micro-batch's headers, waiting lines, quarantined lines and records under its epoch."""

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{state_root}/{name}/epoch={epoch}")
        return _stored_lines(spark, state_root, name) if name != "records" else df

    lines = batch.select("file_name", "line_no", "line").persist()
    headers = store("headers", lines.where("line_no = 1")).drop("epoch").dropDuplicates(["file_name"])
    body = lines.where("line_no > 1")
    waiting = store("waiting", body.join(headers, "file_name", "left_anti"))
    arrived = lines.where("line_no = 1").select("file_name").distinct()
    woken = waiting.where(F.col("epoch") < epoch).drop("epoch").join(arrived, "file_name", "left_semi")
    ready = body.join(headers, "file_name", "left_semi").unionByName(woken)
    touched = headers.join(ready.select("file_name").distinct(), "file_name", "left_semi").select("file_name", "line_no", "line")
    records, quarantine = parse_feed_lines(ready.unionByName(touched).dropDuplicates(["file_name", "line_no"]))
    store("quarantine", quarantine)
    store("records", records)
    lines.unpersist()


def _stored_lines(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    schema = f"{FEED_SCHEMA}, reason string, epoch int" if name == "quarantine" else f"{FEED_SCHEMA}, epoch int"
    return spark.read.schema(schema).parquet(f"{state_root}/{name}")


def run_feed_upsert_stream(
    spark: SparkSession, lines_path: str, state_root: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the continuous feed upsert; returns the streaming query."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = stream_source(spark, reader, lines_path)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: apply_feed_batch(spark, state_root, df, epoch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_stream_result(spark: SparkSession, base: str, state_root: str) -> DataFrame:
    """The transaction table with every record that the stream has written so far."""
    return merge_candidates(raw_transactions(spark, base), spark.read.parquet(f"{state_root}/records").drop("epoch"))


def feed_stream_quarantine(spark: SparkSession, state_root: str) -> DataFrame:
    """Invalid lines so far, with those whose file still has no header."""
    headers = _stored_lines(spark, state_root, "headers")
    orphans = parse_feed_lines(_stored_lines(spark, state_root, "waiting").join(headers, "file_name", "left_anti"))[1]
    return _stored_lines(spark, state_root, "quarantine").drop("epoch").unionByName(orphans).dropDuplicates(["file_name", "line_no"])


def stream_feed_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Apply the whole feed as a stream, publish the resulting transaction table and return it."""
    root = _scratch(spark, "feed-upsert")
    q = run_feed_upsert_stream(spark, table_path(base, "txn_feed_lines"), f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(publish_table(feed_stream_result(spark, base, f"{root}/state"), f"{root}/table"))


# --- daily counts -----------------------------------------------------------------------------


def _dedupe(stream: DataFrame, horizon: str | None) -> DataFrame:
    if horizon is None:
        return stream.dropDuplicates(["transaction_id"])
    return stream.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["transaction_id"])


def daily_counts(stream: DataFrame, late_after_days: int = 8, horizon: str | None = None) -> DataFrame:
    """Per event date: counts of on-time rows, their fraud, and rows that arrived late."""
    x = _dedupe(stream, horizon).withColumn("_d", parse_txn_date("transaction_date")).where(F.col("_d").isNotNull())
    late = F.col("received_at") >= F.timestamp_add("DAY", F.lit(late_after_days), F.col("_d").cast("timestamp"))
    x = x.withColumn("_late", late)
    return x.groupBy(F.col("_d").alias("transaction_date")).agg(
        F.count_if(~F.col("_late")).alias("total_transactions"),
        F.count_if(~F.col("_late") & (F.col("is_fraud") == 1)).alias("fraud_count"),
        F.count_if(F.col("_late")).alias("late_rows"),
    )


def finish_daily_counts(counts: DataFrame) -> DataFrame:
    """Add the 2-place fraud rate (half-up; null for a date with only late rows)."""
    return counts.select(
        "transaction_date",
        "total_transactions",
        "fraud_count",
        half_up(F.col("fraud_count"), F.col("total_transactions"), 2, scale=100).alias("fraud_rate_pct"),
        "late_rows",
    )


def run_daily_counts_stream(
    spark: SparkSession, base: str, out_path: str, checkpoint: str, source: str | None = None, horizon: str | None = None, max_files_per_trigger: int | None = None
):
    """Start the daily-count stream over ``source`` (default: the stored transaction table)."""
    reader = spark.readStream.schema(raw_transactions(spark, base).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = daily_counts(stream_source(spark, reader, source or table_path(base, "card_txns")), horizon=horizon)

    def write(batch: DataFrame, epoch: int) -> None:
        finish_daily_counts(batch).write.mode("overwrite").parquet(out_path)

    return counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def stream_daily_fraud_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts maintained from the transaction table read as a stream."""
    root = _scratch(spark, "daily-counts")
    q = run_daily_counts_stream(spark, base, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


# --- rule alerts ------------------------------------------------------------------------------


def rule_alerts(stream: DataFrame, cutoff: int = 4, horizon: str | None = None) -> DataFrame:
    scored = _dedupe(stream, horizon).withColumn("risk_score", risk_score())
    return scored.where(F.col("risk_score") >= cutoff).select("transaction_id", "customer_id", "risk_score", "received_at")


def run_rule_alerts_stream(
    spark: SparkSession,
    base: str,
    out_path: str,
    checkpoint: str,
    cutoff: int = 4,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    horizon: str | None = None,
):
    """Start the rule-alert stream; ``horizon`` bounds the de-duplication state by arrival time."""
    reader = spark.readStream.schema(raw_transactions(spark, base).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = rule_alerts(stream_source(spark, reader, source or table_path(base, "card_txns")), cutoff, horizon)
    return alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out_path).trigger(availableNow=True).start()


def stream_rule_alerts(spark: SparkSession, base: str, cutoff: int = 4) -> DataFrame:
    """One alert per arriving transaction whose compound score reaches the cut-off."""
    root = _scratch(spark, "rule-alerts")
    q = run_rule_alerts_stream(spark, base, f"{root}/out", f"{root}/checkpoint", cutoff)
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")


# --- scoring ----------------------------------------------------------------------------------


def score_and_tier(stream: DataFrame, model, model_id: int, edges=TIER_EDGES) -> DataFrame:
    """Score rows with a fitted scoring pipeline and assign review tiers (edge values go up)."""
    from riskweave.ml.models import probability_of_fraud
    from riskweave.operators.evaluation import assign_risk_tiers

    scored = probability_of_fraud(model.transform(stream)).select("transaction_id", F.lit(model_id).cast("long").alias("model_id"), "fraud_probability", "received_at")
    return assign_risk_tiers(scored, edges)


def run_score_stream(spark: SparkSession, base: str, model, model_id: int, out_path: str, checkpoint: str, horizon: str | None = None):
    """Start the scoring stream; ``horizon`` bounds the de-duplication state by arrival time."""
    reader = spark.readStream.schema(raw_transactions(spark, base).schema)
    out = score_and_tier(_dedupe(stream_source(spark, reader, table_path(base, "card_txns")), horizon), model, model_id)
    return out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out_path).trigger(availableNow=True).start()


# --- reference SQL (DuckDB) ----------------------------------------------------------------

STREAM_DAILY_FRAUD_COUNTS_SQL = """WITH t AS (SELECT DISTINCT * FROM card_txns),
d AS (SELECT coalesce(CASE WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
                      CASE WHEN regexp_full_match(transaction_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(transaction_date, '%d/%m/%Y') END)::DATE AS d,
             is_fraud, received_at FROM t),
x AS (SELECT d, is_fraud, (received_at AT TIME ZONE 'UTC') >= d::TIMESTAMP + INTERVAL 8 DAY AS late FROM d WHERE d IS NOT NULL)
SELECT d AS transaction_date, count(*) FILTER (WHERE NOT late) AS total_transactions,
       count(*) FILTER (WHERE NOT late AND is_fraud = 1) AS fraud_count,
       CASE WHEN count(*) FILTER (WHERE NOT late) > 0 THEN ((count(*) FILTER (WHERE NOT late AND is_fraud = 1) * 20000
            + count(*) FILTER (WHERE NOT late)) // (2 * count(*) FILTER (WHERE NOT late))) / 100.0 END AS fraud_rate_pct,
       count(*) FILTER (WHERE late) AS late_rows
FROM x GROUP BY 1"""

STREAM_RULE_ALERTS_SQL = """WITH t AS (SELECT DISTINCT * FROM card_txns),
s AS (SELECT transaction_id, customer_id, (3 * coalesce(CAST(failed_attempts >= 2 AS INT), 0)
        + CASE WHEN is_international = 1 THEN 2 ELSE 0 END + CASE WHEN is_night_transaction = 1 THEN 2 ELSE 0 END
        + 2 * coalesce(CAST(lower(trim(merchant_category)) IN ('atm withdrawal', 'jewelry', 'crypto exchange') AS INT), 0)
        + CASE WHEN pin_changed_recently = 1 THEN 1 ELSE 0 END)::INT AS risk_score, received_at FROM t)
SELECT * FROM s WHERE risk_score >= 4"""


def stream_score_and_tier(spark: SparkSession, base: str, model_id: int = 203) -> DataFrame:
    """Score arriving transactions with a saved model and assign review tiers.

    The model must be registered and deployed in ``model_registry``.  Scores
    use the model's fitted cut-offs, so a row gets the same score in any batch.
    """
    from riskweave.ml.models import load_model, saved_model_path

    model = load_model(saved_model_path(spark, base, model_id, deployed=True))
    root = _scratch(spark, "score-stream")
    q = run_score_stream(spark, base, model, model_id, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out")
