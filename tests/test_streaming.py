"""Streaming jobs: final results equal the batch results, across batch splits and restarts."""

import os

import duckdb
from pyspark.sql import functions as F

from riskweave.config import TXN_COLUMNS
from riskweave.sources import feed
from riskweave.sources.tables import raw_transactions
from riskweave.streaming import jobs
from tests.helpers import assert_same_rows


def _split_feed(base, out_dir, parts=4):
    """Write the feed as several files, one group of feed files each, to arrive as separate batches."""
    os.makedirs(out_dir, exist_ok=True)
    src = f"{base}/txn_feed_lines.parquet"
    names = [r[0] for r in duckdb.sql(f"SELECT DISTINCT file_name FROM read_parquet('{src}') ORDER BY 1 DESC").fetchall()]
    for i in range(parts):
        chunk = names[i::parts]
        lst = ", ".join(f"'{n}'" for n in chunk)
        duckdb.sql(f"COPY (SELECT file_name, line_no, line FROM read_parquet('{src}') WHERE file_name IN ({lst})) TO '{out_dir}/part-{i}.parquet' (FORMAT parquet)")
    return out_dir


def test_feed_stream_equals_batch_upsert(spark, sf001):
    streamed = jobs.stream_feed_upsert(spark, sf001)
    batch = feed.upsert_feed_into_transactions(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_feed_stream_survives_restart_and_batch_splits(spark, sf001, tmp_path):
    src = _split_feed(sf001, str(tmp_path / "feed"))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    q = jobs.run_feed_upsert_stream(spark, src, state, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    # A second start on the same checkpoint finds nothing new and must not change the table.
    before = jobs.feed_stream_result(spark, sf001, state)
    q = jobs.run_feed_upsert_stream(spark, src, state, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    after = jobs.feed_stream_result(spark, sf001, state)
    batch = feed.upsert_feed_into_transactions(spark, sf001)
    assert after.exceptAll(before).count() == 0
    assert after.count() == batch.count() and after.exceptAll(batch).count() == 0
    q_stream = jobs.feed_stream_quarantine(spark, state).select("file_name", "line_no")
    q_batch = feed.feed_quarantine(spark, sf001).select("file_name", "line_no")
    assert q_stream.exceptAll(q_batch).count() == 0 and q_batch.exceptAll(q_stream).count() == 0


def test_tied_feed_records_win_by_file_name_whatever_arrives_first(spark, sf001, tmp_path):
    # Made-up feed: two files change one stored transaction at the same time; one header comes after its record.
    row = {k: "" if v is None else str(v) for k, v in raw_transactions(spark, sf001).limit(1).first().asDict().items()}
    row |= {"transaction_date": "2025-01-05", "received_at": "2031-01-01 00:00:00"}
    header = ",".join(TXN_COLUMNS)
    record = {name: ",".join(str(amount) if c == "transaction_amount" else row[c] for c in TXN_COLUMNS) for name, amount in (("a.csv", 111.0), ("b.csv", 222.0))}
    batches = [[("b.csv", 2, record["b.csv"])], [("b.csv", 1, header)], [("a.csv", 1, header), ("a.csv", 2, record["a.csv"]), ("c.csv", 2, "no header")]]
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0]):
        state = str(tmp_path / "".join(map(str, order)))
        for epoch, i in enumerate(order):
            jobs.apply_feed_batch(spark, state, spark.createDataFrame(batches[i], jobs.FEED_SCHEMA), epoch)
        merged = jobs.feed_stream_result(spark, sf001, state).where(F.col("transaction_id") == row["transaction_id"]).collect()
        assert [r["transaction_amount"] for r in merged] == [222.0]
        assert [r["file_name"] for r in jobs.feed_stream_quarantine(spark, state).collect()] == ["c.csv"]


def test_daily_counts_match_sql(spark, sf001):
    assert_same_rows(jobs.stream_daily_fraud_counts(spark, sf001), jobs.STREAM_DAILY_FRAUD_COUNTS_SQL, sf001)


def test_rule_alerts_match_sql_and_restart(spark, sf001, tmp_path):
    assert_same_rows(jobs.stream_rule_alerts(spark, sf001), jobs.STREAM_RULE_ALERTS_SQL, sf001)
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")
    jobs.run_rule_alerts_stream(spark, sf001, out, ckpt).awaitTermination()
    n = spark.read.parquet(out).count()
    jobs.run_rule_alerts_stream(spark, sf001, out, ckpt).awaitTermination()
    again = spark.read.parquet(out)
    assert again.count() == n == again.select("transaction_id").distinct().count()
    assert again.where(F.col("risk_score") < 4).count() == 0


def test_score_stream_equals_batch_scores(spark, sf001):
    from riskweave.ml import models
    from riskweave.config import TIER_1, TIER_2, TIER_3, TIER_EDGES

    streamed = jobs.stream_score_and_tier(spark, sf001)
    batch = models.score_transactions(spark, sf001)
    assert streamed.count() == batch.count()
    both = streamed.join(batch.select("transaction_id", F.col("fraud_probability").alias("_batch")), "transaction_id")
    assert both.count() == batch.count()
    worst = both.agg(F.max(F.abs(F.col("fraud_probability") - F.col("_batch")))).first()[0]
    assert worst < 1e-12
    lo, hi = TIER_EDGES
    expected = F.when(F.col("_batch") >= hi, TIER_1).when(F.col("_batch") >= lo, TIER_2).otherwise(TIER_3)
    assert both.where(F.col("risk_tier") != expected).count() == 0
