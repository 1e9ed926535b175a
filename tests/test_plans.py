"""Scheduled jobs and published exports."""

from pyspark.sql import functions as F

from riskweave.config import TIER_1
from riskweave.operators import evaluation, segments
from riskweave.plans import exports, suites
from riskweave.sources import tables


def test_sql_report_suite_publishes_all_reports(spark, sf001, tmp_path):
    out = suites.run_sql_report_suite(spark, sf001, str(tmp_path / "suite"))
    rows = {r["report"]: r["rows"] for r in out.collect()}
    assert len(rows) == 19 and all(n > 0 for n in rows.values())
    # A report run on the shared snapshot equals the same report on the stored table.
    snap = str(tmp_path / "suite" / "_snapshot")
    a = segments.loss_by_country(spark, snap)
    b = segments.loss_by_country(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_snapshot_is_unique(spark, sf001, tmp_path):
    snap = tables.write_unique_snapshot(spark, sf001, str(tmp_path / "snap"))
    df = tables.transactions(spark, snap)
    assert df.count() == df.select("transaction_id").distinct().count() == tables.transactions(spark, sf001).count()


def test_exports(spark, sf001, tmp_path):
    audit = {r["path"].rsplit("/", 1)[-1]: r for r in exports.run_export_risk_tiers(spark, sf001, str(tmp_path / "exp")).collect()}
    n = evaluation.export_risk_tiers(spark, sf001).count()
    assert audit["score_export"]["rows"] == n and audit["score_export"]["columns"] == 4
    assert audit["dashboard_extract"]["columns"] == 22
    table = exports.run_final_evaluation(spark, sf001, str(tmp_path / "eval"))
    assert {r["Model"] for r in table.collect()} >= {"Rules"}
    csv = spark.read.option("header", True).csv(str(tmp_path / "eval" / "test_set_comparison"))
    assert csv.count() == table.count()
    t1 = evaluation.export_risk_tiers(spark, sf001).where(F.col("risk_tier") == TIER_1).count()
    assert t1 == evaluation.export_risk_tiers(spark, sf001).where(F.col("fraud_probability") >= 0.6).count()


def test_tier_edges():
    from riskweave.session import build_session

    spark = build_session()
    df = spark.createDataFrame([(0.0,), (0.5,), (0.6,), (1.0,)], "fraud_probability double")
    left = [r["risk_tier"] for r in evaluation.assign_risk_tiers(df).orderBy("fraud_probability").collect()]
    right = [r["risk_tier"] for r in evaluation.assign_risk_tiers(df, closed="right").orderBy("fraud_probability").collect()]
    assert left == ["Tier 3 — Deprioritize", "Tier 2 — Standard Review", "Tier 1 — Escalate", "Tier 1 — Escalate"]
    assert right == [None, "Tier 3 — Deprioritize", "Tier 2 — Standard Review", "Tier 1 — Escalate"]
