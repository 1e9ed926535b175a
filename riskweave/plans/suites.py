"""End-to-end jobs: the SQL report suite, the exploratory profile and the model training run.

Each job reads the stored tables, de-duplicates the transactions once into a
snapshot folder (so every report scans a table that is already one row per
transaction instead of shuffling it again), runs its operators and writes
every result under an output folder.  The returned DataFrame lists what was
published: one row per output with its row count and location.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import risk_score
from riskweave.ml import isolation, models
from riskweave.ml.boosting import BoostingSettings
from riskweave.ml.features import FeatureEncoder, FeatureEncoderModel
from riskweave.operators import association, checks, distributions, evaluation, profile, rules, segments
from riskweave.operators.rules import capture_and_lift, queue_capture
from riskweave.sources.tables import write_unique_snapshot

SQL_REPORTS = {
    "rate_by_merchant": segments.rate_by_merchant,
    "night_international_interaction": segments.night_international_interaction,
    "rate_by_age": segments.rate_by_age,
    "rate_by_credit": segments.rate_by_credit,
    "rate_by_tenure": segments.rate_by_tenure,
    "rate_by_distance": segments.rate_by_distance,
    "rate_by_channel": segments.rate_by_channel,
    "top_channel_pairs": segments.top_channel_pairs,
    "failed_attempts_sweep": rules.failed_attempts_sweep,
    "pin_change_signal": segments.pin_change_signal,
    "pin_failed_overlap": segments.pin_failed_overlap,
    "loss_by_country": segments.loss_by_country,
    "loss_by_merchant": segments.loss_by_merchant,
    "failed_attempts_percentile_capture": rules.failed_attempts_percentile_capture,
    "risk_score_percentile_capture": rules.risk_score_percentile_capture,
    "risk_score_distribution": rules.risk_score_distribution,
    "risk_score_cutoff": rules.risk_score_cutoff,
    "risk_score_sweep": rules.risk_score_sweep,
    "rule_cost": rules.rule_cost,
}

# Reports that describe the table as stored (repeats included) read the original folder.
AS_STORED = {"table_profile", "duplicate_count", "distinct_counts", "check_input_contract"}

EXPLORATORY_REPORTS = {
    "table_profile": profile.table_profile,
    "duplicate_count": profile.duplicate_count,
    "distinct_counts": profile.distinct_counts,
    "class_balance": profile.class_balance,
    "value_ranges": profile.value_ranges,
    "describe_numeric": profile.describe_numeric,
    "category_frequencies": profile.category_frequencies,
    "tail_quantiles": profile.tail_quantiles,
    "class_moments": profile.class_moments,
    "class_histograms": distributions.class_histograms,
    "shape_stats": distributions.shape_stats,
    "ks_normality": distributions.ks_normality,
    "omnibus_normality": distributions.omnibus_normality,
    "qq_points": distributions.qq_points,
    "class_box_stats": distributions.class_box_stats,
    "iqr_outliers": association.iqr_outliers,
    "zscore_outliers": association.zscore_outliers,
    "anomaly_overlap": association.anomaly_overlap,
    "point_biserial": association.point_biserial,
    "cohens_d": association.cohens_d,
    "contingency_table": association.contingency_table,
    "cramers_v": association.cramers_v,
    "correlation_matrix": association.correlation_matrix,
    "correlated_pairs": association.correlated_pairs,
    "vif": association.vif,
    "vif_uncentered": association.vif_uncentered,
    "mutual_information_binned": association.mutual_information_binned,
    "rate_by_category_level": segments.rate_by_category_level,
    "rate_by_hour": segments.rate_by_hour,
    "rate_by_weekend": segments.rate_by_weekend,
    "monthly_fraud_trend": segments.monthly_fraud_trend,
    "rate_by_distance_interval": segments.rate_by_distance_interval,
    "capture_curve": rules.capture_curve,
    "fraud_type_breakdown": segments.fraud_type_breakdown,
}


def _publish(spark: SparkSession, reports: dict, base: str, snapshot: str, out: str, csv: bool) -> DataFrame:
    rows = []
    for name, fn in reports.items():
        src = base if name in AS_STORED else snapshot
        start = time.perf_counter()
        df = fn(spark, src)
        path = f"{out}/{name}"
        if csv:
            # Reports are small aggregates; one headed file each.
            df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
        else:
            df.write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count() if not csv else spark.read.option("header", True).csv(path).count()
        rows.append((name, n, path, round(time.perf_counter() - start, 3)))
    return spark.createDataFrame(rows, "report string, rows long, path string, seconds double")


def run_sql_report_suite(spark: SparkSession, base: str, out: str) -> DataFrame:
    """All nineteen segment, loss and rule back-test reports, published as headed CSV."""
    snapshot = write_unique_snapshot(spark, base, f"{out}/_snapshot")
    return _publish(spark, SQL_REPORTS, base, snapshot, f"{out}/reports", csv=True)


def fraud_sql_report_suite(spark: SparkSession, base: str) -> DataFrame:
    """Run and publish the SQL report suite into a fresh scratch folder."""
    return run_sql_report_suite(spark, base, models.scratch_dir(spark, "sql-reports"))


def run_exploratory_report(spark: SparkSession, base: str, out: str, with_isolation: bool = True) -> DataFrame:
    """The full exploratory profile: profiles, distributions, outliers, association and segments."""
    snapshot = write_unique_snapshot(spark, base, f"{out}/_snapshot")
    reports = dict(EXPLORATORY_REPORTS)
    if with_isolation:
        reports["isolation_outliers"] = isolation.isolation_outliers
    return _publish(spark, reports, base, snapshot, f"{out}/profile", csv=False)


def exploratory_analysis_report(spark: SparkSession, base: str) -> DataFrame:
    """Run and publish the exploratory profile into a fresh scratch folder."""
    return run_exploratory_report(spark, base, models.scratch_dir(spark, "exploratory"))


def run_model_training(spark: SparkSession, base: str, out: str, boosted: BoostingSettings = models.BOOSTED) -> DataFrame:
    """Check, split, train and save every candidate model; return the validation comparison.

    The features' statistics are taken from the training rows once, for all models.  Each model's validation scores are
    stored once, and all metrics are taken from there.
    """
    checks.check_input_contract(spark, base, strict=False).write.mode("overwrite").parquet(f"{out}/input_checks")
    rows = models.stored_splits(spark, base, out)
    validation = rows.where(F.col("split") == "validation")
    encoder = FeatureEncoder(layout="linear").fit(rows.where(F.col("split") == "train"))
    jobs = {
        "logistic_regression": lambda: models.train_logistic_job(spark, base, f"{out}/logistic", rows, encoder),
        "boosted_trees": lambda: models.train_boosted_job(spark, base, f"{out}/boosted", boosted, rows, encoder),
        "boosted_trees_v3": lambda: _production_scores(spark, base, f"{out}/boosted_v3", rows, encoder),
        "isolation_forest": lambda: isolation.train_isolation_job(spark, base, f"{out}/isolation", rows=rows, encoder=encoder),
    }

    def store(name: str) -> None:
        scores = jobs[name]()
        model = F.col("model") if "model" in scores.columns else F.lit(name)
        scores.select(model.alias("Model"), "transaction_id", "is_fraud", "fraud_probability").write.mode("overwrite").parquet(f"{out}/validation_scores/fit={name}")

    with ThreadPoolExecutor(len(jobs)) as pool:  # the fits don't depend on each other
        list(pool.map(store, jobs))
    scores = spark.read.parquet(f"{out}/validation_scores").drop("fit")
    compared = evaluation.evaluate_models(scores).select("Model", "AUC_PR", "AUC_ROC", "F1", "Lift_10pct", "Fraud_10pct")
    queue = queue_capture(validation.select("transaction_id", "is_fraud", risk_score().alias("risk_score")), "risk_score")
    compared = compared.unionByName(queue.select(F.lit("Rules").alias("Model"), *capture_and_lift(queue)), allowMissingColumns=True)
    compared.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/model_comparison")
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{out}/model_comparison")


def _production_scores(spark: SparkSession, base: str, out: str, rows: DataFrame, encoder: FeatureEncoderModel) -> DataFrame:
    models.train_boosted_early_stop_job(spark, base, out, rows, encoder)
    return models.validation_scores(models.load_model(f"{out}/{models.PRODUCTION}"), rows.where(F.col("split") == "validation"))


def model_training_run(spark: SparkSession, base: str) -> DataFrame:
    """Train, check, save and compare all candidate models into a fresh scratch folder."""
    return run_model_training(spark, base, models.scratch_dir(spark, "training-run"))
