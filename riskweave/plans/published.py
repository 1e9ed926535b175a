"""Jobs that publish what they compute: each writes its files to a fresh folder and returns the stored rows.

The folder lies under the session's checkpoint location.  The snapshot and the table with the feed merged in
are versioned tables with a fixed place instead, where a new run takes the place of the one before.  To publish elsewhere,
call the writing function itself with an output path.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import TXN_COLUMNS
from riskweave.ml import explain, isolation, models
from riskweave.ml.models import SEED, scratch_dir
from riskweave.operators import behavior, checks, distributions, evaluation, features
from riskweave.operators.sampling import build_model_splits
from riskweave.plans import exports
from riskweave.session import lasting_folder
from riskweave.sources import feed, tables
from riskweave.sources.scores import scored_transactions


def table_place(spark: SparkSession, base: str, name: str) -> str:
    """Where the published table ``name`` made from ``card_txns`` of ``base`` lies, in every run and session.

    Once the source table is written anew, its results go to another place.
    """
    state = "|".join(map(str, tables.table_state(spark, base, "card_txns")))
    return f"{lasting_folder(spark)}/published/{name}-{md5(state.encode()).hexdigest()}"


def final_model_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """The test-set comparison, after a check of the test fraud rate, also published as CSV."""
    return exports.run_final_evaluation(spark, base, scratch_dir(spark, "final-evaluation"))


def threshold_decision_table(spark: SparkSession, base: str) -> DataFrame:
    """Metrics at each candidate threshold, also published as CSV."""
    return exports.run_threshold_table(spark, base, scratch_dir(spark, "thresholds"))


def export_risk_tiers(spark: SparkSession, base: str) -> DataFrame:
    """The tiered test scores, with the score export and dashboard extract written, checked and audited."""
    out = scratch_dir(spark, "risk-tiers")
    exports.run_export_risk_tiers(spark, base, out).write.parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/tiers")


def shap_importance(spark: SparkSession, base: str) -> DataFrame:
    """Mean absolute attribution of each production-model feature, also published as CSV."""
    return exports.publish(explain.shap_importance(spark, base), f"{scratch_dir(spark, 'attributions')}/importance", single_file=True)


def standardize_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The standardized transaction table, written and read back."""
    return tables.write_standardized(spark, base, f"{scratch_dir(spark, 'standardized')}/card_txns")


def encoded_feature_names(spark: SparkSession, base: str, layouts=("linear", "tree")) -> DataFrame:
    """The name of every vector position of all layouts, written beside the encoded vectors of ``layouts``."""
    out = scratch_dir(spark, "encoded")
    prepared = features.prepare_encoding(spark, base)
    for layout in layouts:
        _write_encoded(spark, base, layout, out, prepared)
    features.encoded_feature_names(spark, base).write.parquet(f"{out}/names")
    return spark.read.parquet(f"{out}/names")


def _write_encoded(spark: SparkSession, base: str, layout: str, out: str, prepared: features.Prepared | None = None) -> DataFrame:
    encode = {"linear": features.encode_linear_features, "tree": features.encode_tree_features}[layout]
    encode(spark, base, prepared).write.parquet(f"{out}/vectors/{layout}")
    return spark.read.parquet(f"{out}/vectors/{layout}")


def _encoded_with_names(spark: SparkSession, base: str, layout: str) -> DataFrame:
    out = scratch_dir(spark, "encoded")
    vectors = _write_encoded(spark, base, layout, out)
    names = features.encoded_feature_names(spark, base, (layout,))
    width, named = vectors.agg(F.max(F.size("features"))).first()[0], names.count()
    if width not in (None, named):
        raise AssertionError(f"{named} names for vectors of {width} entries")
    names.write.parquet(f"{out}/names")
    return vectors


def encode_linear_features(spark: SparkSession, base: str) -> DataFrame:
    """The logistic model's design vectors, written with the ordered names of their entries."""
    return _encoded_with_names(spark, base, "linear")


def encode_tree_features(spark: SparkSession, base: str) -> DataFrame:
    """The boosted model's design vectors, written with the ordered names of their entries."""
    return _encoded_with_names(spark, base, "tree")


def ingest_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed feed records, written next to the quarantine of invalid lines."""
    out = scratch_dir(spark, "feed")
    records, quarantine = feed.parse_feed_lines(feed.feed_lines(spark, base))
    quarantine.write.parquet(f"{out}/quarantine")
    records.write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def upsert_feed_into_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction table after the feed, published as a new version; invalid lines go to quarantine."""
    return feed.run_upsert_job(spark, base, table_place(spark, base, "updated"), f"{scratch_dir(spark, 'upsert')}/quarantine")


def model_splits(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Split membership, with the modelling rows written by split and their input and balance checks beside them."""
    out = scratch_dir(spark, "splits")
    rows = tables.transactions(spark, base)
    checks.input_contract(rows, strict=False).write.parquet(f"{out}/input_checks")
    splits = build_model_splits(spark, base, seed)
    modelled = checks.drop_non_features(rows).join(splits.select("transaction_id", "split"), "transaction_id")
    modelled.write.partitionBy("split").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows").select("transaction_id", F.col("split").cast("string").alias("split"), "is_fraud")
    checks.split_balance(stored).write.parquet(f"{out}/balance")
    return stored


def publish_snapshot(spark: SparkSession, base: str, table_root: str) -> DataFrame:
    """Replace the snapshot under ``table_root`` by ``card_txns`` with each transaction once, as stored.

    The new version is committed only if it holds one row for every distinct transaction id.
    """
    expected = tables.raw_transactions(spark, base).select("transaction_id").distinct().count()

    def complete(written: DataFrame) -> None:
        if (rows := written.count()) != expected:
            raise checks.CheckFailed(f"snapshot holds {rows} rows for {expected} transaction ids")

    feed.publish_table(tables.transactions(spark, base).select(*TXN_COLUMNS), table_root, complete)
    return feed.current_table(spark, table_root)


def write_unique_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated transaction snapshot, published and read back."""
    return publish_snapshot(spark, base, table_place(spark, base, "snapshot"))


def customer_behavior_features(spark: SparkSession, base: str) -> DataFrame:
    """Customer baselines and velocity of every transaction, written as a feature table and read back."""
    path = f"{scratch_dir(spark, 'behavior')}/features"
    behavior.customer_behavior_features(spark, base).write.parquet(path)
    return spark.read.parquet(path)


def heavy_tail_treatment(spark: SparkSession, base: str) -> DataFrame:
    """Skewness of the heavy-tailed columns before and after treatment, with histograms of the treated values beside it."""
    treated = distributions.treated_values(tables.transactions(spark, base))
    used = treated.where("value is not null").select("column_name", "is_fraud", "value")
    distributions.histograms(used).write.parquet(f"{scratch_dir(spark, 'heavy-tails')}/histograms")
    return distributions.treatment_effect(treated)


def combined_review_queue(spark: SparkSession, base: str) -> DataFrame:
    """The written review queue, with a summary of its two sources beside it."""
    out = scratch_dir(spark, "review-queue")
    evaluation.combined_review_queue(spark, base).write.parquet(f"{out}/queue")
    queue = spark.read.parquet(f"{out}/queue")
    exports.write_csv(evaluation.queue_summary(queue), f"{out}/summary", single_file=True)
    return queue


def reevaluate_after_label_updates(spark: SparkSession, base: str) -> DataFrame:
    """The deployed models under the labels before and after the feed, also published as CSV."""
    out = scratch_dir(spark, "label-updates")
    updated = feed.run_upsert_job(spark, base, f"{out}/card_txns", f"{out}/quarantine")
    return exports.publish(evaluation.reevaluate(scored_transactions(spark, base, "test"), updated), f"{out}/reevaluation", single_file=True)


def importance_by_group(spark: SparkSession, base: str) -> DataFrame:
    """How much of the first boosted model rests on engineered features; the full ranking is published as CSV."""
    path = models.trained_model_path(spark, base, "boosted_trees_v1")
    ranking = models.gain_ranking(spark, models.load_model(path), models.load_meta(spark, path)["feature_names"], models.V1_ENGINEERED_GROUP)
    return models.group_importance(exports.publish(ranking, f"{scratch_dir(spark, 'importance')}/ranking", single_file=True))


#: Models that transactions are scored with again from their saved pipelines.
RESCORED = ("logistic_regression", models.PRODUCTION, "isolation_forest")


def score_saved_models(spark: SparkSession, base: str) -> DataFrame:
    """Scores of the validation and test transactions by every saved model, stored by model and read back.

    The pipelines are loaded, with the cut-offs and statistics of their training; nothing is fitted on the
    scored rows.  Beside the scores lie the production model's attributions of a validation sample, by feature name.
    """
    out = scratch_dir(spark, "saved-model-scores")
    paths = {name: models.trained_model_path(spark, base, name) for name in RESCORED}
    models.rows_of_training(spark, paths[models.PRODUCTION]).where("split in ('validation', 'test')").write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    for name, path in paths.items():
        scored = models.load_model(path).transform(rows)
        scored = isolation.risk_within(scored, "split") if "iso_score" in scored.columns else models.probability_of_fraud(scored)
        scored.select("transaction_id", F.col("split").alias("eval_set"), "is_fraud", "fraud_probability").write.parquet(f"{out}/scores/model={name}")
    production = paths[models.PRODUCTION]
    names = models.load_meta(spark, production)["feature_names"]
    explained = explain.attributions(spark, models.load_model(production), names, explain.explanation_sample(rows))
    by_name = F.map_from_arrays(F.lit(names), "shap").alias("attributions")
    explained.select("transaction_id", "is_fraud", "base_value", "log_odds", by_name).write.parquet(f"{out}/attributions/model={models.PRODUCTION}")
    return spark.read.parquet(f"{out}/scores").select("model", "transaction_id", "eval_set", "is_fraud", "fraud_probability")
