"""Training jobs for the risk models, as ``pyspark.ml`` pipelines.

Every job starts from the stored transactions, splits them with the seeded
stratified split, fits the feature encoder on the training rows only (so the
amount cut-off and scaling statistics never see validation or test rows), and
fits a classifier.  Models are saved as ``PipelineModel`` folders and
score any batch, one row or a whole table, with a narrow map.

* Logistic regression: ``riskweave.ml.logistic``, with balanced class weights n / (2 n_c) and an L2 penalty
  equal to C = 1 in the usual "sum of losses" form, without feature standardization.
* Boosted trees: ``riskweave.ml.boosting``, with a positive-class weight.  Early stopping judges every
  round as it is added and keeps the trees up to the best one.
* Isolation forest: ``riskweave.ml.isolation``.

A fitted model is reused by later calls of the same process while its table is unchanged.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, NUMERIC_COLUMNS, RAW_FEATURES
from riskweave.functions.columns import norm_text
from riskweave.ml.boosting import BoostingSettings, fit_boosted_trees, stop_early
from riskweave.ml.features import TREE_MISSING, FeatureEncoder, FeatureEncoderModel, category_levels
from riskweave.ml.logistic import fit_newton
from riskweave.operators.evaluation import ranking_areas
from riskweave.operators.sampling import split_of_rows, stratified_quota_sample
from riskweave.session import ensure_checkpoint_dir, store_once
from riskweave.sources.tables import raw_transactions, read_table, table_state, transactions, unique_by_key, unique_transactions

SEED = 42
POSITIVE_WEIGHT = 17.0


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's artifacts under the session's checkpoint location."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def labelled_splits(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Each transaction once, with its label, what features are made from and its seeded stratified split."""
    rows = unique_transactions(spark, base, "transaction_id", "is_fraud", *RAW_FEATURES)
    return rows.withColumn("split", split_of_rows(rows, seed)).where(F.col("split").isNotNull())


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col("is_fraud").cast("double"))


def balanced_weights(train: DataFrame) -> DataFrame:
    """Weight n / (2 n_class) per row, so both classes carry half the total weight."""
    counts = train.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("_nc"))
    total = train.agg(F.count(F.lit(1)).alias("_n"))
    w = counts.crossJoin(total).select("is_fraud", (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    return train.join(F.broadcast(w), "is_fraud")


def positive_weights(train: DataFrame, weight: float = POSITIVE_WEIGHT) -> DataFrame:
    return train.withColumn("weight", F.when(F.col("is_fraud") == 1, F.lit(weight)).otherwise(F.lit(1.0)))


def probability_of_fraud(scored: DataFrame) -> DataFrame:
    """``scored`` with fraud_probability, which Spark's own classifiers give as the second entry of a vector."""
    return scored if "fraud_probability" in scored.columns else scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def persist_splits(splits: DataFrame, path: str) -> None:
    splits.select("transaction_id", "split", "is_fraud").write.mode("overwrite").partitionBy("split").parquet(path)


def stored_splits(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """The transactions with their split, written once under ``out_dir`` for all that a training job reads."""
    rows = labelled_splits(spark, base)
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/split_rows")
    stored = spark.read.schema(rows.schema).parquet(f"{out_dir}/split_rows")
    persist_splits(stored, f"{out_dir}/splits")
    return stored


def rows_of_training(spark: SparkSession, path: str) -> DataFrame:
    """The transactions with their split as stored when the model saved at ``path`` was trained."""
    return spark.read.parquet(f"{path.rsplit('/', 1)[0]}/split_rows")


def save_model(model: PipelineModel, names: list[str], path: str, fit_seconds: float, extra: dict | None = None) -> None:
    """Save the fitted pipeline with its ordered feature names and fit time."""
    model.write().overwrite().save(f"{path}/pipeline")
    meta = {"feature_names": names, "fit_seconds": fit_seconds, **(extra or {})}
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def load_meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/meta").first()[0])


# --- logistic regression ----------------------------------------------------------------------


#: Vectors of more entries are fitted by Spark's own solver, which takes many more passes but keeps no square matrix.
NEWTON_WIDTH = 1000


def fit_logistic(train: DataFrame, max_iter: int = 1000, encoder: FeatureEncoderModel | None = None) -> tuple[PipelineModel, list[str], float]:
    """Balanced, L2-penalized (C = 1) logistic regression on the 56-wide linear layout.

    Here and in the other fits, ``encoder`` is a linear one that was fitted on the same rows before.
    """
    train = with_label(balanced_weights(train))
    start = time.perf_counter()
    encoder = encoder or FeatureEncoder(layout="linear").fit(train)
    names = encoder.feature_names()
    if len(names) <= NEWTON_WIDTH:
        model = fit_newton(encoder.transform_array(train), len(names), max_iter=max_iter)
    else:
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", regParam=1.0 / train.count(), elasticNetParam=0.0,
            standardization=False, maxIter=max_iter, tol=1e-6, family="binomial",
        )
        model = lr.fit(encoder.transform(train))
    return PipelineModel(stages=[encoder, model]), names, time.perf_counter() - start


def train_logistic_job(spark: SparkSession, base: str, out_dir: str, rows: DataFrame | None = None, encoder: FeatureEncoderModel | None = None) -> DataFrame:
    """Split (unless split ``rows`` are given), fit, save the logistic pipeline and names, and score the validation rows."""
    rows = stored_splits(spark, base, out_dir) if rows is None else rows
    model, names, seconds = fit_logistic(rows.where(F.col("split") == "train"), encoder=encoder)
    save_model(model, names, f"{out_dir}/logistic_regression", seconds)
    return validation_scores(model, rows.where(F.col("split") == "validation"))


def train_logistic_model(spark: SparkSession, base: str) -> DataFrame:
    """Validation scores of the class-balanced logistic model (artifacts saved to a scratch folder)."""
    out = scratch_dir(spark, "logistic")
    scores = train_logistic_job(spark, base, out)
    remember_model(spark, base, "logistic_regression", f"{out}/logistic_regression")
    return scores


def linear_coefficients(spark: SparkSession, base: str) -> DataFrame:
    """Named coefficients of the logistic model, largest first."""
    path = trained_model_path(spark, base, "logistic_regression")
    model, names = load_model(path), load_meta(spark, path)["feature_names"]
    coefs = model.stages[-1].coefficients.toArray().tolist()
    data = [(n, float(c)) for n, c in zip(names, coefs)]
    df = spark.createDataFrame(data, "feature string, coefficient double")
    return df.withColumn("rank", F.row_number().over(_rank_window("coefficient")).cast("int")).orderBy("rank")


def _rank_window(col: str):
    from pyspark.sql.window import Window

    # Ranks over one row per model feature (a fixed, small set).
    return Window.orderBy(F.desc(col), F.asc("feature"))


# --- boosted trees ----------------------------------------------------------------------------

BOOSTED_VARIANTS = {"boosted_trees_v1": "tree_v1", "boosted_trees_v2": "tree"}
#: A leaf holds the curvature of about 50 uncertain fraud rows at least, as all 300 rounds are kept: smaller ones only
#: learn single rows of small tables by heart.
BOOSTED = BoostingSettings(rounds=300, step=0.1, min_child_weight=200.0)
EARLY_STOPPED = BoostingSettings(rounds=1000, step=0.05, min_child_weight=5.0, row_share=0.8, column_share=0.8, patience=30)


def fit_boosted(
    train: DataFrame, layout: str, settings: BoostingSettings, validation: DataFrame | None = None, encoder: FeatureEncoderModel | None = None
) -> tuple[PipelineModel, list[str], float, list[float]]:
    """(pipeline, feature names, seconds, validation average precision after each round)."""
    start = time.perf_counter()
    encoder = encoder.for_layout(layout, TREE_MISSING) if encoder else FeatureEncoder(layout=layout, treeMissing=TREE_MISSING).fit(train)
    vectors = lambda rows: encoder.transform_array(with_label(rows))
    model, history = fit_boosted_trees(vectors(positive_weights(train)), settings, None if validation is None else vectors(validation))
    return PipelineModel(stages=[encoder, model]), encoder.feature_names(), time.perf_counter() - start, history


def train_boosted_job(
    spark: SparkSession, base: str, out_dir: str, settings: BoostingSettings = BOOSTED, rows: DataFrame | None = None, encoder: FeatureEncoderModel | None = None
) -> DataFrame:
    """Fit V1 (full features) and V2 (minimal features), save both, score the validation rows."""
    rows = stored_splits(spark, base, out_dir) if rows is None else rows
    train, val = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "validation")
    outs = []
    with ThreadPoolExecutor(len(BOOSTED_VARIANTS)) as pool:  # one fit alone leaves most of the cluster idle
        fits = {name: pool.submit(fit_boosted, train, layout, settings, encoder=encoder) for name, layout in BOOSTED_VARIANTS.items()}
    for name, fit in fits.items():
        model, names, seconds, _ = fit.result()
        save_model(model, names, f"{out_dir}/{name}", seconds)
        outs.append(validation_scores(model, val).select(F.lit(name).alias("model"), "*"))
    return outs[0].unionByName(outs[1])


def validation_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return probability_of_fraud(model.transform(rows)).select("transaction_id", "is_fraud", "fraud_probability")


def train_boosted_models(spark: SparkSession, base: str) -> DataFrame:
    """Validation scores of boosted models V1 and V2 (artifacts saved to a scratch folder)."""
    out = scratch_dir(spark, "boosted")
    scores = train_boosted_job(spark, base, out)
    for name in BOOSTED_VARIANTS:
        remember_model(spark, base, name, f"{out}/{name}")
    return scores


def fit_boosted_early_stop(train: DataFrame, val: DataFrame, settings: BoostingSettings = EARLY_STOPPED, encoder: FeatureEncoderModel | None = None):
    """Fit V3, stopping after ``patience`` rounds without a gain in validation average precision."""
    model, names, seconds, history = fit_boosted(train, "tree", settings, val, encoder)
    best_round, best_ap, stopped_at = stop_early(list(enumerate(history)), settings.patience)
    return model, names, seconds, {"best_round": best_round, "best_val_auc_pr": best_ap, "stopped_round": stopped_at}


def train_boosted_early_stop_job(spark: SparkSession, base: str, out_dir: str, rows: DataFrame | None = None, encoder: FeatureEncoderModel | None = None) -> DataFrame:
    """Fit, save and verify the production model; one row with the best round and its AP."""
    rows = stored_splits(spark, base, out_dir) if rows is None else rows
    val = rows.where(F.col("split") == "validation")
    model, names, seconds, info = fit_boosted_early_stop(rows.where(F.col("split") == "train"), val, encoder=encoder)
    path = f"{out_dir}/boosted_trees_v3"
    save_model(model, names, path, seconds, info)
    in_memory = model.transform(val).withColumnRenamed("fraud_probability", "in_memory")
    scored = store_once(load_model(path).transform(in_memory).select("is_fraud", "in_memory", "fraud_probability"), "validation-scores")
    diff = scored.agg(F.max(F.abs(F.col("fraud_probability") - F.col("in_memory")))).first()[0]
    if diff is not None and diff > 1e-6:
        raise AssertionError(f"saved and in-memory scores differ by {diff}")
    kept_ap = ranking_areas(scored.withColumn("g", F.lit(1)), ["g"]).first()["AUC_PR"]
    return spark.createDataFrame([(info["best_round"], info["best_round"] + 1, float(kept_ap))], "best_round int, n_trees int, best_val_auc_pr double")


def train_boosted_early_stop(spark: SparkSession, base: str) -> DataFrame:
    """Best round and validation AP of the early-stopped production model."""
    out = scratch_dir(spark, "boosted-v3")
    result = train_boosted_early_stop_job(spark, base, out)
    remember_model(spark, base, PRODUCTION, f"{out}/{PRODUCTION}")
    return result


# --- saved models -----------------------------------------------------------------------------

PRODUCTION = "boosted_trees_v3"

#: Folders of the models fitted by this process, by the state of the table that they were trained on and their name.
_SAVED: dict[tuple[tuple, str], str] = {}


def remember_model(spark: SparkSession, base: str, name: str, path: str) -> None:
    _SAVED[table_state(spark, base, "card_txns"), name] = path


def trained_model_path(spark: SparkSession, base: str, name: str) -> str:
    """Folder of the fitted model ``name``, trained on first use and then reused while the table is unchanged."""
    from riskweave.ml import isolation

    jobs = {"logistic_regression": train_logistic_job, PRODUCTION: train_boosted_early_stop_job, "isolation_forest": isolation.train_isolation_job}
    key = table_state(spark, base, "card_txns"), name
    if key not in _SAVED:
        out = scratch_dir(spark, name)
        if name in BOOSTED_VARIANTS:
            train = labelled_splits(spark, base).where(F.col("split") == "train")
            model, names, seconds, _ = fit_boosted(train, BOOSTED_VARIANTS[name], BOOSTED)
            save_model(model, names, f"{out}/{name}", seconds)
        else:
            jobs[name](spark, base, out)
        _SAVED[key] = f"{out}/{name}"
    return _SAVED[key]


ENGINEERED_GROUP = ("high_risk_attempts", "high_value_transaction")


def production_model(spark: SparkSession, base: str):
    """(fitted pipeline, feature names, split rows, fit info) of the production model."""
    path = trained_model_path(spark, base, PRODUCTION)
    info = load_meta(spark, path)
    return load_model(path), info["feature_names"], rows_of_training(spark, path), info


def gain_ranking(spark: SparkSession, model: PipelineModel, names: list[str], engineered=ENGINEERED_GROUP) -> DataFrame:
    """Every feature with its mean gain per split, normalized to sum to one, its rank and its group."""
    imp = model.stages[-1].ensemble().average_gain().tolist()
    total = sum(imp) or 1.0
    df = spark.createDataFrame([(n, float(v) / total) for n, v in zip(names, imp)], "feature string, importance double")
    group = F.when(F.col("feature").isin(*engineered), "engineered").otherwise("raw")
    return df.withColumn("rank", F.row_number().over(_rank_window("importance")).cast("int")).withColumn("feature_group", group).orderBy("rank")


def tree_importance(spark: SparkSession, base: str) -> DataFrame:
    """Gain importance (mean gain of the splits using a feature, normalized) of the production model."""
    model, names, _, _ = production_model(spark, base)
    return gain_ranking(spark, model, names)


#: Engineered features of the first boosted model.
V1_ENGINEERED_GROUP = ("high_risk_attempts", "night_international", "high_risk_merchant", "high_value_transaction")


def group_importance(ranking: DataFrame) -> DataFrame:
    """How many features each group has, and how much of the model rests on them."""
    return ranking.groupBy("feature_group").agg(F.count(F.lit(1)).cast("int").alias("feature_count"), F.sum("importance").alias("total_importance"))


def score_with(model: PipelineModel, rows: DataFrame, model_id: int) -> DataFrame:
    """Score rows with a fitted pipeline: (transaction_id, model_id, fraud_probability)."""
    scored = probability_of_fraud(model.transform(rows))
    return scored.select("transaction_id", F.lit(model_id).cast("long").alias("model_id"), "fraud_probability")


def saved_model_path(spark: SparkSession, base: str, model_id: int, deployed: bool = False) -> str:
    """Folder of a registered model's fitted pipeline, trained on first use and then reused."""
    wanted = (F.col("model_id") == model_id) & (F.col("is_deployed") if deployed else F.lit(True))
    found = read_table(spark, base, "model_registry").where(wanted).select("model_name").first()
    if found is None:
        raise ValueError(f"model {model_id} is not a {'deployed' if deployed else 'registered'} model")
    name = found["model_name"]
    if name not in ("logistic_regression", PRODUCTION, *BOOSTED_VARIANTS):
        raise ValueError(f"{name} gives no fraud probability for single transactions")
    return trained_model_path(spark, base, name)


def score_transactions(spark: SparkSession, base: str, model_path: str | None = None, model_id: int = 203) -> DataFrame:
    """Score every transaction with a registered model, or with the pipeline saved at ``model_path``."""
    model_path = model_path or saved_model_path(spark, base, model_id)
    rows = unique_transactions(spark, base, "transaction_id", *RAW_FEATURES)
    out = store_once(score_with(load_model(model_path), rows, model_id), "scores")
    bad = out.where(F.col("fraud_probability").isNull() | (F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).limit(1).count()
    if bad:
        raise AssertionError("scores outside [0, 1]")
    return out


# --- random-forest screening ------------------------------------------------------------------

# Stands in for a missing category so that it sorts after every real level.
NULL_LEVEL = "\uffff"
FOREST_FEATURES = NUMERIC_COLUMNS + ("is_weekend", "is_night_transaction", "is_international", "pin_changed_recently") + CATEGORY_COLUMNS


def rows_of(spark: SparkSession, base: str, chosen: DataFrame) -> DataFrame:
    """The few transactions that ``chosen`` names, each once; no other row is shuffled."""
    return unique_by_key(raw_transactions(spark, base).join(F.broadcast(chosen), "transaction_id", "left_semi"))


def forest_importance(spark: SparkSession, base: str, sample: int = 50000, trees: int = 100, depth: int = 8) -> DataFrame:
    """Impurity importance of 18 features from a class-balanced forest on a stratified sample."""
    from pyspark.ml.feature import VectorAssembler

    txns = transactions(spark, base)
    chosen = stratified_quota_sample(txns.select("transaction_id", "is_fraud"), sample, SEED).select("transaction_id")
    rows = store_once(rows_of(spark, base, chosen), "forest-rows")
    levels = category_levels(rows, CATEGORY_COLUMNS, null_level=NULL_LEVEL)
    enc = {}
    for c in CATEGORY_COLUMNS:
        # Sorted levels become 0..k-1; null sorts last as its own level.
        mapping = F.create_map(*[x for i, lv in enumerate(levels[c]) for x in (F.lit(lv), F.lit(float(i)))])
        enc[c] = mapping[F.coalesce(norm_text(c), F.lit(NULL_LEVEL))]
    x = rows.withColumns(enc)
    x = x.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(TREE_MISSING)) for c in FOREST_FEATURES if c not in CATEGORY_COLUMNS})
    x = with_label(balanced_weights(x))
    vec = VectorAssembler(inputCols=list(FOREST_FEATURES), outputCol="features").transform(x)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=SEED, maxBins=64)
    model = rf.fit(vec)
    imp = model.featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    df = spark.createDataFrame([(n, float(v) / total) for n, v in zip(FOREST_FEATURES, imp)], "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(_rank_window("importance")).cast("int")).orderBy("rank")
