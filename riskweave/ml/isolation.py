"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: each of the trees draws ``sample_size`` rows, chosen as the rows
  with the smallest seeded hash of (seed, tree, transaction_id).  A cheap
  hash pre-filter keeps about three times the needed candidates per tree,
  so only those rows are exploded and ranked, never the whole table.
* Growing: one ``applyInPandas`` group per tree (``sample_size`` rows each)
  grows a random tree to depth ceil(log2(sample_size)) with a per-tree seeded
  generator, and returns its node table.
* Scoring: the node tables (trees x at most 2 * sample_size nodes) are
  collected and evaluated on every row in ``mapInPandas``.  The path length
  adds c(leaf size); the anomaly score is 2 ** (-mean path / c(sample_size)),
  negated so that lower means more anomalous, and the decision value
  subtracts the ``contamination`` quantile of the training scores.
* Missing values never choose a side at random: they follow the right branch.

``IsolationForestStage`` makes a fitted forest a ``pyspark.ml`` stage, saved and loaded like any other.
"""

from __future__ import annotations

import json
import math
import time

import numpy as np
import pandas as pd
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.config import NUMERIC_COLUMNS
from riskweave.operators.ranking import exact_quantiles_long
from riskweave.sources.tables import transactions

EULER = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def _grow(seed: int, sample_size: int):
    limit = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(key, pdf):
        tree = int(key[0])
        x = np.stack(pdf["features"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 1))
        rng = np.random.default_rng([seed, tree])
        nodes = []

        def build(rows: np.ndarray, depth: int) -> int:
            idx = len(nodes)
            nodes.append([tree, idx, -1, 0.0, -1, -1, int(len(rows))])
            if depth >= limit or len(rows) <= 1:
                return idx
            sub = x[rows]
            with np.errstate(all="ignore"):
                lo, hi = np.nanmin(sub, axis=0), np.nanmax(sub, axis=0)
            usable = np.where(np.isfinite(lo) & np.isfinite(hi) & (hi > lo))[0]
            if len(usable) == 0:
                return idx
            q = int(rng.choice(usable))
            p = float(rng.uniform(lo[q], hi[q]))
            go_left = sub[:, q] < p
            nodes[idx][2], nodes[idx][3] = q, p
            left = build(rows[go_left], depth + 1)
            right = build(rows[~go_left], depth + 1)
            nodes[idx][4], nodes[idx][5] = left, right
            return idx

        build(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    return grow


def sample_for_trees(rows: DataFrame, n_trees: int, sample_size: int, seed: int) -> DataFrame:
    """(tree, transaction_id, features): ``sample_size`` rows per tree by seeded hash order."""
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    frac = F.least(F.lit(1.0), F.lit(3.0 * sample_size) / F.col("_n") + F.lit(64.0) / F.col("_n"))
    x = rows.crossJoin(F.broadcast(total))

    def unit(t: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), t, F.col("transaction_id")), F.lit(1 << 30)) / float(1 << 30)

    picks = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: unit(t) < frac)
    cand = x.select("transaction_id", "features", F.explode(picks).alias("tree"))
    cand = cand.withColumn("_h", F.xxhash64(F.lit(seed), F.col("tree"), F.col("transaction_id")))
    # Ranks run inside one tree's candidates (about 3 x sample_size rows).
    w = Window.partitionBy("tree").orderBy("_h", "transaction_id")
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size).drop("_r", "_h")


class IsolationForestModel:
    """Fitted trees with the scoring logic; small enough to ship to every task."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int, offset: float | None = None):
        self.sample_size = sample_size
        self.offset = offset
        self.trees = []
        for _, g in nodes.sort_values(["tree", "node"]).groupby("tree"):
            self.trees.append(
                (g["feature"].to_numpy(), g["threshold"].to_numpy(), g["left"].to_numpy(), g["right"].to_numpy(), g["size"].to_numpy())
            )
        self.leaf_paths = [np.array([average_path(s) for s in tree[-1]]) for tree in self.trees]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(x.shape[0])
        for (feature, threshold, left, right, _), leaf_path in zip(self.trees, self.leaf_paths):
            node = np.zeros(x.shape[0], dtype=np.int64)
            depth = np.zeros(x.shape[0])
            active = feature[node] >= 0
            while active.any():
                idx = np.where(active)[0]
                f = feature[node[idx]]
                go_left = x[idx, f] < threshold[node[idx]]
                node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
                depth[idx] += 1
                active = feature[node] >= 0
            total += depth + leaf_path[node]
        return total / max(len(self.trees), 1)

    def score_samples(self, x: np.ndarray) -> np.ndarray:
        """Negated anomaly score: lower is more anomalous."""
        return -np.power(2.0, -self.path_lengths(x) / average_path(self.sample_size))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score_sample`` to (transaction_id, features, ...) rows."""
        model = self
        schema = rows.select("transaction_id").schema.add("score_sample", "double")

        def per_batch(batches):
            for pdf in batches:
                if len(pdf) == 0:
                    continue
                x = np.stack(pdf["features"].to_numpy()).astype(float)
                yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "score_sample": model.score_samples(x)})

        return rows.select("transaction_id", "features").mapInPandas(per_batch, schema)


def fit_isolation_forest(rows: DataFrame, n_trees: int = 100, sample_size: int = 256, seed: int = 42) -> IsolationForestModel:
    """Grow the forest on (transaction_id, features array) rows."""
    sample = sample_for_trees(rows, n_trees, sample_size, seed)
    nodes = sample.groupBy("tree").applyInPandas(_grow(seed, sample_size), NODE_SCHEMA).toPandas()
    return IsolationForestModel(nodes, sample_size)


class IsolationForestStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``iso_score``, the decision value, to rows with a ``features`` vector: negative for outliers."""

    forest = Param(Params._dummy(), "forest", "node table, sample size and score offset as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, forest: str = "{}"):
        super().__init__()
        self._set(forest=forest)

    @staticmethod
    def of(model: IsolationForestModel) -> IsolationForestStage:
        trees = [[column.tolist() for column in tree] for tree in model.trees]
        return IsolationForestStage(json.dumps({"trees": trees, "sample_size": model.sample_size, "offset": model.offset}))

    def fitted(self) -> IsolationForestModel:
        stored = json.loads(self.getOrDefault(self.forest))
        columns = ["feature", "threshold", "left", "right", "size"]
        nodes = [pd.DataFrame(dict(zip(columns, tree))).rename_axis("node").reset_index().assign(tree=t) for t, tree in enumerate(stored["trees"])]
        return IsolationForestModel(pd.concat(nodes), stored["sample_size"], stored["offset"])

    def _transform(self, rows: DataFrame) -> DataFrame:
        model = self.fitted()

        @F.pandas_udf("double")
        def decision(features: pd.Series) -> pd.Series:
            if features.empty:
                return pd.Series([], dtype=float)
            return pd.Series(model.score_samples(np.stack(features.to_numpy()).astype(float)) - model.offset)

        return rows.withColumn("iso_score", decision(vector_to_array("features")))


def risk_within(scored: DataFrame, by: str) -> DataFrame:
    """``scored`` with fraud_probability: where iso_score lies between the highest (0) and the lowest (1) of its group.

    All rows of a group with equal scores get 0.  ``by`` has few distinct values.
    """
    ends = scored.groupBy(by).agg(F.max("iso_score").alias("_high"), F.min("iso_score").alias("_low"))
    risk = F.when(F.col("_high") > F.col("_low"), (F.col("_high") - F.col("iso_score")) / (F.col("_high") - F.col("_low"))).otherwise(F.lit(0.0))
    return scored.join(F.broadcast(ends), by).withColumn("fraud_probability", risk).drop("_high", "_low")


def contamination_offset(scores: DataFrame, contamination: float) -> DataFrame:
    """One-row table with the ``contamination`` quantile of the training scores (linear interpolation)."""
    longdf = scores.select(F.lit("s").alias("g"), F.col("score_sample").alias("value"))
    return exact_quantiles_long(longdf, ["g"], [contamination]).select(F.col("quantile").alias("_offset"))


def numeric_rows(df: DataFrame, cols=NUMERIC_COLUMNS) -> DataFrame:
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return df.where(complete).select("transaction_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def isolation_outliers(spark: SparkSession, base: str, n_trees: int = 100, contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Isolation score and flag for every complete row on the ten numeric columns."""
    from riskweave.ml.models import scratch_dir

    rows = numeric_rows(transactions(spark, base))
    model = fit_isolation_forest(rows, n_trees, 256, seed)
    path = scratch_dir(spark, "isolation-scores")  # scored once: the quantile reads the scores several times
    model.score(rows).write.parquet(path)
    scored = spark.read.parquet(path)
    x = scored.crossJoin(F.broadcast(contamination_offset(scored, contamination)))
    iso = F.col("score_sample") - F.col("_offset")
    return x.select("transaction_id", iso.alias("iso_score"), F.when(iso < 0, -1).otherwise(1).cast("int").alias("iso_anomaly"))


def train_isolation_job(
    spark: SparkSession, base: str, out_dir: str, n_trees: int = 100, contamination: float = 0.055, seed: int = 42, rows: DataFrame | None = None, encoder: Model | None = None
) -> DataFrame:
    """Fit on training rows (labels unused), save, and turn validation decision values into 0-1 risk scores."""
    from riskweave.ml.features import FeatureEncoder
    from riskweave.ml.models import load_model, save_model, stored_splits

    start = time.perf_counter()
    rows = stored_splits(spark, base, out_dir) if rows is None else rows
    train = rows.where(F.col("split") == "train")
    encoder = encoder.for_layout("tree_v1") if encoder else FeatureEncoder(layout="tree_v1", treeMissing=float("nan")).fit(train)
    # built anew for each pass: vectors take many times the space of the stored rows, and kept ones make huge partitions
    train_vec = encoder.transform_array(train).select("transaction_id", "features")
    model = fit_isolation_forest(train_vec, n_trees, 256, seed)
    model.score(train_vec).write.mode("overwrite").parquet(f"{out_dir}/training_scores")
    model.offset = contamination_offset(spark.read.parquet(f"{out_dir}/training_scores"), contamination).first()[0]
    path = f"{out_dir}/isolation_forest"
    save_model(PipelineModel(stages=[encoder, IsolationForestStage.of(model)]), encoder.feature_names(), path, time.perf_counter() - start)
    scored = load_model(path).transform(rows.where(F.col("split") == "validation")).select("split", "transaction_id", "is_fraud", "iso_score")
    return risk_within(scored, "split").select("transaction_id", "is_fraud", "fraud_probability")


def train_isolation_forest(spark: SparkSession, base: str) -> DataFrame:
    """0-1 risk scores of validation rows from the unsupervised forest (artifacts in a scratch folder)."""
    from riskweave.ml.models import remember_model, scratch_dir

    out = scratch_dir(spark, "isolation")
    scores = train_isolation_job(spark, base, out)
    remember_model(spark, base, "isolation_forest", f"{out}/isolation_forest")
    return scores
