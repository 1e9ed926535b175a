"""Engineered risk features and design vectors, as a persistable ``pyspark.ml`` stage.

``FeatureEncoder`` is an Estimator: fitting it computes, in one aggregate
pass, the amount cut-off (training p95), means and population deviations of
the scaled numerics, and the sorted levels of the four categories (their
domain is bounded, so the level lists are small).  ``FeatureEncoderModel``
then builds the vector with plain column expressions, so scoring is a narrow
map that gives a row the same result alone or in any batch.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, FLAG_COLUMNS, TREE_NUMERIC_COLUMNS
from riskweave.operators.ranking import exact_quantiles
from riskweave.functions.columns import high_risk_attempts, high_risk_merchant, night_international, norm_text, risk_score
from riskweave.session import store_once

LOG_SCALED = ("transaction_amount", "account_balance", "account_age_years", "distance_from_home_km", "time_since_last_txn_hrs")
SCALED = ("customer_age", "credit_score", "num_prev_transactions", "transaction_freq_monthly", "hour_of_day", "failed_attempts", "compound_risk_score")
FULL_FLAGS = FLAG_COLUMNS + ("high_risk_attempts", "night_international", "high_risk_merchant", "high_value_transaction")
MINIMAL_FLAGS = FLAG_COLUMNS + ("high_risk_attempts", "high_value_transaction")
ENGINEERED = ("high_risk_attempts", "night_international", "high_risk_merchant", "compound_risk_score", "high_value_transaction")

# Layout name -> (feature set, flags in vector order).
LAYOUTS = {
    "linear": ("full", FULL_FLAGS),
    "tree": ("minimal", MINIMAL_FLAGS),
    "tree_v1": ("full", FULL_FLAGS),
}

# Stand-in for a missing raw numeric when a tree learner needs finite inputs.
TREE_MISSING = -1.0e9


def engineered_columns(amount_cut: Column | float | None) -> dict[str, Column]:
    """The five engineered features; a null flag or count matches no rule."""
    cut = amount_cut if isinstance(amount_cut, Column) else F.lit(amount_cut)
    return {
        "high_risk_attempts": high_risk_attempts(),
        "night_international": night_international(),
        "high_risk_merchant": high_risk_merchant(),
        "compound_risk_score": risk_score(),
        "high_value_transaction": F.coalesce((F.col("transaction_amount") >= cut).cast("int"), F.lit(0)),
    }


def amount_p95(df: DataFrame, q: float = 0.95) -> DataFrame:
    """One-row table with the interpolated ``q`` percentile of the non-null amounts.

    Computed with the distributed exact quantile, so no task holds every
    distinct amount.  An input with no amounts gives a null cut-off.
    """
    qs = exact_quantiles(df, ["transaction_amount"], [q])
    one = df.sparkSession.range(1).select(F.lit(1).alias("_k"))
    return one.join(qs.select(F.lit(1).alias("_k"), F.col("quantile").alias("_amount_cut")), "_k", "left").drop("_k")


def add_engineered(df: DataFrame, amount_cut: float | None = None) -> DataFrame:
    """Add the engineered features; with no fitted cut-off, the input batch's p95 is used."""
    if amount_cut is None:
        x = df.crossJoin(F.broadcast(amount_p95(df)))
        return x.withColumns(engineered_columns(F.col("_amount_cut"))).drop("_amount_cut")
    return df.withColumns(engineered_columns(amount_cut))


class _EncoderParams(Params):
    layout = Param(Params._dummy(), "layout", "vector layout: linear, tree or tree_v1", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)
    amountQuantile = Param(Params._dummy(), "amountQuantile", "training quantile of the amount cut-off", typeConverter=TypeConverters.toFloat)
    treeMissing = Param(Params._dummy(), "treeMissing", "value standing in for missing raw numerics in tree layouts", typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(layout="linear", outputCol="features", amountQuantile=0.95, treeMissing=float("nan"))


# Most levels one category column may have before encoding refuses to fit: every row's vector has an entry for each.
MAX_CATEGORY_LEVELS = 100_000


def one_hot(level: Column, levels: list[str]) -> Column:
    """An array with 1 at the place of ``level`` and 0 elsewhere; all 0 for a null or unknown level.

    The known levels are one constant of the plan, however many there are, and so is a row of zeros with one 1,
    from which each level takes the stretch that has the 1 at its place.
    """
    n = len(levels)
    known = F.from_json(F.lit(json.dumps(levels)), "array<string>")
    at = F.coalesce(F.array_position(known, level), F.lit(0)).cast("int")
    zeros = F.array_repeat(F.lit(0.0), n)
    return F.slice(F.concat(zeros, F.array(F.lit(1.0)), zeros), n + 2 - at, n)


def number_or(value: Column, other: float) -> Column:
    """``value``, or ``other`` where it is null or NaN."""
    return F.coalesce(F.nanvl(value, F.lit(other)), F.lit(other))


def category_levels(df: DataFrame, cols, null_level: str | None = None, max_levels: int = MAX_CATEGORY_LEVELS) -> dict[str, list[str]]:
    """Sorted distinct normalized levels of each column, computed on the cluster.

    Levels are de-duplicated and stored once; only their per-column
    counts reach the driver first, and the levels themselves are pulled only
    after every count is within ``max_levels``.  A missing value is left out,
    or kept as ``null_level`` when one is given.
    """
    def level(c: str):
        v = norm_text(c)
        return F.coalesce(v, F.lit(null_level)) if null_level is not None else v

    stacked = df.select(*cols).distinct().select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), level(c).alias("level")) for c in cols])))
    distinct = store_once(stacked.where(F.col("level").isNotNull()).distinct(), "levels")
    sizes = {r["column_name"]: r["n"] for r in distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    too_many = {c: n for c, n in sizes.items() if n > max_levels}
    if too_many:
        raise ValueError(f"category columns with more than {max_levels} levels: {too_many}")
    out = {c: [] for c in cols}
    for r in distinct.collect():
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def layout_names(layout: str, levels: dict[str, list[str]]) -> list[str]:
    """Ordered names of a layout's vector entries; indicators are ``column_level``."""
    indicators = [f"{c}_{lv}" for c in CATEGORY_COLUMNS for lv in levels[c]]
    flags = list(LAYOUTS[layout][1])
    if layout == "linear":
        return list(LOG_SCALED) + list(SCALED) + indicators + flags
    return indicators + flags + list(TREE_NUMERIC_COLUMNS)


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the amount cut-off, scaling statistics and category levels."""

    def __init__(self, layout: str = "linear", outputCol: str = "features", amountQuantile: float = 0.95, treeMissing: float = float("nan")):
        super().__init__()
        self._set(layout=layout, outputCol=outputCol, amountQuantile=amountQuantile, treeMissing=treeMissing)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        layout = self.getOrDefault(self.layout)
        cut_rows = exact_quantiles(df, ["transaction_amount"], [self.getOrDefault(self.amountQuantile)]).collect()
        levels = category_levels(df, CATEGORY_COLUMNS)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        if layout == "linear":
            # Scaling statistics need the engineered score, whose cut-off does not matter here.
            df = df.withColumn("compound_risk_score", risk_score())
            number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))  # NaN counts as missing
            for c in LOG_SCALED:
                v = F.log1p(number(c))
                aggs += [F.avg(v).alias(f"mean__{c}"), F.stddev_pop(v).alias(f"sd__{c}")]
            for c in SCALED:
                v = number(c)
                aggs += [F.avg(v).alias(f"mean__{c}"), F.stddev_pop(v).alias(f"sd__{c}")]
        row = df.agg(*aggs).collect()[0].asDict()
        stats = {
            "amount_cut": cut_rows[0]["quantile"] if cut_rows else None,
            "levels": levels,
            "mean": {k.split("__", 1)[1]: v for k, v in row.items() if k.startswith("mean__")},
            "sd": {k.split("__", 1)[1]: v for k, v in row.items() if k.startswith("sd__")},
        }
        model = FeatureEncoderModel(stats=json.dumps(stats))
        model._set(layout=layout, outputCol=self.getOrDefault(self.outputCol), treeMissing=self.getOrDefault(self.treeMissing))
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the engineered features and the design vector (fitted cut-offs, no batch statistics)."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, stats: str = "{}"):
        super().__init__()
        self._set(stats=stats)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def for_layout(self, layout: str, tree_missing: float = float("nan")) -> FeatureEncoderModel:
        """The encoder of another layout with these statistics; those of the linear layout serve every layout."""
        model = FeatureEncoderModel(stats=self.getOrDefault(self.stats))
        return model._set(layout=layout, outputCol=self.getOrDefault(self.outputCol), treeMissing=tree_missing)

    def feature_names(self) -> list[str]:
        """Ordered names of the vector entries; indicators are ``column_level``."""
        return layout_names(self.getOrDefault(self.layout), self.fitted["levels"])

    def entries(self) -> Column:
        """The vector entries as one array, in layout order (engineered columns required)."""
        s = self.fitted
        layout = self.getOrDefault(self.layout)
        ind = [one_hot(norm_text(c), s["levels"][c]) for c in CATEGORY_COLUMNS]
        flags = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in LAYOUTS[layout][1]]
        if layout == "linear":
            scaled = []
            for c in LOG_SCALED + SCALED:
                raw = F.col(c).cast("double")
                v = F.log1p(raw) if c in LOG_SCALED else raw
                sd = s["sd"].get(c) or 0.0
                mu = s["mean"].get(c) or 0.0
                z = (v - F.lit(mu)) / F.lit(sd if sd > 0 else 1.0)
                scaled.append(number_or(z, 0.0))
            return F.concat(F.array(*scaled), *ind, F.array(*flags))
        missing = self.getOrDefault(self.treeMissing)
        raw = [number_or(F.col(c).cast("double"), missing) for c in TREE_NUMERIC_COLUMNS]
        return F.concat(*ind, F.array(*flags, *raw))

    def _transform(self, df: DataFrame) -> DataFrame:
        s = self.fitted
        x = df.withColumns(engineered_columns(s["amount_cut"]))
        return x.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.entries()))

    def transform_array(self, df: DataFrame, name: str = "features") -> DataFrame:
        """Like ``transform`` but the vector is a plain ``array<double>`` column."""
        x = df.withColumns(engineered_columns(self.fitted["amount_cut"]))
        return x.withColumn(name, self.entries())
