"""Outlier screens and association between features and the fraud label.

Moment-based measures are one wide aggregate (covariances and variances of
all column pairs in one pass).  Matrix work (inverting a 10 x 10 Gram or
correlation matrix) runs on the one-row aggregate inside ``mapInPandas``, so
the plan stays lazy and nothing is collected to the Spark driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from riskweave.functions.columns import norm_text
from riskweave.operators import sqltext as q
from riskweave.operators.ranking import exact_quantiles, long_values, quantile_columns
from riskweave.session import store_once
from riskweave.sources.tables import transactions

CORRELATION_COLUMNS = NUMERIC_COLUMNS + ("hour_of_day",)


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


# --- outliers -------------------------------------------------------------------------------


def iqr_outliers(spark: SparkSession, base: str, k: float = 3.0, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Values strictly outside Q1 - k IQR and Q3 + k IQR per numeric column."""
    df = transactions(spark, base)
    longdf = long_values(df, cols)
    qs = quantile_columns(exact_quantiles(df, cols, [0.25, 0.75]), ["column_name"], {0.25: "q1", 0.75: "q3"})
    spread = F.col("q3") - F.col("q1")
    qs = qs.withColumns({"lower_fence": F.col("q1") - k * spread, "upper_fence": F.col("q3") + k * spread})
    x = longdf.join(F.broadcast(qs), "column_name")
    out = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    a = x.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n"), F.count_if(out).alias("outlier_count"))
    return qs.join(a, "column_name").select(
        "column_name", "q1", "q3", "lower_fence", "upper_fence", "outlier_count", (F.col("outlier_count") * 100.0 / F.col("_n")).alias("outlier_pct")
    )


def _zstats(df: DataFrame, cols) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(_clean(c)).alias(f"_mu__{c}"), F.stddev_pop(_clean(c)).alias(f"_sd__{c}")]
    return df.agg(*aggs)


def _abs_z(c: str) -> Column:
    sd = F.col(f"_sd__{c}")
    return F.when(sd > 0, F.abs(_clean(c) - F.col(f"_mu__{c}")) / sd)


def zscore_outliers(spark: SparkSession, base: str, z: float = 3.0, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Largest |z| and values with |z| above the limit (population sd) per column."""
    df = transactions(spark, base)
    x = df.crossJoin(F.broadcast(_zstats(df, cols)))
    aggs = []
    for c in cols:
        aggs += [
            F.max(_abs_z(c)).alias(f"max_abs_z__{c}"),
            F.count_if(F.coalesce(_abs_z(c) > z, F.lit(False))).alias(f"outlier_count__{c}"),
            F.count(_clean(c)).alias(f"_n__{c}"),
        ]
    a = x.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"max_abs_z__{c}").alias("max_abs_z"), F.col(f"outlier_count__{c}").alias("outlier_count"), F.col(f"_n__{c}").alias("_n")) for c in cols]
    )
    return a.select(F.inline(rows)).select(
        "column_name", "max_abs_z", "outlier_count", F.try_divide(F.col("outlier_count") * 100.0, F.col("_n").cast("double")).alias("outlier_pct")
    )


def anomaly_overlap(spark: SparkSession, base: str, z: float = 3.0, cols=NUMERIC_COLUMNS) -> DataFrame:
    """How much fraud the z-score anomaly screen catches."""
    df = transactions(spark, base)
    x = df.crossJoin(F.broadcast(_zstats(df, cols)))
    zmax = F.greatest(*[_abs_z(c) for c in cols])
    x = x.select("is_fraud", zmax.alias("_z")).withColumn("_a", F.coalesce(F.col("_z") > z, F.lit(False)))
    fraud = F.col("is_fraud") == 1
    a = x.agg(
        F.count_if(F.col("_a")).alias("anomalies"),
        F.count_if(F.col("_a") & fraud).alias("fraud_anomalies"),
        F.count_if(F.col("_a") & ~fraud).alias("legit_anomalies"),
        F.count_if(fraud).alias("_p"),
        F.max(F.when(F.col("_a"), F.col("_z"))).alias("max_abs_z"),
    )
    return a.select(
        "anomalies",
        "fraud_anomalies",
        "legit_anomalies",
        F.try_divide(F.col("fraud_anomalies").cast("double"), F.col("anomalies").cast("double")).alias("precision"),
        F.try_divide(F.col("fraud_anomalies").cast("double"), F.col("_p").cast("double")).alias("recall"),
        "max_abs_z",
    )


# --- association with the label -------------------------------------------------------------


def _corr(cov: Column, va: Column, vb: Column) -> Column:
    return F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb))


def point_biserial(spark: SparkSession, base: str, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r between each numeric column and the label (4 places, half-up)."""
    df = transactions(spark, base)
    y = F.col("is_fraud").cast("double")
    aggs = []
    for c in cols:
        yc = F.when(_clean(c).isNotNull(), y)
        aggs += [F.covar_samp(_clean(c), yc).alias(f"_cov__{c}"), F.var_samp(_clean(c)).alias(f"_vx__{c}"), F.var_samp(yc).alias(f"_vy__{c}")]
    a = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), _corr(F.col(f"_cov__{c}"), F.col(f"_vx__{c}"), F.col(f"_vy__{c}")).alias("_r")) for c in cols])
    x = a.select(F.inline(rows))
    r = F.round(F.col("_r"), 4)
    return x.select("column_name", r.alias("r"), F.abs(r).alias("abs_r")).orderBy(F.desc_nulls_last("abs_r"))


def cohens_d(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Class means and (fraud mean - legitimate mean) / pooled sample sd."""
    m = long_values(transactions(spark, base), cols, ["is_fraud"]).groupBy("column_name").agg(
        F.avg(F.when(F.col("is_fraud") == 1, F.col("value"))).alias("fraud_mean"),
        F.avg(F.when(F.col("is_fraud") == 0, F.col("value"))).alias("legit_mean"),
        F.var_samp(F.when(F.col("is_fraud") == 1, F.col("value"))).alias("_vf"),
        F.var_samp(F.when(F.col("is_fraud") == 0, F.col("value"))).alias("_vl"),
        F.count(F.when(F.col("is_fraud") == 1, F.col("value"))).alias("_nf"),
        F.count(F.when(F.col("is_fraud") == 0, F.col("value"))).alias("_nl"),
    )
    dof = F.col("_nf") + F.col("_nl") - 2
    pooled = F.sqrt(F.try_divide((F.col("_nf") - 1) * F.col("_vf") + (F.col("_nl") - 1) * F.col("_vl"), dof.cast("double")))
    d = F.when(pooled > 0, (F.col("fraud_mean") - F.col("legit_mean")) / pooled)
    return m.select("column_name", "fraud_mean", "legit_mean", d.alias("cohens_d"))


CONTINGENCY_FEATURES = CATEGORY_COLUMNS + ("pin_changed_recently",)


def contingency_counts(df: DataFrame, features=CONTINGENCY_FEATURES) -> DataFrame:
    """(feature, level, legit_count, fraud_count) with zero cells kept."""
    def level(c: str) -> Column:
        return F.col(c).cast("string") if c == "pin_changed_recently" else norm_text(c)

    stacked = df.select("is_fraud", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), level(c).alias("level")) for c in features])).alias("s"))
    x = stacked.select("s.feature", "s.level", "is_fraud").where(F.col("level").isNotNull())
    return x.groupBy("feature", "level").agg(
        F.count_if(F.col("is_fraud") == 0).alias("legit_count"), F.count_if(F.col("is_fraud") == 1).alias("fraud_count")
    )


def contingency_table(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each category level by class."""
    return contingency_counts(transactions(spark, base)).orderBy("feature", "level")


def cramers_v(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square (Yates-corrected for 2 x 2) and Cramer's V of each categorical feature with the label."""
    c = contingency_counts(transactions(spark, base))
    m = c.groupBy("feature").agg(
        F.sum(F.col("legit_count") + F.col("fraud_count")).alias("n"),
        F.sum("legit_count").alias("_l"),
        F.sum("fraud_count").alias("_f"),
        F.count(F.lit(1)).alias("_r"),
    )
    x = c.join(F.broadcast(m), "feature")
    row = F.col("legit_count") + F.col("fraud_count")
    e_l = row * F.col("_l") / F.col("n")
    e_f = row * F.col("_f") / F.col("n")
    yates = F.col("_r") == 2

    def term(o: Column, e: Column) -> Column:
        d = F.abs(o - e)
        d = F.when(yates, F.greatest(d - 0.5, F.lit(0.0))).otherwise(d)
        return F.try_divide(d * d, e)

    chi = x.groupBy("feature", "n", "_r").agg(F.sum(term(F.col("legit_count"), e_l) + term(F.col("fraud_count"), e_f)).alias("chi2"))
    v = F.when(F.col("_r") >= 2, F.sqrt(F.try_divide(F.col("chi2"), F.col("n") * (F.least(F.col("_r"), F.lit(2)) - 1).cast("double"))))
    return chi.select("feature", F.col("n").cast("long").alias("n"), "chi2", v.alias("cramers_v")).orderBy("feature")


#: What two columns a and b share: rows with both values, means, sums of squared deviations and of their products.
MOMENTS = ("n", "mean_a", "mean_b", "aa", "bb", "ab")


def _merge_moments(x, y):
    """Moments of two sets of rows together, from those of each; for numbers, arrays and columns alike."""
    n = x["n"] + y["n"]
    share, a, b = y["n"] / n, y["mean_a"] - x["mean_a"], y["mean_b"] - x["mean_b"]
    means = {"n": n, "mean_a": x["mean_a"] + a * share, "mean_b": x["mean_b"] + b * share}
    weight = x["n"] * share
    return means | {"aa": x["aa"] + y["aa"] + a * a * weight, "bb": x["bb"] + y["bb"] + b * b * weight, "ab": x["ab"] + y["ab"] + a * b * weight}


def _pair_moments(x: np.ndarray, y: np.ndarray) -> dict[str, float] | None:
    """Moments of the rows where neither value is missing; exactly zero deviations for a constant."""
    both = ~(np.isnan(x) | np.isnan(y))
    if not both.any():
        return None
    x, y = x[both], y[both]
    a, b = x - x[0], y - y[0]
    mean_a, mean_b = a.mean(), b.mean()
    a, b = a - mean_a, b - mean_b
    return {"n": float(len(x)), "mean_a": x[0] + mean_a, "mean_b": y[0] + mean_b, "aa": a @ a, "bb": b @ b, "ab": a @ b}


def _pair_stats(df: DataFrame, cols) -> DataFrame:
    """Pairwise-complete covariance and variances: one row per (col_a, col_b) with col_a <= col_b.

    Every task sums up its rows in one set of moments per pair, and only these are shuffled and merged.
    """
    pairs = [(a, a) for a in cols] + list(combinations(cols, 2))

    def sum_up(batches):
        found: dict[tuple[str, str], dict] = {}
        for batch in batches:
            values = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in cols}
            for a, b in pairs:
                if (new := _pair_moments(values[a], values[b])) is not None:
                    found[a, b] = _merge_moments(found[a, b], new) if (a, b) in found else new
        if found:
            yield pa.RecordBatch.from_pylist([{"col_a": a, "col_b": b} | moments for (a, b), moments in found.items()], schema)

    schema = pa.schema([("col_a", pa.string()), ("col_b", pa.string()), *((m, pa.float64()) for m in MOMENTS)])
    parts = df.select(*(_clean(c).alias(c) for c in cols)).mapInArrow(sum_up, "col_a string, col_b string, " + ", ".join(f"{m} double" for m in MOMENTS))
    none = F.struct(*(F.lit(0.0).alias(m) for m in MOMENTS))
    merge = lambda x, y: F.struct(*(value.alias(m) for m, value in _merge_moments(x, y).items()))
    # one entry per task
    merged = parts.groupBy("col_a", "col_b").agg(F.aggregate(F.collect_list(F.struct(*MOMENTS)), none, merge).alias("m"))
    sample = lambda name: F.when(F.col("m.n") > 1, F.col(f"m.{name}") / (F.col("m.n") - 1))
    stats = merged.select("col_a", "col_b", sample("ab").alias("_cov"), sample("aa").alias("_va"), sample("bb").alias("_vb"))
    # Every pair keeps a row (null moments) even when no row has both values.
    every = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return F.broadcast(every).join(stats, ["col_a", "col_b"], "left")


def correlation_matrix(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns (pairwise-complete rows)."""
    return pearson_matrix(transactions(spark, base), cols)


def pearson_matrix(df: DataFrame, cols) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair; r is null without variance or complete rows."""
    a = _pair_stats(df, cols)
    r = F.when(F.col("col_a") == F.col("col_b"), F.when(F.col("_va") > 0, F.lit(1.0))).otherwise(_corr(F.col("_cov"), F.col("_va"), F.col("_vb")))
    both = F.array(
        F.struct(F.col("col_a"), F.col("col_b"), r.alias("r")),
        F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), r.alias("r")),
    )
    # Both orders of each off-diagonal pair; the diagonal once.
    return a.select(F.inline(F.when(F.col("col_a") == F.col("col_b"), F.slice(both, 1, 1)).otherwise(both)))


def correlated_pairs(spark: SparkSession, base: str, limit: float = 0.3, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Upper-triangle pairs whose absolute correlation exceeds ``limit``."""
    order = {c: i for i, c in enumerate(cols)}
    m = correlation_matrix(spark, base, cols)
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return m.where((pos[F.col("col_a")] < pos[F.col("col_b")]) & (F.abs(F.col("r")) > limit)).orderBy(F.desc(F.abs(F.col("r"))))


def _gram(df: DataFrame, cols, centered: bool) -> DataFrame:
    """One-row aggregate of the complete-case moment matrix entries and the row count."""
    complete = df.where(F.lit(True) if not cols else F.expr(" AND ".join(f"`{c}` IS NOT NULL AND NOT isnan(CAST(`{c}` AS DOUBLE))" for c in cols)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            aggs.append((F.covar_pop(x, y) if centered else F.sum(x * y)).alias(f"g_{a}__{b}"))
    return complete.agg(*aggs)


def _vif_frame(gram: DataFrame, cols, centered: bool) -> DataFrame:
    cols = list(cols)

    def compute(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                k = len(cols)
                g = np.zeros((k, k))
                for i, a in enumerate(cols):
                    for j in range(i, k):
                        g[i, j] = g[j, i] = row[f"g_{a}__{cols[j]}"]
                out = []
                for j, c in enumerate(cols):
                    vif, r2 = _vif_entry(g, j, centered)
                    out.append((c, r2, vif))
                yield pd.DataFrame(out, columns=["column_name", "r2", "vif"])

    return gram.mapInPandas(compute, "column_name string, r2 double, vif double")


def _vif_entry(g: np.ndarray, j: int, centered: bool) -> tuple[float, float]:
    """VIF of column j from a covariance (centered) or raw Gram matrix."""
    if not np.all(np.isfinite(g)) or g[j, j] <= 0:
        return float("nan"), float("nan")
    others = [i for i in range(g.shape[0]) if i != j]
    a = g[np.ix_(others, others)]
    b = g[others, j]
    coef, *_ = np.linalg.lstsq(a, b, rcond=None)
    explained = float(b @ coef)
    r2 = explained / g[j, j]
    r2 = min(max(r2, 0.0), 1.0)
    vif = float("inf") if r2 >= 1.0 - 1e-15 else 1.0 / (1.0 - r2)
    return vif, r2


def vif(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """R^2 of each column regressed on the others with an intercept, and 1 / (1 - R^2)."""
    return _vif_frame(_gram(transactions(spark, base), list(cols), True), cols, True)


def vif_uncentered(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Variance inflation from the raw Gram matrix with no intercept: G_jj (G^-1)_jj."""
    return _vif_frame(_gram(transactions(spark, base), list(cols), False), cols, False).select("column_name", "vif")


MI_FEATURES = ("hour_of_day", "is_weekend", "is_night_transaction", "is_international", "failed_attempts", "pin_changed_recently")


def mutual_information_binned(spark: SparkSession, base: str, features=MI_FEATURES) -> DataFrame:
    """Mutual information (nats) between each discrete feature and the label."""
    df = transactions(spark, base)
    stacked = df.select("is_fraud", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])).alias("s"))
    cells = stacked.select("s.feature", "s.x", "is_fraud").where(F.col("x").isNotNull()).groupBy("feature", "x", "is_fraud").agg(F.count(F.lit(1)).alias("nxy"))
    nx = cells.groupBy("feature", "x").agg(F.sum("nxy").alias("nx"))
    ny = cells.groupBy("feature", "is_fraud").agg(F.sum("nxy").alias("ny"))
    n = cells.groupBy("feature").agg(F.sum("nxy").alias("n"))
    x = cells.join(nx, ["feature", "x"]).join(ny, ["feature", "is_fraud"]).join(F.broadcast(n), "feature")
    term = (F.col("nxy") / F.col("n")) * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    return x.groupBy("feature").agg(F.sum(term).alias("mi"), F.first("n").cast("long").alias("n")).orderBy(F.desc("mi"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

ZSCORE_OUTLIERS_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f'''SELECT '{c}' AS column_name,
   max(CASE WHEN sd > 0 THEN abs(v - mu) / sd END) AS max_abs_z,
   count(*) FILTER (WHERE sd > 0 AND abs(v - mu) / sd > 3.0) AS outlier_count,
   count(*) FILTER (WHERE sd > 0 AND abs(v - mu) / sd > 3.0) * 100.0 / count(v) AS outlier_pct
 FROM (SELECT {c}::DOUBLE AS v FROM t WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)),
      (SELECT avg({c}::DOUBLE) AS mu, stddev_pop({c}::DOUBLE) AS sd FROM t WHERE NOT isnan({c}::DOUBLE))''' for c in NUMERIC_COLUMNS)}"""

IQR_OUTLIERS_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f'''SELECT '{c}' AS column_name, q1, q3, q1 - 3.0 * (q3 - q1) AS lower_fence, q3 + 3.0 * (q3 - q1) AS upper_fence,
   count(*) FILTER (WHERE v < q1 - 3.0 * (q3 - q1) OR v > q3 + 3.0 * (q3 - q1)) AS outlier_count,
   count(*) FILTER (WHERE v < q1 - 3.0 * (q3 - q1) OR v > q3 + 3.0 * (q3 - q1)) * 100.0 / count(*) AS outlier_pct
 FROM (SELECT {c}::DOUBLE AS v FROM t WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)),
      (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM t WHERE NOT isnan({c}::DOUBLE))
 GROUP BY q1, q3''' for c in NUMERIC_COLUMNS)}"""

_ANY_Z = " OR ".join(
    f"coalesce(abs({c}::DOUBLE - mu_{i}) / nullif(sd_{i}, 0) > 3.0, false)" for i, c in enumerate(NUMERIC_COLUMNS)
)
_MAX_Z = "greatest(" + ", ".join(f"abs({c}::DOUBLE - mu_{i}) / nullif(sd_{i}, 0)" for i, c in enumerate(NUMERIC_COLUMNS)) + ")"

ANOMALY_OVERLAP_SQL = f"""WITH {q.UNIQUE_TXNS},
st AS (SELECT {', '.join(f'avg({c}::DOUBLE) AS mu_{i}, stddev_pop({c}::DOUBLE) AS sd_{i}' for i, c in enumerate(NUMERIC_COLUMNS))} FROM t),
x AS (SELECT is_fraud, {_ANY_Z} AS a, {_MAX_Z} AS z FROM t, st)
SELECT count(*) FILTER (WHERE a) AS anomalies, count(*) FILTER (WHERE a AND is_fraud = 1) AS fraud_anomalies,
       count(*) FILTER (WHERE a AND is_fraud = 0) AS legit_anomalies,
       CASE WHEN count(*) FILTER (WHERE a) > 0 THEN count(*) FILTER (WHERE a AND is_fraud = 1) / count(*) FILTER (WHERE a) END AS precision,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0 THEN count(*) FILTER (WHERE a AND is_fraud = 1) / count(*) FILTER (WHERE is_fraud = 1) END AS recall,
       max(z) FILTER (WHERE a) AS max_abs_z FROM x"""

COHENS_D_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f'''SELECT '{c}' AS column_name, avg(v) FILTER (WHERE is_fraud = 1) AS fraud_mean, avg(v) FILTER (WHERE is_fraud = 0) AS legit_mean,
   (avg(v) FILTER (WHERE is_fraud = 1) - avg(v) FILTER (WHERE is_fraud = 0)) /
   nullif(sqrt(((count(v) FILTER (WHERE is_fraud = 1) - 1) * var_samp(v) FILTER (WHERE is_fraud = 1)
              + (count(v) FILTER (WHERE is_fraud = 0) - 1) * var_samp(v) FILTER (WHERE is_fraud = 0)) / (count(v) - 2)), 0) AS cohens_d
 FROM (SELECT {c}::DOUBLE AS v, is_fraud FROM t WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))''' for c in NUMERIC_COLUMNS)}"""

CONTINGENCY_TABLE_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {q.norm(c)} AS level, is_fraud FROM t" for c in CATEGORY_COLUMNS)}
      UNION ALL SELECT 'pin_changed_recently', CAST(pin_changed_recently AS VARCHAR), is_fraud FROM t)
SELECT feature, level, count(*) FILTER (WHERE is_fraud = 0) AS legit_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count
FROM s WHERE level IS NOT NULL GROUP BY 1, 2"""

CRAMERS_V_SQL = f"""WITH c AS ({CONTINGENCY_TABLE_SQL}),
m AS (SELECT feature, sum(legit_count + fraud_count) AS n, sum(legit_count) AS l, sum(fraud_count) AS f, count(*) AS r FROM c GROUP BY 1),
e AS (SELECT c.*, m.n, m.r, (legit_count + fraud_count) * l / n AS el, (legit_count + fraud_count) * f / n AS ef FROM c JOIN m USING (feature)),
d AS (SELECT feature, n, r,
             CASE WHEN r = 2 THEN greatest(abs(legit_count - el) - 0.5, 0) ELSE abs(legit_count - el) END AS dl,
             CASE WHEN r = 2 THEN greatest(abs(fraud_count - ef) - 0.5, 0) ELSE abs(fraud_count - ef) END AS df, el, ef FROM e)
SELECT feature, n::BIGINT AS n, sum(dl * dl / el + df * df / ef) AS chi2,
       CASE WHEN r >= 2 THEN sqrt(sum(dl * dl / el + df * df / ef) / (n * (least(r, 2) - 1))) END AS cramers_v
FROM d GROUP BY feature, n, r"""

MUTUAL_INFORMATION_BINNED_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {c}::DOUBLE AS x, is_fraud FROM t WHERE {c} IS NOT NULL" for c in MI_FEATURES)}),
c AS (SELECT feature, x, is_fraud, count(*) AS nxy FROM s GROUP BY 1, 2, 3),
w AS (SELECT *, sum(nxy) OVER (PARTITION BY feature, x) AS nx, sum(nxy) OVER (PARTITION BY feature, is_fraud) AS ny,
             sum(nxy) OVER (PARTITION BY feature) AS n FROM c)
SELECT feature, sum((nxy / n) * ln(nxy * n / (nx * ny))) AS mi, any_value(n)::BIGINT AS n FROM w GROUP BY 1"""

CORRELATION_MATRIX_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS r FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM t WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE))" for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)}"""

POINT_BISERIAL_SQL = f"""WITH {q.UNIQUE_TXNS},
x AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, CASE WHEN var_samp(v) > 0 AND var_samp(y) > 0 THEN covar_samp(v, y) / sqrt(var_samp(v) * var_samp(y)) END AS r FROM (SELECT {c}::DOUBLE AS v, is_fraud::DOUBLE AS y FROM t WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))" for c in CORRELATION_COLUMNS)})
SELECT column_name, round(r, 4) AS r, abs(round(r, 4)) AS abs_r FROM x"""



KNN_FEATURES = NUMERIC_COLUMNS + ("is_weekend", "is_night_transaction", "is_international", "pin_changed_recently")


def mutual_information_knn(spark: SparkSession, base: str, features=KNN_FEATURES, k: int = 3, seed: int = 42) -> DataFrame:
    """Nearest-neighbour (Ross, 2014) mutual information in nats between each feature and the label.

    All features are treated as continuous.  Ties are broken by a tiny
    seeded jitter (1e-10 of the feature's mean magnitude).  For each point, m is
    the number of points of any class strictly closer than its k-th nearest neighbour of
    the same class (``riskweave.operators.neighbors``).  Then
    MI = psi(N) + mean psi(k) - mean psi(N_class) - mean psi(m), floored at 0;
    points alone in their class are left out.
    """
    from riskweave.functions.special import digamma_int
    from riskweave.operators.neighbors import points_within_reach

    rows = store_once(transactions(spark, base).select("transaction_id", "is_fraud", *(_clean(c).alias(c) for c in features)), "neighbor-rows")
    scale = rows.agg(*(F.greatest(F.lit(1.0), F.avg(F.abs(c))) for c in features)).first()
    # one row for each class
    sizes = rows.where("is_fraud is not null").groupBy("is_fraud").agg(*(F.count(c) for c in features)).collect()
    classes = [(i, label, n) for label, *counts in sizes for i, n in enumerate(counts) if n > 1]
    unit = lambda c: F.pmod(F.xxhash64(F.lit(seed), F.lit(c), F.col("transaction_id")), F.lit(1 << 30)) / float(1 << 30) - 0.5

    def point(i: int, c: str):
        usable = F.col("is_fraud").isin([label for at, label, _ in classes if at == i])
        return F.struct(F.lit(i).alias("feature"), F.when(usable, F.col(c) + 1e-10 * scale[i] * unit(c)).alias("x"))

    points = rows.select(F.col("is_fraud").alias("label"), F.inline(F.array(*(point(i, c) for i, c in enumerate(features)))))
    reached = points_within_reach(points.select("feature", "label", "x").where("x is not null"), sum(n for *_, n in classes), k)
    near = reached.groupBy("feature").agg((F.sum(F.col("n") * digamma_int(F.greatest("m", F.lit(1)))) / F.sum("n")).alias("_pm"))
    known = spark.createDataFrame([(i, features[i], n) for i, _, n in classes], "_i int, feature string, n_class long")
    mean = lambda v: F.sum(F.col("n_class") * digamma_int(v)) / F.sum("n_class")
    parts = known.groupBy("_i", "feature").agg(F.sum("n_class").alias("n"), mean(F.least(F.lit(k), F.col("n_class") - 1)).alias("_pk"), mean(F.col("n_class")).alias("_pc"))
    mi = digamma_int(F.col("n")) + F.col("_pk") - F.col("_pc") - F.col("_pm")
    return parts.join(near.withColumnRenamed("feature", "_i"), "_i").select("feature", F.greatest(mi, F.lit(0.0)).alias("mi"), "n").orderBy(F.desc("mi"))
