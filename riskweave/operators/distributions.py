"""Distribution shape, normality checks, histograms and box-plot numbers.

Moments come from one grouped aggregate over the stacked numeric columns.
The Kolmogorov-Smirnov distance is evaluated at every distinct value from
bucketed cumulative counts, so it is exact without sorting a column in one
task; the normal CDF is evaluated on distinct values only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.config import NUMERIC_COLUMNS
from riskweave.functions.special import kolmogorov_sf, normal_cdf, normal_ppf
from riskweave.operators import sqltext as q
from riskweave.operators.ranking import cumulative_counts, exact_quantiles, long_values, quantile_columns
from riskweave.sources.tables import transactions


def _central_moments(longdf: DataFrame, part) -> DataFrame:
    """n, mean, population variance (m2), skewness g1 and excess kurtosis g2 per group."""
    v = F.col("value")
    return longdf.groupBy(*part).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("m2"), F.skewness(v).alias("g1"), F.kurtosis(v).alias("g2")
    )


def _corrected_skewness() -> Column:
    """Bias-corrected skewness from ``_central_moments``; null below 4 values or when all are equal."""
    n = F.col("n").cast("double")
    return F.when((F.col("n") >= 4) & (F.col("m2") > 0), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))


def shape_stats(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis with a skew label."""
    m = _central_moments(long_values(transactions(spark, base), cols), ["column_name"])
    n = F.col("n").cast("double")
    ok = (F.col("n") >= 4) & (F.col("m2") > 0)
    kurt = F.when(ok, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    x = m.select("column_name", _corrected_skewness().alias("skewness"), kurt.alias("kurtosis"))
    a = F.abs(F.col("skewness"))
    label = F.when(a < 0.5, "Roughly symmetric").when(a < 1, "Moderately skewed").when(a.isNotNull(), "Highly skewed")
    return x.withColumn("skew_label", label)


def ks_normality(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """KS distance of each standardized column from N(0, 1), with the asymptotic p-value."""
    longdf = long_values(transactions(spark, base), cols)
    stats = longdf.groupBy("column_name").agg(F.count("value").alias("_n"), F.avg("value").alias("_mu"), F.stddev_samp("value").alias("_sd"))
    counts = longdf.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_counts(counts, ["column_name"], "value", ["c"])
    x = cum.join(F.broadcast(stats), "column_name").where(F.col("_sd") > 0)
    x = x.withColumn("_phi", normal_cdf((F.col("value") - F.col("_mu")) / F.col("_sd")))
    gap = F.greatest(F.abs(F.col("c_upto") / F.col("_n") - F.col("_phi")), F.abs(F.col("c_before") / F.col("_n") - F.col("_phi")))
    d = x.groupBy("column_name").agg(F.max(gap).alias("ks_stat"), F.first("_n").alias("_n"))
    full = stats.select("column_name").join(d, "column_name", "left")
    p = kolmogorov_sf(F.sqrt(F.col("_n").cast("double")) * F.col("ks_stat"))
    return full.select("column_name", "ks_stat", F.when(F.col("ks_stat").isNotNull(), p).alias("p_value"), (F.col("ks_stat") < 0.05).alias("is_normal"))


def _dagostino_z1(n: Column, g1: Column) -> Column:
    y = g1 * F.sqrt(((n + 1) * (n + 3)) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + F.sqrt(2 * (beta2 - 1))
    delta = 1 / F.sqrt(0.5 * F.log(w2))
    alpha = F.sqrt(2.0 / (w2 - 1))
    y = F.when(y == 0, F.lit(1.0)).otherwise(y)
    return delta * F.log(y / alpha + F.sqrt((y / alpha) * (y / alpha) + 1))


def _anscombe_z2(n: Column, b2: Column) -> Column:
    e = 3.0 * (n - 1) / (n + 1)
    varb2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(varb2)
    sqrtbeta1 = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / sqrtbeta1 * (2.0 / sqrtbeta1 + F.sqrt(1 + 4.0 / (sqrtbeta1 * sqrtbeta1)))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * F.sqrt(2 / (a - 4.0))
    term2 = F.signum(denom) * F.pow((1 - 2.0 / a) / F.abs(denom), 1 / 3.0)
    return F.when(denom != 0, (term1 - term2) / F.sqrt(2 / (9.0 * a)))


def omnibus_normality(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """D'Agostino-Pearson K^2 = Z1^2 + Z2^2 from uncorrected skewness and kurtosis; p = exp(-K^2 / 2)."""
    m = _central_moments(long_values(transactions(spark, base), cols), ["column_name"])
    n = F.col("n").cast("double")
    z1 = _dagostino_z1(n, F.col("g1"))
    z2 = _anscombe_z2(n, F.col("g2") + 3.0)
    k2 = F.when((F.col("n") >= 20) & (F.col("m2") > 0), z1 * z1 + z2 * z2)
    return m.select("column_name", k2.alias("k2")).withColumn("p_value", F.exp(-F.col("k2") / 2.0))


def class_histograms(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS, bins: int = 50) -> DataFrame:
    """Per-class density histograms over each class's own range; empty bins included."""
    return histograms(long_values(transactions(spark, base), cols, ["is_fraud"]), bins)


def histograms(longdf: DataFrame, bins: int = 50) -> DataFrame:
    """Density histogram of the values of each column and class of a long table (column_name, is_fraud, value)."""
    spark = longdf.sparkSession
    part = ["column_name", "is_fraud"]
    rng = longdf.groupBy(*part).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"), F.count("value").alias("_n"))
    same = F.col("_mn") == F.col("_mx")
    rng = rng.select(
        *part,
        "_n",
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i * F.col("_w"))

    x = longdf.join(F.broadcast(rng), part)
    raw = F.least(F.greatest(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(1)), F.lit(bins))
    x = x.withColumn("_b0", raw)
    b = (
        F.when((F.col("_b0") > 1) & (F.col("value") < edge(F.col("_b0") - 1)), F.col("_b0") - 1)
        .when((F.col("_b0") < bins) & (F.col("value") >= edge(F.col("_b0"))), F.col("_b0") + 1)
        .otherwise(F.col("_b0"))
    )
    counts = x.groupBy(*part, b.alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    grid = rng.crossJoin(F.broadcast(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    out = grid.join(counts, [*part, "bin"], "left")
    lower = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    upper = edge(F.col("bin"))
    rc = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    return out.select(
        *part, "bin", lower.alias("bin_lower"), upper.alias("bin_upper"), rc.alias("row_count"), (rc / (F.col("_n") * F.col("_w"))).alias("density")
    ).orderBy(*part, "bin")


#: How each heavy-tailed column is treated: its highest value, or None for the logarithm of 1 + x.
TAIL_TREATMENTS = {"transaction_amount": None, "account_balance": None, "distance_from_home_km": 92.0, "time_since_last_txn_hrs": 55.0}


def treated_values(txns: DataFrame, treatments: dict[str, float | None] = TAIL_TREATMENTS) -> DataFrame:
    """Long table (is_fraud, column_name, treatment, before, value, over); ``value`` is null where a row is left out."""

    def one(name: str, limit: float | None) -> Column:
        x = F.col(name).cast("double")
        x = F.when(~F.isnan(x), x)
        value = F.when(x > -1, F.log1p(x)) if limit is None else F.when(x.isNotNull(), F.least(x, F.lit(limit)))
        over = F.lit(False) if limit is None else F.coalesce(x > limit, F.lit(False))
        kind = F.lit("log" if limit is None else "clip")
        return F.struct(F.lit(name).alias("column_name"), kind.alias("treatment"), x.alias("before"), value.alias("value"), over.alias("over"))

    return txns.select("is_fraud", F.inline(F.array(*(one(*t) for t in treatments.items()))))


def treatment_effect(treated: DataFrame) -> DataFrame:
    """Per column and class: rows used, left out and clipped, and the skewness before and after treatment."""
    part = ["column_name", "is_fraud"]
    used = treated.where(F.col("value").isNotNull())
    skew = lambda df, name: _central_moments(df, part).select(*part, _corrected_skewness().alias(name))
    counts = treated.groupBy(*part, "treatment").agg(
        F.count("value").alias("row_count"), F.count_if(F.col("value").isNull()).alias("left_out"), F.count_if("over").alias("clipped")
    )
    before = skew(used.select(*part, F.col("before").alias("value")), "skew_before")
    return counts.join(before, part, "left").join(skew(used, "skew_after"), part, "left")


def heavy_tail_treatment(spark: SparkSession, base: str) -> DataFrame:
    """Whether logarithms and clipping tame the skew of the four heavy-tailed columns, per class."""
    return treatment_effect(treated_values(transactions(spark, base)))


def class_box_stats(spark: SparkSession, base: str, col: str = "transaction_amount") -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier count per class."""
    df = transactions(spark, base).select("is_fraud", F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    qs = quantile_columns(exact_quantiles(df, ["v"], [0.25, 0.5, 0.75], ["is_fraud"]), ["is_fraud"], {0.25: "q1", 0.5: "median", 0.75: "q3"})
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    x = df.join(F.broadcast(qs), "is_fraud")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    w = x.groupBy("is_fraud").agg(F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"), F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"))
    y = x.join(F.broadcast(w), "is_fraud")
    out_cnt = y.groupBy("is_fraud").agg(F.count_if((F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))).alias("outlier_count"))
    return qs.join(w, "is_fraud").join(out_cnt, "is_fraud").select(
        "is_fraud", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count"
    ).orderBy("is_fraud")


def qq_points(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS, n: int = 5000, seed: int = 42) -> DataFrame:
    """Normal quantile-plot points of a seeded sample per column, with the fitted line.

    Each column's sample is the ``n`` rows with the smallest seeded hash of the
    transaction id among rows where the column is present: a distributed
    top-n (bounded memory per task) that does not depend on partitioning.
    Theoretical positions follow Filliben's estimate.
    """
    df = transactions(spark, base)
    parts = []
    for c in cols:
        s = (
            df.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
            .select(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("ordered_value"), F.xxhash64(F.lit(seed), "transaction_id").alias("_h"), "transaction_id")
            .orderBy("_h", "transaction_id")
            .limit(n)
        )
        parts.append(s)
    sample = parts[0]
    for p in parts[1:]:
        sample = sample.unionByName(p)
    w = Window.partitionBy("column_name").orderBy("ordered_value", "_h", "transaction_id")
    x = sample.withColumn("sample_rank", F.row_number().over(w)).withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("column_name")))
    m = F.col("_m").cast("double")
    i = F.col("sample_rank").cast("double")
    pos = F.when(F.col("sample_rank") == 1, 1 - F.pow(F.lit(0.5), 1 / m)).when(F.col("sample_rank") == F.col("_m"), F.pow(F.lit(0.5), 1 / m)).otherwise((i - 0.3175) / (m + 0.365))
    x = x.withColumn("theoretical", normal_ppf(pos))
    fit = x.groupBy("column_name").agg(
        F.regr_slope("ordered_value", "theoretical").alias("slope"),
        F.regr_intercept("ordered_value", "theoretical").alias("intercept"),
        F.corr("ordered_value", "theoretical").alias("r"),
    )
    return x.join(fit, "column_name").select("column_name", F.col("sample_rank").cast("int").alias("sample_rank"), "theoretical", "ordered_value", "slope", "intercept", "r")


# --- reference SQL (DuckDB) ----------------------------------------------------------------


def _per_column(select: str, cols=NUMERIC_COLUMNS, group: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {select} FROM (SELECT {c}::DOUBLE AS v, is_fraud FROM t WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)){group}"
        for c in cols
    )


SHAPE_STATS_SQL = f"""WITH {q.UNIQUE_TXNS},
m AS ({_per_column("count(v) AS n, var_pop(v) AS m2, skewness(v) AS s, kurtosis(v) AS k")})
SELECT column_name, CASE WHEN n >= 4 AND m2 > 0 THEN s END AS skewness, CASE WHEN n >= 4 AND m2 > 0 THEN k END AS kurtosis,
       CASE WHEN NOT (n >= 4 AND m2 > 0) THEN NULL WHEN abs(s) < 0.5 THEN 'Roughly symmetric' WHEN abs(s) < 1 THEN 'Moderately skewed'
            ELSE 'Highly skewed' END AS skew_label FROM m"""

CLASS_BOX_STATS_SQL = f"""WITH {q.UNIQUE_TXNS},
v AS (SELECT is_fraud, transaction_amount AS v FROM t WHERE transaction_amount IS NOT NULL AND NOT isnan(transaction_amount)),
qq AS (SELECT is_fraud, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
w AS (SELECT qq.*, q3 - q1 AS iqr, (SELECT min(v) FROM v WHERE v.is_fraud = qq.is_fraud AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(v) FROM v WHERE v.is_fraud = qq.is_fraud AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM qq)
SELECT is_fraud, q1, median, q3, iqr, lower_whisker, upper_whisker,
       (SELECT count(*) FROM v WHERE v.is_fraud = w.is_fraud AND (v < lower_whisker OR v > upper_whisker)) AS outlier_count FROM w"""

CLASS_HISTOGRAMS_SQL = f"""WITH {q.UNIQUE_TXNS},
l AS ({_per_column("v, is_fraud")}),
r AS (SELECT column_name, is_fraud, count(*) AS n, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM l GROUP BY 1, 2),
e AS (SELECT *, (hi - lo) / 50 AS w FROM r),
b AS (SELECT l.column_name, l.is_fraud, least(greatest(floor((v - lo) / w)::INT + 1, 1), 50) AS b0, v, lo, hi, w FROM l JOIN e USING (column_name, is_fraud)),
bb AS (SELECT column_name, is_fraud,
              CASE WHEN b0 > 1 AND v < lo + (b0 - 1) * w THEN b0 - 1
                   WHEN b0 < 50 AND v >= lo + b0 * w THEN b0 + 1 ELSE b0 END AS bin FROM b),
c AS (SELECT column_name, is_fraud, bin, count(*) AS row_count FROM bb GROUP BY 1, 2, 3),
g AS (SELECT e.*, x.bin::INT AS bin FROM e, range(1, 51) x(bin))
SELECT g.column_name, g.is_fraud, g.bin, lo + (g.bin - 1) * w AS bin_lower, CASE WHEN g.bin >= 50 THEN hi ELSE lo + g.bin * w END AS bin_upper,
       coalesce(row_count, 0) AS row_count, coalesce(row_count, 0) / (n * w) AS density
FROM g LEFT JOIN c USING (column_name, is_fraud, bin)"""

_TREATED = " UNION ALL ".join(
    f"SELECT is_fraud, '{c}' AS column_name, {f"'log' AS treatment, CASE WHEN {c} > -1 AND NOT isnan({c}) THEN {c} END AS b, false AS o, CASE WHEN {c} > -1 AND NOT isnan({c}) THEN ln(1 + {c}) END AS v" if limit is None else f"'clip' AS treatment, CASE WHEN NOT isnan({c}) THEN {c} END AS b, coalesce({c} > {limit} AND NOT isnan({c}), false) AS o, CASE WHEN NOT isnan({c}) THEN least({c}, {limit}) END AS v"} FROM t"
    for c, limit in TAIL_TREATMENTS.items()
)
HEAVY_TAIL_TREATMENT_SQL = f"""WITH {q.UNIQUE_TXNS},
l AS ({_TREATED})
SELECT column_name, is_fraud, treatment, count(v) AS row_count, count(*) - count(v) AS left_out, count(*) FILTER (WHERE o) AS clipped,
       CASE WHEN count(v) >= 4 AND min(b) < max(b) THEN skewness(b) END AS skew_before,
       CASE WHEN count(v) >= 4 AND min(v) < max(v) THEN skewness(v) END AS skew_after
FROM l GROUP BY 1, 2, 3"""
