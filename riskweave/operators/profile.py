"""Table profiles and distribution summaries of the transaction table.

Each profile is one wide aggregate over the table (one conditional aggregate
per column), stacked into rows afterwards, so the table is scanned once no
matter how many columns are profiled.  Exact percentiles use the distributed
helper in ``ranking``; approximate ones use Spark's sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from riskweave.functions.columns import norm_text
from riskweave.operators import sqltext as q
from riskweave.operators.ranking import exact_quantiles, long_values, quantile_columns
from riskweave.sources.tables import raw_transactions, transactions

RANGE_COLUMNS = NUMERIC_COLUMNS + ("hour_of_day",)


def _stack(agg_row: DataFrame, names, fields: dict[str, str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>__<name>`` into one row per name."""
    rows = F.array(
        *[F.struct(F.lit(n).alias("column_name"), *[F.col(f"{f}__{n}").alias(f) for f in fields]) for n in names]
    )
    return agg_row.select(F.inline(rows)).select("column_name", *[F.col(f).cast(t).alias(f) for f, t in fields.items()])


def _valid(c: str, dtype: str) -> Column:
    col = F.col(c)
    if dtype in ("double", "float"):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the stored table: Spark type, missing count (NaN counts as missing), shape."""
    df = raw_transactions(spark, base)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_valid(c, t)).alias(f"null_count__{c}") for c, t in types.items()]
    a = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col(f"null_count__{c}").alias("null_count")) for c, t in types.items()]
    )
    return a.select("_rows", F.inline(rows)).select(
        "column_name", "data_type", "null_count", F.col("_rows").alias("row_count"), F.lit(len(types)).cast("int").alias("column_count")
    )


def duplicate_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows identical to another row in every column (nulls equal nulls)."""
    df = raw_transactions(spark, base)
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    return total.crossJoin(distinct).select(
        "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows")
    )


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each class, and the legitimate-to-fraud ratio."""
    g = transactions(spark, base).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("row_count"))
    tot = g.agg(
        F.sum("row_count").alias("_n"),
        F.sum(F.when(F.col("is_fraud") == 1, F.col("row_count"))).alias("_f"),
        F.sum(F.when(F.col("is_fraud") == 0, F.col("row_count"))).alias("_l"),
    )
    return g.crossJoin(F.broadcast(tot)).select(
        "is_fraud",
        "row_count",
        (F.col("row_count") * 100.0 / F.col("_n")).alias("pct"),
        F.try_divide(F.coalesce(F.col("_l"), F.lit(0)).cast("double"), F.col("_f").cast("double")).alias("legit_to_fraud_ratio"),
    ).orderBy("is_fraud")


def value_ranges(spark: SparkSession, base: str, cols=RANGE_COLUMNS) -> DataFrame:
    """Minimum and maximum of each numeric column, ignoring nulls and NaN."""
    df = transactions(spark, base)
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        v = F.when(_valid(c, types[c]), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"min_value__{c}"), F.max(v).alias(f"max_value__{c}")]
    return _stack(df.agg(*aggs), cols, {"min_value": "double", "max_value": "double"})


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct non-null stored values per column."""
    return count_distinct_values(raw_transactions(spark, base))


def count_distinct_values(df: DataFrame, few: int = 2000) -> DataFrame:
    """(column_name, distinct_count) of every column, exact.

    Counting distinct values of several columns makes Spark copy each row once per column.  A sketch first tells
    which columns have about ``few`` values or less: those are gathered as sets, and rows are copied for the others only.
    """
    rough = df.agg(*[F.approx_count_distinct(F.col(c)).alias(c) for c in df.columns]).first()
    small = [c for c, n in zip(df.columns, rough) if n <= few]
    large = [c for c in df.columns if c not in small]
    types = dict(df.dtypes)
    # sets keep every NaN and both zeros, but not their texts
    value = lambda c: (F.col(c) + F.lit(0).cast(types[c])).cast("string") if types[c] in ("double", "float") else F.col(c)
    found = df.agg(F.count(F.lit(1)), *[F.size(F.collect_set(value(c))).alias(f"distinct_count__{c}") for c in small])
    if large:
        found = found.crossJoin(F.broadcast(df.agg(*[F.count_distinct(F.col(c)).alias(f"distinct_count__{c}") for c in large])))
    return _stack(found, df.columns, {"distinct_count": "long"})


def approx_distinct_counts(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct counts from mergeable HLL sketches (exact for small counts)."""
    df = raw_transactions(spark, base)
    types = dict(df.dtypes)

    def sketchable(c: str) -> Column:
        # The sketch takes integers, strings and bytes; other types go through their text form.
        return F.col(c) if types[c] in ("int", "bigint", "string", "binary") else F.col(c).cast("string")

    a = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(c), lg_k)).alias(f"approx_distinct__{c}") for c in df.columns])
    return _stack(a, df.columns, {"approx_distinct": "long"})


def approx_numeric_quantiles(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 per numeric column (rank error at most n / accuracy)."""
    df = transactions(spark, base)
    types = dict(df.dtypes)
    a = df.agg(
        *[F.percentile_approx(F.when(_valid(c, types[c]), F.col(c).cast("double")), [0.5, 0.95, 0.99], accuracy).alias(f"_q__{c}") for c in cols]
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_q__{c}")[0].alias("p50"), F.col(f"_q__{c}")[1].alias("p95"), F.col(f"_q__{c}")[2].alias("p99")) for c in cols]
    )
    return a.select(F.inline(rows))


def _moments(df: DataFrame, cols, group_cols=()) -> DataFrame:
    """count, mean, sample sd, min, max per column (long form)."""
    longdf = long_values(df, cols, group_cols)
    v = F.col("value")
    return longdf.groupBy(*group_cols, "column_name").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max")
    )


def describe_numeric(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample sd, quartiles and extremes of each numeric column."""
    df = transactions(spark, base)
    m = _moments(df, cols)
    qs = quantile_columns(exact_quantiles(df, cols, [0.25, 0.5, 0.75]), ["column_name"], {0.25: "p25", 0.5: "p50", 0.75: "p75"})
    return m.join(qs, "column_name").select("column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def category_frequencies(spark: SparkSession, base: str, cols=CATEGORY_COLUMNS) -> DataFrame:
    """Count and share of each normalized level of the categorical columns."""
    df = transactions(spark, base)
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), norm_text(c).alias("level")) for c in cols])).alias("s")).select("s.*")
    g = stacked.where(F.col("level").isNotNull()).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("row_count"))
    tot = g.groupBy("feature").agg(F.sum("row_count").alias("_n"))
    return g.join(F.broadcast(tot), "feature").select(
        "feature", "level", "row_count", (F.col("row_count") * 100.0 / F.col("_n")).alias("pct")
    ).orderBy("feature", F.desc("row_count"), "level")


def tail_quantiles(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """p95, p99, p99.9 and maximum of each numeric column, with a transform suggestion."""
    df = transactions(spark, base)
    qs = quantile_columns(exact_quantiles(df, cols, [0.95, 0.99, 0.999]), ["column_name"], {0.95: "p95", 0.99: "p99", 0.999: "p999"})
    mx = _moments(df, cols).select("column_name", "max")
    x = qs.join(mx, "column_name")
    ratio = F.when(F.col("p99") != 0, F.col("max") / F.col("p99"))
    x = x.withColumn("tail_ratio", ratio)
    advice = F.when(F.col("tail_ratio") > 10, "log").when(F.col("tail_ratio") > 3, "try both").otherwise("clip")
    return x.select("column_name", "p95", "p99", "p999", "max", "tail_ratio", advice.alias("advice"))


def class_moments(spark: SparkSession, base: str, cols=NUMERIC_COLUMNS) -> DataFrame:
    """Mean and sample sd of each numeric column within each class."""
    m = _moments(transactions(spark, base), cols, ["is_fraud"])
    return m.select("column_name", "is_fraud", "mean", "std", "count").orderBy("column_name", "is_fraud")


# --- reference SQL (DuckDB) ----------------------------------------------------------------

CLASS_BALANCE_SQL = f"""WITH {q.UNIQUE_TXNS},
g AS (SELECT is_fraud, count(*) AS row_count FROM t GROUP BY 1)
SELECT is_fraud, row_count, row_count * 100.0 / sum(row_count) OVER () AS pct,
       CASE WHEN sum(row_count) FILTER (WHERE is_fraud = 1) OVER () > 0
            THEN coalesce(sum(row_count) FILTER (WHERE is_fraud = 0) OVER (), 0) / sum(row_count) FILTER (WHERE is_fraud = 1) OVER () END
         AS legit_to_fraud_ratio FROM g"""

DUPLICATE_COUNT_SQL = """SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txns)) AS duplicate_rows FROM card_txns"""

VALUE_RANGES_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, (min({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)))::DOUBLE AS min_value, (max({c}) FILTER (WHERE NOT isnan({c}::DOUBLE)))::DOUBLE AS max_value FROM t" for c in RANGE_COLUMNS)}"""

DESCRIBE_NUMERIC_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM (SELECT {c}::DOUBLE AS v FROM t WHERE NOT isnan({c}::DOUBLE))" for c in NUMERIC_COLUMNS)}"""

CATEGORY_FREQUENCIES_SQL = f"""WITH {q.UNIQUE_TXNS},
s AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {q.norm(c)} AS level FROM t" for c in CATEGORY_COLUMNS)}),
g AS (SELECT feature, level, count(*) AS row_count FROM s WHERE level IS NOT NULL GROUP BY 1, 2)
SELECT feature, level, row_count, row_count * 100.0 / sum(row_count) OVER (PARTITION BY feature) AS pct FROM g"""

TAIL_QUANTILES_SQL = f"""WITH {q.UNIQUE_TXNS},
x AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p999, max(v) AS max FROM (SELECT {c}::DOUBLE AS v FROM t WHERE NOT isnan({c}::DOUBLE))" for c in NUMERIC_COLUMNS)}),
y AS (SELECT *, CASE WHEN p99 <> 0 THEN max / p99 END AS tail_ratio FROM x)
SELECT *, CASE WHEN tail_ratio > 10 THEN 'log' WHEN tail_ratio > 3 THEN 'try both' ELSE 'clip' END AS advice FROM y"""

CLASS_MOMENTS_SQL = f"""WITH {q.UNIQUE_TXNS}
{' UNION ALL '.join(f"SELECT '{c}' AS column_name, is_fraud, avg(v) AS mean, stddev_samp(v) AS std, count(v) AS count FROM (SELECT {c}::DOUBLE AS v, is_fraud FROM t WHERE NOT isnan({c}::DOUBLE)) GROUP BY is_fraud" for c in NUMERIC_COLUMNS)}"""

