"""Distributed ordering helpers: exact quantiles, cumulative counts and ranks.

Spark has no exact, spill-safe quantile or global rank, and an unpartitioned
window would pull a whole column into one task.  These helpers stay exact
while spreading the work:

* ``cumulative_counts`` aggregates to one row per distinct value, splits the
  values of each group into ordered range buckets (split points from
  ``percentile_approx``; they only affect balance, never the result), takes
  running sums inside each bucket and adds the broadcast bucket offsets.
* ``exact_quantiles`` brackets the order statistics around ``(n - 1) q`` with a
  sketch, counts the values inside the brackets one by one and all others as
  a whole, then interpolates linearly.  It reads its input twice.
* ``rank_rows`` gives an exact 1-based rank by range-partitioning on the sort
  key, numbering rows inside each partition and adding partition offsets.
  The range-partitioned rows are written first, so a lost executor
  cannot reshuffle rows between the two passes.
* ``top_k_capture`` counts positives among the first k rows of each group for
  any number of k; in a tie group at a cut it counts ids by their first characters.

Broadcast tables here hold one row per (group, bucket) or per requested k:
their size is set by parameters, never by the data volume.
"""

from __future__ import annotations

from fractions import Fraction
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.session import store_once


#: How much further than the sketch's error a bracket reaches on both sides of a quantile.
BRACKET_REACH = 3

#: Characters by which the start of an id at a cut grows from one count to the next.
START_STEP = 3


def _part_window(part: list[str]) -> Window:
    return Window.partitionBy(*part) if part else Window.partitionBy()


def floor_rate(n: Column, rate: float) -> Column:
    """floor(n * rate) computed in integers (rate taken as its decimal text)."""
    frac = Fraction(str(rate))
    x = n.cast("long") * frac.numerator
    return ((x - F.pmod(x, F.lit(frac.denominator))) / frac.denominator).cast("long")


def cumulative_counts(
    counts: DataFrame,
    part: list[str],
    value: str,
    sums: list[str],
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<c>_before`` (exclusive) and ``<c>_upto`` (inclusive) running sums.

    ``counts`` holds one row per (part..., value).  Order is by ``value``
    ascending, or descending when asked.  There are as many buckets as
    shuffle partitions unless ``buckets`` says otherwise.
    """
    part = list(part)
    buckets = max(2, buckets or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    step = isqrt(buckets)
    qs = [i / buckets for i in range(1, buckets)]
    split_agg = F.percentile_approx(F.col(value), qs, 10000).alias("_splits")
    splits = counts.groupBy(*part).agg(split_agg) if part else counts.agg(split_agg)
    splits = splits.withColumn("_coarse", F.filter("_splits", lambda _, i: (i + 1) % step == 0))
    joined = counts.join(F.broadcast(splits), part) if part else counts.crossJoin(F.broadcast(splits))
    v = F.col(value)
    # Every step-th split point first, then those up to the next one: 2 sqrt(buckets) comparisons a value.
    lower = (lambda s: s <= v) if descending else (lambda s: s < v)
    whole = F.size(F.filter("_coarse", lower)) * step
    below = whole + F.size(F.filter(F.slice("_splits", whole + 1, F.lit(step)), lower))
    x = joined.withColumn("_b", -below if descending else below).drop("_splits", "_coarse")
    order = v.desc() if descending else v.asc()
    within = Window.partitionBy(*part, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({f"_{c}_in": F.sum(c).over(within) for c in sums})
    btot = x.groupBy(*part, "_b").agg(*[F.sum(c).alias(f"_{c}_bt") for c in sums])
    prior = _part_window(part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = btot.select(*part, "_b", *[F.coalesce(F.sum(f"_{c}_bt").over(prior), F.lit(0)).alias(f"_{c}_off") for c in sums])
    x = x.join(F.broadcast(offs), [*part, "_b"])
    out = x.withColumns({f"{c}_upto": (F.col(f"_{c}_off") + F.col(f"_{c}_in")).cast("long") for c in sums})
    out = out.withColumns({f"{c}_before": (F.col(f"{c}_upto") - F.col(c)).cast("long") for c in sums})
    return out.drop("_b", *[f"_{c}_in" for c in sums], *[f"_{c}_off" for c in sums])


def long_values(df: DataFrame, cols, group_cols=(), name: str = "column_name", value: str = "value") -> DataFrame:
    """Stack numeric columns into (group..., column_name, value); nulls and NaN dropped."""
    if len(cols) == 1:
        stacked = df.select(*group_cols, F.lit(cols[0]).alias(name), F.col(cols[0]).cast("double").alias(value))
        return stacked.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    stacked = df.select(
        *group_cols,
        F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])).alias("_s"),
    ).select(*group_cols, f"_s.{name}", f"_s.{value}")
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def _bracketed_counts(longdf: DataFrame, part: list[str], qs: list[float], value: str, accuracy: int, reach: float) -> DataFrame:
    """(part..., _slot, value, n): rows per value near the quantiles ``qs``, and all others of a slot as one null value.

    Slots follow the order of values, and each has its null first.  Groups too small for a bracket to
    cover the rows next to a quantile are counted value by value.
    """
    v = F.col(value)
    ends = [max(0.0, q - reach / accuracy) for q in qs] + [min(1.0, q + reach / accuracy) for q in qs]
    sketch = longdf.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx(v, ends, accuracy).alias("_ends"))
    small = F.col("_n") <= 4 * accuracy
    brackets = sketch.select(*part, F.when(~small, F.slice("_ends", 1, len(qs))).alias("_lows"), F.when(~small, F.slice("_ends", len(qs) + 1, len(qs))).alias("_highs"))
    rows = longdf.join(F.broadcast(brackets), part)
    above = F.size(F.filter("_highs", lambda high: high < v))  # brackets that end below the value
    inside = F.col("_highs").isNull() | (F.get("_lows", above) <= v)
    slot = F.when(F.col("_highs").isNull(), 0).otherwise(above)
    return rows.select(*part, slot.alias("_slot"), F.when(inside, v).alias(value)).groupBy(*part, "_slot", value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles_long(longdf: DataFrame, part: list[str], qs, value: str = "value", accuracy: int = 10_000) -> DataFrame:
    """Exact linear-interpolation quantiles at (n - 1) q for each group of a long table.

    Returns (part..., q, quantile).  A sketch tells within one row in ``accuracy`` where to count, which
    changes the work, never the result: should a bracket miss its quantile, wider ones follow.  One task
    sorts the distinct values of a bracket, some ten-thousandths of a group.
    """
    part, qs = list(part), sorted(map(float, qs))
    reach = BRACKET_REACH
    while True:
        counts = store_once(_bracketed_counts(longdf, part, qs, value, accuracy, reach), "bracketed")
        # one row per group and bracket
        slots = counts.groupBy(*part, "_slot").agg(F.sum(F.when(F.col(value).isNull(), F.col("n")).otherwise(0)).alias("rest"), F.sum("n").alias("n")).collect()
        groups: dict[tuple, list] = {}
        for *group, slot, rest, n in sorted(slots, key=lambda row: row["_slot"]):
            groups.setdefault(tuple(group), []).append((slot, rest, n))
        wanted, missed = [], False
        for group, found in groups.items():
            last = sum(n for *_, n in found) - 1
            for q in qs:
                low = int(last * q)
                for rank, upper in ((low, False), (min(low + 1, last), True)):
                    for slot, rest, n in found:
                        if rank < n:
                            break
                        rank -= n
                    missed |= rank < rest
                    wanted.append((*group, slot, q, last * q - low, upper, rank))
        if not missed:
            break
        reach = 10 * reach or 1
    kinds = ", ".join(f"`{c}` {counts.schema[c].dataType.simpleString()}" for c in part)
    targets = longdf.sparkSession.createDataFrame(wanted, f"{kinds}, _slot int, q double, _frac double, _upper boolean, _rank long")
    upto = F.sum("n").over(Window.partitionBy(*part, "_slot").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hit = (F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("n"))
    found = counts.withColumn("_upto", upto).join(F.broadcast(targets), [*part, "_slot"]).where(hit)
    low, high = (F.max(F.when(F.col("_upper") == up, F.col(value))) for up in (False, True))
    return found.groupBy(*part, "q").agg((low + (high - low) * F.max("_frac")).alias("quantile"))


def exact_quantiles(df: DataFrame, cols, qs, group_cols=()) -> DataFrame:
    """Exact quantiles of several numeric columns: (group..., column_name, q, quantile)."""
    longdf = long_values(df, cols, group_cols)
    return exact_quantiles_long(longdf, [*group_cols, "column_name"], qs)


def quantile_columns(qlong: DataFrame, part: list[str], names: dict[float, str]) -> DataFrame:
    """Pivot (part..., q, quantile) into one column per requested q."""
    aggs = [F.max(F.when(F.col("q") == float(q), F.col("quantile"))).alias(n) for q, n in names.items()]
    return qlong.groupBy(*part).agg(*aggs)


def rank_rows(df: DataFrame, partition_cols, order_cols: list[Column], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Exact 1-based rank within each partition group by the given ordering.

    The order must be total (end it with a unique key) for ranks to be
    reproducible.  Rows are range-partitioned and sorted on (group, order) in
    one shuffle and numbered in that order; a group's numbers are then shifted
    by where it starts in each partition and by its rows in earlier ones.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = list(partition_cols)
    order = [*(F.col(c) for c in part), *order_cols]
    ranged = store_once(df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    ranged = ranged.withColumn("_pid", F.shiftright("_at", 33))  # the id's upper bits are the partition
    sizes = ranged.groupBy("_pid", *part).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
    prior = _part_window(part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select("_pid", *part, (F.coalesce(F.sum("_n").over(prior), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    out = ranged.join(F.broadcast(offs), ["_pid", *part])
    return out.withColumn(rank_col, F.col("_off") + F.col("_at")).drop("_pid", "_at", "_off")


def _common_start(first: str, last: str) -> int:
    """How many characters all texts between two texts, both included, begin with alike."""
    return next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))


def _positives_within_ties(df: DataFrame, keys: list[str], tie: str, label: str, cuts: list[tuple], direct: int) -> list[int]:
    """Positives among the first m rows by ``tie`` of the tie group that each of ``cuts`` (key values..., n rows, m) names.

    Ids are counted by their first characters; only those that begin like the id at the cut are counted
    again, by more characters.  A range of up to ``direct`` rows is counted id by id.
    """
    spark = df.sparkSession
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)
    caught = [0] * len(cuts)
    pending = {i: (tuple(group), "", n, m) for i, (*group, n, m) in enumerate(cuts)}
    shared = 0
    if any(n > direct for _, _, n, _ in pending.values()):
        shared = _common_start(*df.where(F.col(tie).isNotNull()).agg(F.min(tie), F.max(tie)).first())
    while pending:
        shared += START_STEP
        ranges = {(*group, start, None if n <= direct else shared) for group, start, n, _ in pending.values()}
        opened = spark.createDataFrame(list(ranges), f"{kinds}, _start string, _length int")
        wanted = spark.createDataFrame([(*group, start, i, m) for i, (group, start, _, m) in pending.items()], f"{kinds}, _start string, _cut int, _m long")
        id_ = F.coalesce(F.col(tie), F.lit(""))
        rows = df.withColumn("_id", id_).join(F.broadcast(opened), keys).where(F.col("_id").startswith(F.col("_start")))
        part = F.when(F.col("_length").isNull(), F.col("_id")).otherwise(F.left("_id", F.col("_length")))
        counts = rows.groupBy(*keys, "_start", part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p"))
        upto = Window.partitionBy(*keys, "_start").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = counts.withColumns({"_upto": F.sum("_n").over(upto), "_caught": F.sum("_p").over(upto)})
        at_cut = (F.col("_m") <= F.col("_upto")) & (F.col("_m") > F.col("_upto") - F.col("_n"))
        # one row for each cut
        for r in sums.join(F.broadcast(wanted), [*keys, "_start"]).where(at_cut).collect():
            group, _, size, m = pending.pop(r["_cut"])
            left = r["_upto"] - m
            if left == 0 or size <= direct or len(r["_part"]) < shared:
                # rows that share an id as well: those with the label come last
                caught[r["_cut"]] += r["_caught"] - min(left, r["_p"])
            else:
                caught[r["_cut"]] += r["_caught"] - r["_p"]
                pending[r["_cut"]] = (group, r["_part"], r["_n"], m - (r["_upto"] - r["_n"]))
    return caught


def top_k_capture(
    df: DataFrame,
    group_cols,
    score: str,
    tie: str,
    label: str,
    ks: DataFrame,
    buckets: int | None = None,
    direct: int = 100_000,
) -> DataFrame:
    """Positives among the first k rows of each group, for every requested k.

    Rows are ordered by ``score`` descending, then by the text ``tie`` ascending (null like an empty text).
    ``ks`` holds (group..., kid, k).  Returns (group..., kid, k, positives).  Rows above a cut are counted from
    per-score totals, and those of the tie group at the cut by ranges of their ids: no row is ranked,
    shuffled or stored.  ``df`` is read a few times, so pass a stored table.  The cuts
    (one per requested k) are collected.
    """
    g = list(group_cols)
    spark = df.sparkSession
    counts = df.groupBy(*g, score).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p"))
    cum = cumulative_counts(counts, g, score, ["n", "p"], descending=True, buckets=buckets)
    klists = ks.groupBy(*g).agg(F.array_sort(F.collect_list(F.struct("k", "kid"))).alias("_ks"))
    c = cum.join(F.broadcast(klists), g) if g else cum.crossJoin(F.broadcast(klists))
    lo = F.size(F.filter("_ks", lambda s: s["k"] <= F.col("n_before")))
    hi = F.size(F.filter("_ks", lambda s: s["k"] <= F.col("n_upto")))
    c = c.withColumn("_at", F.explode(F.slice("_ks", lo + 1, hi - lo)))
    cuts = c.select(*g, score, "n", "p", "p_before", F.col("_at.kid").alias("kid"), F.col("_at.k").alias("k"), (F.col("_at.k") - F.col("n_before")).alias("m")).collect()
    inside = [r for r in cuts if r["m"] < r["n"]]
    within = iter(_positives_within_ties(df, [*g, score], tie, label, [(*(r[c] for c in (*g, score)), r["n"], r["m"]) for r in inside], direct))
    found = [(*(r[c] for c in g), r["kid"], r["k"], r["p_before"] + (next(within) if r["m"] < r["n"] else r["p"])) for r in cuts]
    kinds = "".join(f"`{c}` {ks.schema[c].dataType.simpleString()}, " for c in [*g, "kid", "k"])
    found = spark.createDataFrame(found, f"{kinds}positives long")
    # k = 0 and k beyond every row cut no group of scores
    totals = counts.groupBy(*g).agg(F.sum("p").alias("_P"))
    missing = ks.join(F.broadcast(found.select(*g, "kid")), [*g, "kid"], "left_anti")
    missing = missing.join(F.broadcast(totals), g, "left") if g else missing.crossJoin(F.broadcast(totals))
    filler = missing.select(*g, "kid", "k", F.when(F.col("k") <= 0, F.lit(0)).otherwise(F.coalesce(F.col("_P"), F.lit(0))).cast("long").alias("positives"))
    return found.unionByName(filler)
