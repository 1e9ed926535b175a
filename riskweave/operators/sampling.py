"""Exact-size, reproducible stratified samples and splits.

Membership is decided by a seeded hash of the transaction id, ranked exactly
within each class with the distributed rank helper, so results do not depend
on partitioning and no class is gathered into one task.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.operators.ranking import rank_rows
from riskweave.session import store_once
from riskweave.sources.tables import transactions


def seeded_order(seed: int, key: str = "transaction_id") -> list[Column]:
    return [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc()]


def _half_up_fraction(n: Column, num: int, den: int) -> Column:
    """round-half-up(n * num / den) in integers."""
    x = n.cast("long") * (2 * num) + den
    return ((x - F.pmod(x, F.lit(2 * den))) / (2 * den)).cast("long")


def class_ranks(df: DataFrame, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Exact 1-based rank of each row inside its class by the seeded hash."""
    return rank_rows(df, [label], seeded_order(seed), rank_col="_rank")


def stratified_quota_sample(df: DataFrame, n: int, seed: int = 42, label: str = "is_fraud") -> DataFrame:
    """Exactly ``min(n, rows)`` rows keeping class shares (largest-remainder quotas)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    total = F.sum("_c").over(Window.partitionBy())
    # Quotas over the (two) class rows: floor of n * share, then the remainder by largest fraction.
    q = counts.withColumn("_N", total).withColumn("_take", F.least(F.lit(n), F.col("_N")))
    exact = F.col("_take") * F.col("_c")
    q = q.withColumn("_floor", ((exact - F.pmod(exact, F.col("_N"))) / F.col("_N")).cast("long")).withColumn("_rem", F.pmod(exact, F.col("_N")))
    q = q.withColumn("_short", F.col("_take") - F.sum("_floor").over(Window.partitionBy()))
    q = q.withColumn("_order", F.row_number().over(Window.orderBy(F.desc("_rem"), F.asc(label))))
    quota = q.select(label, (F.col("_floor") + F.when(F.col("_order") <= F.col("_short"), 1).otherwise(0)).alias("_quota"))
    # Only rows with hashes low enough to be chosen are ranked, with room for chance; short classes get all rows back.
    sizes = q.join(quota, label).select(label, "_c", "_quota").collect()  # one row per class
    if not sizes:
        return df
    share = lambda r: min(1.0, (r["_quota"] + 6 * math.sqrt(r["_quota"]) + 50) / r["_c"])
    limits = {r[label]: min(int(share(r) * 2**64) - 2**63, 2**63 - 1) for r in sizes}
    low = [F.col(label).eqNullSafe(F.lit(c)) & (F.xxhash64(F.lit(seed), "transaction_id") <= F.lit(limit)) for c, limit in limits.items()]
    near = store_once(df.where(reduce(or_, low)), "sample")
    found = {r[label]: r["count"] for r in near.groupBy(label).count().collect()}
    enough = all(found.get(r[label], 0) >= r["_quota"] for r in sizes)
    ranked = class_ranks(near if enough else df, seed, label)
    return ranked.join(F.broadcast(quota), label).where(F.col("_rank") <= F.col("_quota")).drop("_rank", "_quota")


def stratified_sample(spark: SparkSession, base: str, n: int = 50000, seed: int = 42) -> DataFrame:
    """An exact-size sample of transactions that keeps the fraud share."""
    df = transactions(spark, base).select("transaction_id", "is_fraud")
    return stratified_quota_sample(df, n, seed)


def assign_splits(df: DataFrame, seed: int = 42, label: str = "is_fraud", test=(15, 100), validation=(1765, 10000)) -> DataFrame:
    """Per class: test takes round(0.15 n), validation round(0.1765 r) of the rest, train the remainder."""
    ranked = class_ranks(df, seed, label)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_test", _half_up_fraction(F.col("_n"), *test))
    counts = counts.withColumn("_val", _half_up_fraction(F.col("_n") - F.col("_test"), *validation))
    x = ranked.join(F.broadcast(counts), label)
    split = F.when(F.col("_rank") <= F.col("_test"), "test").when(F.col("_rank") <= F.col("_test") + F.col("_val"), "validation").otherwise("train")
    return x.withColumn("split", split).drop("_rank", "_n", "_test", "_val")


#: Bits that a hash is shifted by to tell its bin: there are 4096 bins, which follow the order of hashes.
BIN_SHIFT = 52


def split_of_rows(df: DataFrame, seed: int = 42, label: str = "is_fraud", test=(15, 100), validation=(1765, 10000)) -> Column:
    """The split that ``assign_splits`` gives to each row of ``df``, as an expression for rows with its id and label.

    Rows are counted by bins of their hash, and only those of the few bins where a split ends are ranked: no other row is
    sorted or shuffled.  ``df`` is read twice.
    """
    order = F.xxhash64(F.lit(seed), "transaction_id")
    rows = df.where(F.col(label).isNotNull()).select(label, "transaction_id", order.alias("hash"), F.shiftright(order, BIN_SHIFT).alias("bin"))
    sizes: dict[int, list[tuple[int, int]]] = {}  # of each class, by bin
    for value, at, n in sorted(rows.groupBy(label, "bin").count().collect()):
        sizes.setdefault(value, []).append((at, n))
    half_up = lambda n, share: (2 * n * share[0] + share[1]) // (2 * share[1])
    ends = []
    for value, bins in sizes.items():
        total = sum(n for _, n in bins)
        n_test = half_up(total, test)
        for in_test, rank in ((True, n_test), (False, n_test + half_up(total - n_test, validation))):
            for at, n in bins:
                if rank <= n:
                    break
                rank -= n
            ends.append((value, at, rank, in_test))
    wanted = df.sparkSession.createDataFrame(ends, f"`{label}` {df.schema[label].dataType.simpleString()}, bin long, rank long, in_test boolean")
    near = rows.join(F.broadcast(wanted.select(label, "bin").distinct()), [label, "bin"])
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy(label, "bin").orderBy("hash", "transaction_id")))
    found = ranked.join(F.broadcast(wanted), [label, "bin", "rank"]).collect()  # two rows per class at most
    upto = lambda r: (F.col(label) == r[label]) & ((order < r["hash"]) | ((order == r["hash"]) & (F.col("transaction_id") <= r["transaction_id"])))
    within = lambda ends: reduce(or_, map(upto, ends), F.lit(False))
    split = F.when(within(r for r in found if r["in_test"]), "test").when(within(r for r in found if not r["in_test"]), "validation").otherwise("train")
    return F.when(F.col(label).isNotNull(), split)


def build_model_splits(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Train, validation and test membership of every labelled transaction."""
    df = transactions(spark, base).select("transaction_id", "is_fraud")
    return assign_splits(df, seed).select("transaction_id", "split", "is_fraud")


def persist_splits(splits: DataFrame, path: str) -> None:
    """Write split membership partitioned by split."""
    splits.write.mode("overwrite").partitionBy("split").parquet(path)
