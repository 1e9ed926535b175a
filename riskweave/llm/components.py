"""Connected components of a large undirected graph, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (two columns of one orderable type, any names).

    ``component`` is the smallest node reachable.  Rows with a null end and loops are ignored; a
    node that has only those does not appear.  Repeated edges are harmless.

    Every round links each node's larger neighbours to its smallest neighbour, then its smaller
    neighbours to the smallest of them, so paths shorten by about half a round and hubs keep one
    edge per neighbour.  Neighbour lists are only ever reduced to their minimum, never collected.

    Both sides of the joins grow with the graph, so they are merged: sending one of them to every task would
    first gather it on Spark's driver, once a round.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    stars = materialize(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest.hint("merge"), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest.hint("merge"), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "links")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
