"""Near-duplicate groups by SimHash, found through deletion-variant signatures.

A text's fingerprint has 64 bits: each is set if it is set in over half the hashes of the text's
three-word shingles.  Fingerprints link when at most three bits differ.  Cut in only two segments, one of
the two then differs by one bit at most, so every segment is indexed once for each of its bits with
that bit left out, and fingerprints with an equal variant are candidates.

Copies with equal fingerprints are one node.  In a variant that many fingerprints share, pairs would
grow with the square of their number.  There, every fingerprint is listed at the points around it
instead: two that differ by three bits share a point within one bit of the first and two of the
second, and all fingerprints at a point link to one in its middle.

Every table here grows with the number of texts, so joins merge sorted rows and gather none of them on
Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.components import connected_components
from riskweave.llm.storage import materialize, read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints link up to this many differing bits.
MAX_BITS = 3
#: Up to so many fingerprints with one variant are compared pair by pair.
PAIRWISE = 32

_HALVES = (range(32), range(32, 64))
_CHUNK = 100_000


def _signed(mask: int) -> int:
    """The 64 bits of ``mask`` as a Spark long."""
    return mask - (1 << 64) if mask >> 63 else mask


#: For each bit, the other bits of its segment.
_VARIANTS = [_signed(sum(1 << b for b in half if b != bit)) for half in _HALVES for bit in half]
#: Changes of no bit or one bit; and those of up to two bits of one segment.
_NEAREST = [0, *(_signed(1 << b) for b in range(64))]
_NEAR = _NEAREST + [_signed(1 << a | 1 << b) for half in _HALVES for a, b in combinations(half, 2)]


def fingerprint(text: str | None) -> int:
    """64 unsigned bits; zero for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes: ASCII white space, A-Z
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[min(SHINGLE_WORDS, len(words)) - 1 :])
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans), np.uint64)
    of = (hashes[i : i + _CHUNK].view(np.uint8) for i in range(0, len(hashes), _CHUNK))
    counts = sum(np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64) for part in of)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])


def _changed(prints: DataFrame, changes: list[int]) -> DataFrame:
    """(print, point): every fingerprint with each of the changes made to it."""
    return prints.select("print", F.explode(F.lit(changes)).alias("change")).select("print", F.col("print").bitwiseXOR(F.col("change")).alias("point"))


def similar_fingerprints(prints: DataFrame, pairwise: int = PAIRWISE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within three bits of each other, directly or through others.

    ``prints`` has distinct fingerprints in a long column ``print``.
    """
    variants = prints.select("print", F.posexplode(F.lit(_VARIANTS)).alias("bit", "others")).select("bit", F.col("print").bitwiseAND(F.col("others")).alias("rest"), "print")
    shared = variants.groupBy("bit", "rest").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(variants.join(shared.hint("merge"), ["bit", "rest"]), "variants")

    few = members.where(F.col("members") <= pairwise)
    x, y = (few.select("bit", "rest", F.col("print").alias(side)) for side in "ab")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = x.join(y.hint("merge"), ["bit", "rest"]).where((F.col("a") < F.col("b")) & (differing <= MAX_BITS)).select("a", "b")

    crowded = materialize(members.where(F.col("members") > pairwise).select("print").distinct(), "crowded")
    middles = _changed(crowded, _NEAREST).groupBy("point").agg(F.min("print").alias("b"))
    around = _changed(crowded, _NEAR).join(middles.hint("merge"), "point").where("print != b").select(F.col("print").alias("a"), "b")
    return pairs.unionByName(around).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pairwise: int = PAIRWISE) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and component_id (smallest id reachable).

    Texts without words, null ones included, have fingerprint zero and link like any other.  Rows that
    repeat an id are nodes of their own with that id.  A row without an id links with nothing and has
    no component_id.  Other columns are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = materialize(source.mapInArrow(_fingerprints, f"id {source.schema['id'].dataType.simpleString()}, print long"), "fingerprints")
    classes = materialize(rows.where("id is not null").groupBy("print").agg(F.min("id").alias("least")), "classes")
    found = connected_components(similar_fingerprints(classes.select("print"), pairwise)).withColumnRenamed("node", "print")
    placed = classes.join(found.hint("merge"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    groups = placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")).hint("merge"), "component").select("print", "component_id")
    component = F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    return rows.join(groups.hint("merge"), "print", "left").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), component)


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, folder, "documents"))
