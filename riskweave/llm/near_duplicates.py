"""Near-duplicate groups by b-bit MinHash.

1. Each text becomes its set of distinct five-word shingles.  Texts with equal sets form one class.
2. Of ``N_MINIMA`` minima per class, hashed bands of ``BAND_ROWS`` propose candidates, and two low
   bits of each minimum, packed into machine words, estimate the similarity of a candidate pair by
   counting equal bits (corrected for the quarter of pairs that agree by chance).
3. Candidates that the estimate can't rule out are confirmed on their full shingle sets.

A group of n near copies never becomes n² pairs: every band bucket first compares its members with
one leader that differs from band to band.  Only classes that this leaves in another component
than most of their bucket are then compared with the whole bucket, inside a join that returns
only confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import ngrams
from riskweave.llm.components import connected_components
from riskweave.llm.storage import materialize, read_table

SHINGLE_WORDS = 5
#: Texts are linked from this similarity on, in per cent of the union.
SIMILAR_PERCENT = 75
N_MINIMA = 128
#: A pair at the threshold shares none of the 32 bands with a probability of 5 in a million.
BAND_ROWS = 4
#: Equal bit pairs of 128 that a pair needs to be confirmed: four standard deviations under what
#: the threshold similarity gives (0.25 + 0.75 * 0.75) * 128 = 104.
MIN_EQUAL_MINIMA = 86

_SEED = np.random.Generator(np.random.PCG64(20240501))
_FACTORS = _SEED.integers(1, 1 << 63, N_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _SEED.integers(0, 1 << 63, N_MINIMA, dtype=np.uint64)
_BITS = ["low0", "low1", "high0", "high1"]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words none."""
    for _, part in ngrams.chunks(texts):
        words, first = ngrams.word_hashes(part)
        hashes, begins = ngrams.window_hashes(words, first, SHINGLE_WORDS)
        for i, n in enumerate(np.diff(first).tolist()):
            if 0 < n < SHINGLE_WORDS:
                yield ngrams.window_hashes(words[first[i] : first[i + 1]], np.array([0, n]), n)[0]
            else:
                yield np.unique(hashes[begins[i] : begins[i + 1]])


def _minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(N_MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        size, sums, minima = [], [], []
        for s in sets:
            size.append(len(s))
            sums.append((s.sum(dtype=np.uint64), ngrams.mix(s).sum(dtype=np.uint64)))
            minima.append(_minima(s))
        if not size:
            continue
        least = np.array(minima, np.uint64)
        bands = least.reshape(len(size), -1, BAND_ROWS) * ngrams._ORDER[:BAND_ROWS]
        keys = ngrams.mix(bands.sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
        planes = [np.packbits((least >> np.uint64(20 + k)) & np.uint64(1), axis=1).view(np.int64) for k in (0, 1)]
        pair = np.array(sums, np.uint64).view(np.int64)
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.ListArray.from_arrays(offsets, keys.view(np.int64).ravel())]
        columns += [pa.array(np.ascontiguousarray(p[:, k])) for p in planes for k in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_a", "set_b", "keys", *_BITS])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _similar(x: Column, y: Column) -> Column:
    """Whether two full shingle sets reach the threshold: common >= t * (|x| + |y| - common)."""
    return (100 + SIMILAR_PERCENT) * F.size(F.array_intersect(x, y)) >= SIMILAR_PERCENT * (F.size(x) + F.size(y))


def _equal_minima(x: str, y: str) -> Column:
    """How many of the packed two-bit minima agree."""
    word = lambda k: F.bit_count(F.col(f"{x}.low{k}").bitwiseXOR(F.col(f"{y}.low{k}")).bitwiseOR(F.col(f"{x}.high{k}").bitwiseXOR(F.col(f"{y}.high{k}"))))
    return F.lit(N_MINIMA) - word(0) - word(1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id (smallest id reachable) and kept (it is that id).

    Null and blank texts have no shingles and link with nothing.  Rows that repeat an id count as
    one document.  A row without an id links with nothing: its component_id is null and it is kept.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in _BITS)
    sketches = materialize(source.mapInArrow(_sketch, f"id {kind}, n_shingles long, set_a long, set_b long, keys array<long>, {longs}"), "sketches")

    sets = materialize(sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(F.min("id").alias("class")), "classes")
    classes = sketches.join(sets.select(F.col("class").alias("id")), "id").dropDuplicates(["id"])
    banded = classes.select("id", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = materialize(banded.join(shared, "key").join(classes.select("id", *_BITS), "id"), "buckets")

    # written first, so that a few ids are sent to the texts, not the texts to the ids
    needed = materialize(members.select("id").distinct(), "needed")
    full = materialize(source.join(needed, "id").dropDuplicates(["id"]).mapInArrow(_full_sets, f"id {kind}, shingles array<long>"), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "pairs")
        a, b = full.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), full.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
        return materialize(pairs.join(a, "a").join(b, "b").where(_similar(F.col("of_a"), F.col("of_b"))).select("a", "b"), "near")

    # one leader a bucket, another one in each band
    leaders = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("id", "key").alias("draw"), "id", *_BITS)).alias("y"))
    star = members.select("key", F.struct("id", *_BITS).alias("x")).join(leaders, "key").where(F.col("x.id") != F.col("y.id"))
    star = star.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), _equal_minima("x", "y").alias("equal")).where(F.col("equal") >= MIN_EQUAL_MINIMA)
    star = materialize(star.distinct(), "candidates")
    links = confirmed(star.groupBy("a").agg(F.max_by("b", F.struct("equal", "b")).alias("b")))

    # components that a leader still joins: their most similar pair
    found = connected_components(links)
    of = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    apart = star.join(of("a"), "a", "left").join(of("b"), "b", "left").select("a", "b", "equal", F.coalesce("of_a", "a").alias("p"), F.coalesce("of_b", "b").alias("q")).where("p != q")
    best = apart.groupBy(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q")).agg(F.max_by(F.struct("a", "b"), F.struct("equal", "a", "b")).alias("pair"))
    links = links.unionByName(confirmed(best.select("pair.a", "pair.b")))

    # classes outside the main component of a bucket: against the whole bucket
    found = connected_components(links)
    placed = materialize(members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    main = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1").select("key", "main")
    opened = materialize(placed.join(main, "key").join(full, "id").join(classes.select("id", "keys"), "id"), "open")
    side = F.struct("id", "component", *_BITS, "shingles", "keys")
    rest = opened.where("component != main").select("key", "main", side.alias("x"))
    once = (F.col("y.component") == F.col("main")) | (F.col("x.id") < F.col("y.id"))
    first = F.element_at(F.array_intersect("x.keys", "y.keys"), 1) == F.col("key")  # of the buckets that hold both
    near = (_equal_minima("x", "y") >= MIN_EQUAL_MINIMA) & first & _similar(F.col("x.shingles"), F.col("y.shingles"))
    late = rest.join(opened.select("key", side.alias("y")), "key").where((F.col("x.component") != F.col("y.component")) & once & near)
    links = links.unionByName(late.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))

    found = connected_components(links)
    groups = sets.join(found.withColumnRenamed("node", "class"), "class", "left").select("set_a", "set_b", F.coalesce("component", "class").alias("component"))
    out = sketches.select("id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col(f"`{id_col}`") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))
