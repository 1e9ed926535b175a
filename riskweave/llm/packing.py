"""Packing of tokenized documents into fixed-length training sequences.

Shortest pack first over the length histogram: lengths are placed longest first, each into the open
packs with the most room, and all documents of one length move together as counts.  The number of
packs is fixed beforehand at what the tokens need, so a length that fits nowhere is cut to fill a pack
and its rest is placed later.  What is left over after the last whole sequence goes to short
sequences whose lengths are powers of two, so that no sequence needs padding.

The plan has a few thousand rows whatever the corpus size.  It is joined back by rank: the n-th
document of a length takes the n-th place planned for that length.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import materialize, read_table
from riskweave.llm.tokens import default_ranks, encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

#: first rank, past the last rank, start in the document's rest, length, first sequence, offset there
Place = tuple[int, int, int, int, int, int]


def plan_packs(lengths: dict[int, int], first_sequence: int = 0, size: int = SEQUENCE_TOKENS) -> dict[int, list[Place]]:
    """Places for ``lengths`` (length below ``size``: number of documents), by length.

    Rank r of a length goes to sequence ``first sequence + r - first rank`` of every place that holds r.
    """
    whole, over = divmod(sum(n * k for n, k in lengths.items()), size)
    short = [1 << b for b in range(over.bit_length()) if over >> b & 1]
    order = count()  # breaks ties
    items = [(-n, next(order), n, 0, k, 0) for n, k in lengths.items() if n and k]
    heapq.heapify(items)
    packs: list[tuple[int, int, int, int, int]] = []  # minus room, tie, first sequence, number, tokens in each
    places: dict[int, list[Place]] = {}
    while items:
        minus, _, length, rank, number, start = heapq.heappop(items)
        left = -minus
        if not packs or -packs[0][0] < left:
            if whole or short:
                room, new = (size, min(whole, number)) if whole else (short.pop(), 1)
                whole -= new if room == size else 0
                heapq.heappush(packs, (-room, next(order), first_sequence, new, 0))
                first_sequence += new
                heapq.heappush(items, (minus, next(order), length, rank, number, start))
                continue
        room, _, sequence, free, filled = heapq.heappop(packs)
        n, put = min(number, free), min(left, -room)
        places.setdefault(length, []).append((rank, rank + n, start, put, sequence, filled))
        if put < -room:
            heapq.heappush(packs, (room + put, next(order), sequence, n, filled + put))
        if n < free:
            heapq.heappush(packs, (room, next(order), sequence + n, free - n, filled))
        if put < left:
            heapq.heappush(items, (put - left, next(order), length, rank, n, start + put))
        if n < number:
            heapq.heappush(items, (minus, next(order), length, rank + n, number - n, start))
    return places


def _by_rank(places: dict[int, list[Place]]) -> dict[int, tuple[list[int], list[list[Place]]]]:
    """For each length the ranks where its places change, and the places from each of them on."""
    found = {}
    for length, rows in places.items():
        edges = sorted({r[0] for r in rows})
        found[length] = edges, [sorted((r for r in rows if r[0] <= e < r[1]), key=lambda r: r[2]) for e in edges]
    return found


def _tokenize(rank_file: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, part = encoder(rank_file), TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        seen, filled = [0] * size, 0  # documents so far of each rest, whole sequences so far
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                ids = [token_ids(t or "") + end for t in rows.column(1).to_pylist()]
                rest, nth, whole, before = [], [], [], []
                for x in ids:
                    w, r = divmod(len(x) // 4, size)
                    rest.append(r), nth.append(seen[r]), whole.append(w), before.append(filled)
                    seen[r] += 1
                    filled += w
                columns = [rows.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()), *(pa.array(c, pa.int64()) for c in (rest, nth, whole, before))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "part", "rest", "nth", "whole", "before"])

    return run


def _cut(plan: dict, size: int):
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                out: list[tuple] = []
                taken = []
                for i, (ids, rest, rank, whole, sequence) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("ids", "rest", "rank", "whole", "sequence")))):
                    pieces = [(k * size, size, sequence + k, 0) for k in range(whole)]
                    if rest:
                        edges, places = plan[rest]
                        pieces += [(whole * size + start, n, first + rank - low, offset) for low, _, start, n, first, offset in places[bisect_right(edges, rank) - 1]]
                    taken += [i] * len(pieces)
                    out += [(start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, s, offset) for start, n, s, offset in pieces]
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [rows.column("doc_id").take(pa.array(taken, pa.int64())), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def pack(docs: DataFrame, rank_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit token ids.  A null text is an empty one: it has only
    the end-of-document id.  Rows that repeat an id are packed as documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, ids binary, part int, rest long, nth long, whole long, before long"
    tokenized = materialize(docs.select("doc_id", "text").mapInArrow(_tokenize(rank_file or default_ranks(), size), schema), "tokens")

    # ranks: places within a task plus what earlier tasks hold
    counts = materialize(tokenized.groupBy("part", "rest").agg(F.count("*").alias("n"), F.sum("whole").alias("whole")), "lengths")
    earlier = lambda *by: Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("whole").alias("whole")).select("part", F.coalesce(F.sum("whole").over(earlier()), F.lit(0)).alias("first_sequence"))
    bases = counts.select("part", "rest", F.coalesce(F.sum("n").over(earlier("rest")), F.lit(0)).alias("base")).join(parts, "part")

    histogram = counts.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("whole").alias("whole")).collect()  # at most ``size`` rows
    plan = _by_rank(plan_packs({r["rest"]: r["n"] for r in histogram if r["rest"]}, sum(r["whole"] for r in histogram), size))
    placed = tokenized.join(materialize(bases, "ranks"), ["part", "rest"])
    placed = placed.select("doc_id", "ids", "rest", (F.col("base") + F.col("nth")).alias("rank"), "whole", (F.col("first_sequence") + F.col("before")).alias("sequence"))
    return placed.mapInArrow(_cut(plan, size), f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packing_report(docs: DataFrame) -> DataFrame:
    """Where every piece of every document lies, with a checksum in place of its ids."""
    return pack(docs).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing_report(read_table(spark, folder, "documents"))
