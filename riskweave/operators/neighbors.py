"""Points near each other on a line: for every point, how many lie closer than its k-th neighbour of the same class.

Points are dealt to tasks by ranges of their values, so nearly all find their neighbours in their own task.
The few at the ends of a range are settled afterwards from the ends of all ranges, and what lies within
their reach is counted in one more pass over the points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import store_once

#: Points of one task, about.
RANGE_POINTS = 2_000_000

# Either n points with m others within reach, or a point whose count is open, its reach known or not;
# points that only serve as neighbours have ``open`` false.
_FOUND = pa.schema([("feature", pa.int32()), ("label", pa.int32()), ("x", pa.float64()), ("reach", pa.float64()), ("open", pa.bool_()), ("m", pa.int64()), ("n", pa.int64())])


def _reach(x: np.ndarray, k: int) -> np.ndarray:
    """Distance from each of the sorted ``x``, without the first and last k, to its k-th nearest."""
    inner = x[k : len(x) - k]
    left = [inner - x[k - j : len(x) - k - j] for j in range(k + 1)]
    right = [x[k + j : len(x) - k + j] - inner for j in range(k + 1)]
    return np.min([np.maximum(left[j], right[k - j]) for j in range(k + 1)], axis=0)


def _batch(**columns) -> pa.RecordBatch:
    size = max(np.size(v) for v in columns.values())
    given = {name: pa.array(np.broadcast_to(v, size)) for name, v in columns.items()}
    return pa.RecordBatch.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(size, f.type) for f in _FOUND], schema=_FOUND)


def _within_range(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found)
        feature, label, x = (table.column(c).to_numpy() for c in ("feature", "label", "x"))
        for f in np.unique(feature):
            own = np.flatnonzero(feature == f)
            own = own[np.argsort(x[own])]
            every, labels = x[own], label[own]
            for c in np.unique(labels):
                points = every[labels == c]
                ends = np.arange(len(points))
                ends = ends[(ends < 2 * k) | (ends >= len(points) - 2 * k)]
                yield _batch(feature=f, label=c, x=points[ends], open=(ends < k) | (ends >= len(points) - k))
                if len(points) <= 2 * k:
                    continue
                inner, reach = points[k:-k], _reach(points, k)
                low, high = inner - reach, inner + reach
                inside = (low >= every[0]) & (high <= every[-1])
                m, n = np.unique(np.searchsorted(every, high[inside]) - np.searchsorted(every, low[inside], "right"), return_counts=True)
                if len(m):
                    yield _batch(feature=f, m=m, n=n)
                if not inside.all():
                    yield _batch(feature=f, label=c, x=inner[~inside], reach=reach[~inside], open=True)

    return run


def _counts_at(places: dict[int, np.ndarray]):
    """How many points lie between one of the sorted places of a feature and the next, with and without those on a place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {f: np.zeros((2, len(at) + 1), np.int64) for f, at in places.items()}
        for batch in batches:
            feature, x = (batch.column(c).to_numpy() for c in ("feature", "x"))
            for f, at in places.items():
                own = x[feature == f]
                for total, side in zip(sums[f], ("right", "left")):
                    total += np.bincount(np.searchsorted(at, own, side), minlength=len(at) + 1)
        for f, (below, upto) in sums.items():
            yield pa.RecordBatch.from_pydict({"feature": pa.array([f] * len(below), pa.int32()), "place": pa.array(range(len(below)), pa.int32()), "below": below, "upto": upto})

    return run


def _open_reaches(ends: list, k: int) -> list[tuple[int, float, float]]:
    """(feature, x, reach) of the points at the ends of ranges, from all points there."""
    lines: dict[tuple, list] = {}
    for r in ends:
        lines.setdefault((r["feature"], r["label"]), []).append((r["x"], r["open"]))
    found = []
    for (feature, _), line in lines.items():
        line.sort()
        for i, (x, is_open) in enumerate(line):
            if is_open:
                near = sorted(abs(x - other) for other, _ in line[max(0, i - k) : i] + line[i + 1 : i + 1 + k])
                found.append((feature, x, near[min(k, len(near)) - 1]))
    return found


def points_within_reach(points: DataFrame, n_points: int, k: int) -> DataFrame:
    """(feature, m, n): n points have m points of their feature, themselves included, closer than their k-th neighbour.

    ``points`` has (feature int, label int, x double), two at least of each feature and label.  Neighbours are those of the same
    label; with fewer than k, the farthest counts.  Only the ends of the ranges reach the Spark driver.
    """
    spark = points.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_points // RANGE_POINTS)
    kinds = "feature int, label int, x double, reach double, open boolean, m long, n long"
    found = store_once(points.repartitionByRange(ranges, "feature", "x").mapInArrow(_within_range(k), kinds), "neighbors")
    settled = found.where("m is not null").groupBy("feature", "m").agg(F.sum("n").alias("n"))
    ends = found.where("m is null").collect()  # some for each range
    waiting = [(r["feature"], r["x"], r["reach"]) for r in ends if r["reach"] is not None]
    waiting += _open_reaches([r for r in ends if r["reach"] is None], k)
    if not waiting:
        return settled
    bounds = [(f, x - reach, x + reach) for f, x, reach in waiting]
    places = {f: np.unique([v for g, *both in bounds if g == f for v in both]) for f in {f for f, *_ in bounds}}
    counts = points.mapInArrow(_counts_at(places), "feature int, place int, below long, upto long").groupBy("feature", "place").agg(F.sum("below"), F.sum("upto"))
    sums = {f: np.zeros((2, len(at) + 1), np.int64) for f, at in places.items()}
    for f, place, *both in counts.collect():  # two for each waiting point at most
        sums[f][:, place] = both
    sums = {f: both.cumsum(axis=1) for f, both in sums.items()}
    at = lambda f, v: np.searchsorted(places[f], v)
    late = [(f, int(sums[f][0, at(f, high)] - sums[f][1, at(f, low)]), 1) for f, low, high in bounds]
    return settled.unionByName(spark.createDataFrame(late, "feature int, m long, n long"))
