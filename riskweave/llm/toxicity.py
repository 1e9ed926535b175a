"""Toxicity scores by FTRL-proximal logistic regression over hashed words, stems, word pairs and skip-grams.

Every coordinate has its own learning rate, and the L1 term keeps coordinates with little evidence
at exactly zero, so the fitted model is a small sparse vector that each task can hold.

Fitting reads a bounded sample of labelled documents.  They are hashed in parallel and written once, in
random order; in every epoch one task reads them all and hands on the model's state.  L1 thus weighs a
word's evidence from the whole sample, however thinly it is spread, and no task holds more than a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import ngrams
from riskweave.llm.storage import append_columns, materialize, read_table

#: Labelled documents that a fit reads at most, drawn by a hash of their id.
TRAINING_ROWS = 40_000
EPOCHS = 4
#: Hash buckets; the last one is the constant term.
BUCKETS = 1 << 18
STEM_BYTES = (4, 5, 6)
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.1
#: L1 for each bucket; the constant term is free.
_THRESHOLDS = np.append(np.full(BUCKETS - 1, L1), 0.0)


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunk by chunk (first text, number of texts, text of each feature, its bucket); a text has each bucket once.

    Features are every word, its stems, every pair of neighbours and every pair with one word between.
    Stems, the first bytes of a word, let inflected forms share what was learnt from one of them.
    ``wanted`` masks the buckets to return; others are left out before anything is sorted.
    """
    for start, part in ngrams.chunks(texts):
        words, first, *stems = ngrams.word_hashes(part, ngrams.PUNCTUATION, STEM_BYTES)
        of = np.repeat(np.arange(len(part)), np.diff(first))
        found = [(of, words), *((of, ngrams.mix(stem + np.uint64(n))) for n, stem in zip(STEM_BYTES, stems))]
        for gap, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
            inside = of[: len(of) - gap] == of[gap:]
            pairs = ngrams.mix(words[: len(words) - gap] * np.uint64(3) + words[gap:] + np.uint64(salt))
            found.append((of[: len(of) - gap][inside], pairs[inside]))
        rows, buckets = np.concatenate([row for row, _ in found]), np.concatenate([gram % np.uint64(BUCKETS - 1) for _, gram in found]).astype(np.int64)
        if wanted is not None:
            some = wanted[buckets]
            rows, buckets = rows[some], buckets[some]
        once = np.unique(rows * BUCKETS + buckets)
        yield start, len(part), once // BUCKETS, (once % BUCKETS).astype(np.int32)


def _weights(z: np.ndarray, n: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The weights that the sums of gradients ``z`` and of their squares ``n`` stand for."""
    l1 = _THRESHOLDS[at]
    return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))


def update(z: np.ndarray, n: np.ndarray, texts: Iterable[tuple[int, np.ndarray]]) -> None:
    """One FTRL-proximal step for each text, given as its label and its distinct buckets."""
    for label, buckets in texts:
        at = np.append(buckets, BUCKETS - 1)
        w = _weights(z, n, at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
        n[at] += gradient**2


def _hashed(texts: pa.Array) -> dict[str, pa.Array]:
    """Each text's buckets as the steps from one to the next, which compress well."""
    found = [np.diff(part, prepend=np.int32(0)).tobytes() for _, n, of, bucket in features(texts) for part in np.split(bucket, np.searchsorted(of, np.arange(1, n)))]
    return {"buckets": pa.array(found, pa.binary())}


def _epoch(z: np.ndarray, n: np.ndarray):
    """A pass over all rows (label, buckets) from the state ``z``, ``n``; returns the buckets seen so far with theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, squares = z.copy(), n.copy()
        for batch in batches:
            update(sums, squares, ((label.as_py(), np.cumsum(np.frombuffer(value.as_py(), np.int32))) for label, value in zip(batch.column("label"), batch.column("buckets"))))
        seen = np.flatnonzero(squares)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(sums[seen]), pa.array(squares[seen])], ["bucket", "z", "n"])

    return run


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic") -> np.ndarray | None:
    """One weight per bucket, learnt from ``labels`` (doc_id and a 0/1 column); None without any usable label.

    Labels that are null or neither 0 nor 1, or whose document is missing, teach nothing.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
    sample = usable.select("doc_id", F.col(label_col).alias("label"), F.xxhash64("doc_id").alias("draw")).orderBy("draw", "label").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    hashed = append_columns(rows.select("draw", "label", "text"), "text", _hashed, "buckets binary").drop("text")
    stored = materialize(hashed.repartition(1).sortWithinPartitions("draw", "label", "buckets").select("label", "buckets"), "labelled").coalesce(1)
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for _ in range(EPOCHS):
        state = stored.mapInArrow(_epoch(z, n), "bucket int, z double, n double").toPandas()  # at most BUCKETS rows
        if state.empty:
            return None
        z[state["bucket"]], n[state["bucket"]] = state["z"], state["n"]
    return _weights(z, n).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``docs`` with score (0 to 1, higher: likelier toxic) and predicted (1 from 0.5 on).

    A null or empty text gets the score of the constant term alone.  Without weights all scores are 0.
    """
    def scores(texts: pa.Array) -> dict[str, pa.Array]:
        value = np.zeros(len(texts))
        if weights is not None:
            for start, n, of, bucket in features(texts, weights != 0):
                total = np.bincount(of, weights[bucket], n) + weights[-1]
                value[start : start + n] = 1 / (1 + np.exp(-np.clip(total, -500, 500)))
        return {"score": pa.array(value), "predicted": pa.array((value >= 0.5).astype(np.int32))}

    return append_columns(docs, "text", scores, "score double, predicted int")


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, set aside to measure the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of those that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    weights = fit(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", "text"), weights).select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
