"""Quality selection by importance resampling with hashed n-gram models.

Two generative models over hashed words and word pairs, one of documents known to be good and one
of the whole corpus, give each document an importance weight: the ratio of its probabilities.
Gumbel noise on the log-weights turns "take the k largest" into sampling without replacement in
proportion to the weights.  k is not set by hand: it is the number of documents that rejection
sampling with the same weights would be expected to accept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import ngrams
from riskweave.llm.storage import append_columns, materialize, read_table

BUCKETS = 1 << 14
#: Good documents that the target model reads at most, drawn by a hash of their id.
TARGET_ROWS = 50_000
#: Imagined n-grams, spread like the corpus, in the target model: little evidence gives a ratio near one.
PRIOR_NGRAMS = 64 * BUCKETS
#: A document is surely accepted if the target model finds it at least exp(-3) times as likely as the corpus model.
LOG_ENVELOPE = 3.0
#: Stands for a word that repeats the one before it.
_DITTO = np.uint64(0x632BE59BD9B4E019)


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of a chunk of texts, and the number of the text that each is in."""
    words, first = ngrams.word_hashes(texts)
    of = np.repeat(np.arange(len(texts)), np.diff(first))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    words = np.where(again, _DITTO, words)
    pairs, begins = ngrams.window_hashes(words, first, 2)
    grams = np.concatenate((ngrams.mix(words), pairs))
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((of, np.repeat(np.arange(len(texts)), np.diff(begins))))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-grams by bucket of all documents of a task: (text, in_target) rows in, one row per bucket out."""
    counts = np.zeros((2, BUCKETS))
    for batch in batches:
        good = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
        for start, part in ngrams.chunks(pc.fill_null(batch.column(0), "")):
            bucket, of = _buckets(part)
            counts[0] += np.bincount(bucket, minlength=BUCKETS)
            counts[1] += np.bincount(bucket[good[start : start + len(part)][of]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "corpus", "target"])


def fit(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over corpus probability for each bucket; ``good`` holds the doc_id of good documents.

    The corpus model counts every document; without good documents every ratio is one.
    """
    chosen = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS).withColumn("good", F.lit(True))
    flagged = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = flagged.mapInArrow(_count, "bucket long, corpus double, target double").groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    corpus, target = np.full(BUCKETS, 0.5), np.zeros(BUCKETS)
    corpus[counts["bucket"]] += counts["corpus"]
    target[counts["bucket"]] = counts["target"]
    corpus /= corpus.sum()
    return np.log((target + PRIOR_NGRAMS * corpus) / (target.sum() + PRIOR_NGRAMS) / corpus)


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with log_weight (0 for a null or empty text) and draw, the log-weight plus Gumbel noise.

    The noise depends on doc_id and text alone, so a recomputed task repeats it; equal rows draw alike.
    """
    def log_weights(texts: pa.Array) -> dict[str, pa.Array]:
        sums = [np.zeros(0)]
        for _, part in ngrams.chunks(texts):
            bucket, of = _buckets(part)
            sums.append(np.bincount(of, ratios[bucket], len(part)))
        return {"log_weight": pa.array(np.concatenate(sums))}

    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id", F.length("text")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return append_columns(docs, "text", log_weights, "log_weight double").withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))


def cut(weighed: DataFrame) -> float:
    """The k-th largest draw, k being the expected number of accepted documents (minus infinity if all are)."""
    n, k = weighed.agg(F.count("*"), F.sum(F.exp(F.least(F.lit(0.0), F.col("log_weight") + LOG_ENVELOPE)))).first()
    k = round(k or 0)
    if k >= n:
        return float("-inf")
    low, high = weighed.agg(F.min("draw"), F.max("draw")).first()
    if k == 0:
        return float("inf")
    # 1,000 bins between the bounds, then 1,000 inside the bin that holds the k-th draw, until it can't be split
    while True:
        width = (high - low) / 1000
        if low + width <= low or high - width >= high:
            return low
        inside = weighed.where(F.col("draw").between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col("draw") - low) / width), F.lit(999)).alias("bin")).agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        if row["low"] == row["high"] or k == row["n"]:
            return row["low"]
        low, high = row["low"], row["high"]


def document_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document and whether the resampling keeps it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ratios = fit(docs, labels.where("quality = 1"))
    weighed = materialize(weigh(docs.select("doc_id", "text"), ratios).drop("text"), "weights")
    return weighed.withColumn("kept", F.col("draw") >= cut(weighed))
