"""Ranked lexical search without random access (NRA).

Documents are searched where they are read: every Arrow batch of them becomes a small index that lists,
for each query term, the documents by falling impact.  A query reads its lists in step from the top and
keeps for each document the score seen so far and the most that unread entries can add.  It reads on
until the intervals of all documents that can be among the best are closed, so that membership, ties
and scores are final.  Only the best of each batch meet in a shuffle.

Term weights come from one earlier pass that counts over all documents.  Queries are taken in blocks
of bounded size, each of which is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm import ngrams
from riskweave.llm.storage import materialize, read_table

TOP = 10
#: About how many query terms, counted once for each query, are searched for at once.
BLOCK_TERMS = 500_000
#: Entries that the first step reads of each list.  Every later step reads four times as many.
FIRST_STEP = 32


def _texts(column: pa.Array) -> pa.Array:
    return pc.fill_null(column.cast(pa.string()), "")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each term.  The row without a term has the texts with any term, and all their terms."""
    for batch in batches:
        for _, part in ngrams.chunks(_texts(batch.column(0))):
            words, first = ngrams.word_hashes(part, ngrams.PUNCTUATION)
            lengths = np.diff(first)
            text = np.repeat(np.arange(len(part)), lengths)
            order = np.lexsort((text, words))
            words, text = words[order], text[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
            terms, holding = np.unique(words[new], return_counts=True)
            columns = [
                pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                pa.array(np.concatenate(([np.count_nonzero(lengths)], holding))),
                pa.array(np.concatenate(([len(words)], np.zeros(len(terms), np.int64)))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["term", "texts", "terms"])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, part in ngrams.chunks(_texts(batch.column(1))):
            words, first = ngrams.word_hashes(part, ngrams.PUNCTUATION)
            query = batch.column(0).take(pa.array(np.repeat(np.arange(at, at + len(part)), np.diff(first))))
            yield pa.RecordBatch.from_arrays([query, pa.array(words.view(np.int64))], ["query", "term"])


class _Index:
    """Impact-sorted lists of one batch of documents for the given terms (sorted hashes)."""

    def __init__(self, texts: pa.Array, terms: np.ndarray, weights: np.ndarray, n_texts: int, n_terms: int):
        lengths, keys, counts = [], [], []
        for at, part in ngrams.chunks(texts):
            words, first = ngrams.word_hashes(part, ngrams.PUNCTUATION)
            lengths += np.diff(first).tolist()
            term = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            hit = np.flatnonzero(terms[term] == words)
            text = np.searchsorted(first, hit, side="right") - 1 + at
            key, count = np.unique(term[hit] * len(texts) + text, return_counts=True)
            keys.append(key), counts.append(count)
        key, count = np.concatenate(keys), np.concatenate(counts)
        term, text = np.divmod(key, len(texts))
        scale = np.array([10 + 90 * n * n_texts // n_terms for n in lengths], np.int64)
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * scale[text]))
        order = np.lexsort((-impact, term))
        self.size, self.text, self.impact = len(texts), text[order], impact[order]
        self.begin = np.searchsorted(term[order], np.arange(len(terms) + 1))

    def best(self, terms: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that can be among the ``top`` best for these terms, ties included, and their final scores."""
        terms = terms[self.begin[terms] < self.begin[terms + 1]]
        at, end, step = self.begin[terms], self.begin[terms + 1], FIRST_STEP
        lower = np.zeros(self.size, np.int64)
        open_texts = np.ones(self.size, bool)
        seen: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            stop = np.minimum(at + step, end)
            n = stop - at
            entry = np.arange(n.sum()) + np.repeat(at - np.cumsum(n) + n, n)
            of = np.repeat(np.arange(len(n)), n)[wanted := open_texts[self.text[entry]]]
            entry = entry[wanted]
            np.add.at(lower, self.text[entry], self.impact[entry])
            seen.append((self.text[entry], of))
            # what a list can still add is its next impact, unless it has shown the text already
            ahead = np.where(stop < end, self.impact[np.minimum(stop, end - 1)], 0)
            unread = np.full(self.size, ahead.sum())
            for text, shown in seen:
                np.subtract.at(unread, text, ahead[shown])
            floor = np.partition(lower, -top)[-top] if self.size > top else 0
            open_texts &= lower + unread >= max(floor, 1)
            if not unread[open_texts].any():
                found = np.flatnonzero(open_texts)
                return found, lower[found]
            at, step = stop, 4 * step


def _search(block: pa.Table, n_texts: int, n_terms: int, top: int):
    """Search for the queries of ``block`` (query, term, weight) in batches of (id, text)."""
    query = block.column("query").combine_chunks().dictionary_encode(null_encoding="encode")
    number = query.indices.to_numpy()
    hashes, where = np.unique(block.column("term").to_numpy().view(np.uint64), return_inverse=True)
    weights = np.zeros(len(hashes), np.int64)
    weights[where] = block.column("weight").to_numpy()
    order = np.argsort(number, kind="stable")
    terms_of = np.split(where[order], np.flatnonzero(np.diff(number[order])) + 1)
    names = query.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            index = _Index(_texts(batch.column(1)), hashes, weights, n_texts, n_terms)
            place = np.empty(batch.num_rows, np.int64)
            place[pc.sort_indices(batch.column(0)).to_numpy()] = np.arange(batch.num_rows)
            queries, texts, scores = [], [], []
            for i, terms in enumerate(terms_of):
                text, score = index.best(terms, top)
                first = np.lexsort((place[text], -score))[:top]
                queries.append(np.full(len(first), i)), texts.append(text[first]), scores.append(score[first])
            columns = [names.take(pa.array(np.concatenate(queries))), batch.column(0).take(pa.array(np.concatenate(texts))), pa.array(np.concatenate(scores))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    return run


def _weight(n_texts: int) -> Column:
    return F.floor(1000 * F.log(F.lit(2 * n_texts + 2).cast("double") / (2 * F.col("texts") + 1))).cast("long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", query_col: str = "item_id", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents for each query: (query_col, rank, id_col, score), equal scores by ascending id.

    Both tables have their texts in ``text``; a null text has no terms.  Rows of ``queries`` that share
    an id, or have none, are one query.  Documents that repeat an id are ranked one by one; those without an id come
    last among equals.  Only scores above zero count, so a query may get fewer documents, or none.
    Other columns are ignored.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("id"), "text")
    asked = queries.select(F.col(f"`{query_col}`").alias("query"), "text")
    kinds = {c: frame.schema[c].dataType.simpleString() for frame, c in ((source, "id"), (asked, "query"))}

    counts = source.select("text").mapInArrow(_term_counts, "term long, texts long, terms long")
    counts = materialize(counts.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("terms").alias("terms")), "terms")
    n_texts, n_terms = counts.where("term is null").agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    terms = asked.mapInArrow(_query_terms, f"query {kinds['query']}, term long").distinct()
    terms = materialize(terms.join(counts, "term").select("query", "term", _weight(n_texts).alias("weight")), "queries")

    blocks = -(-terms.count() // block_terms)
    block = F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1)))
    found = []
    schema = f"query {kinds['query']}, id {kinds['id']}, score long"
    for number in range(blocks):
        if (asked_now := terms.where(block == number).toArrow()).num_rows:
            found.append(materialize(source.mapInArrow(_search(asked_now, n_texts, n_terms, top), schema), "found"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], schema)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
