"""Spelling variants of the words of a corpus, grouped through permuterm rotations.

Every word gets a terminator and is listed under all its rotations.  Turned so that one of its letters
comes last, a word shares all before that letter with every word that has another letter there, or
none: replacements, insertions and deletions all become one range of the sorted rotations.  Each range is
scanned once.  It holds at most one word for each letter of the alphabet, however common its letters are.

Words are numbered from the most frequent on, so the best neighbour is the one with the smallest number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm import ngrams
from riskweave.llm.storage import materialize

#: Words with fewer letters or occurrences are left out.
MIN_LETTERS = 5
MIN_COUNT = 3
#: How much more frequent the usual spelling must be.
MORE_FREQUENT = 2
#: Rotations of words with more letters are compared by 128-bit hashes, so that their size stays in proportion.
LONG_WORD = 100

_LETTERS = re.compile(r"[a-zÀ-ÿ]+")
_TERMINATOR = "$"
#: How a word belongs to a range: complete, without its last letter, or so but with the same letter before.
_WHOLE, _CUT, _CUT_LATER = range(3)


def count_words(docs: DataFrame, rewrite: Callable[[object, str], str] | None = None) -> DataFrame:
    """(word, n): how often each word with at least ``MIN_LETTERS`` letters occurs, A-Z lower-cased.

    Words are runs of Latin letters.  ``rewrite`` may change each word of a document (given as its
    doc_id and the word) before it is counted.  Null texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for doc, text in zip(batch.column(0), batch.column(1)):
                for word, n in Counter(_LETTERS.findall((text.as_py() or "").encode().lower().decode())).items():
                    if rewrite:
                        word = rewrite(doc.as_py(), word)
                    if len(word) >= MIN_LETTERS:
                        total[word] += n
            yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _long_rotations(word: str) -> tuple[list[str], list[str]]:
    """Stand-ins for the texts that ``_rotations`` takes, in time proportional to the word."""
    letters = np.frombuffer((word + _TERMINATOR).encode("utf-32-le"), "<u4").astype(np.uint64)
    size = len(word)
    whole, cut = np.arange(size + 1), np.arange(size)
    found: list[list[np.ndarray]] = [[], []]
    for seed in (1, 2):
        values = ngrams.mix(letters + np.uint64(seed << 32))
        base = int(ngrams.mix(np.array([seed], np.uint64))[0]) | 1
        up, down = (np.cumprod(np.array([1] + [b] * (size + 1), np.uint64)) for b in (base, pow(base, -1, 1 << 64)))
        sums = np.append(np.uint64(0), np.cumsum(values[:size] * up[:size]))
        for hashes, before, after in ((found[0], whole, whole), (found[1], cut, cut + 1)):
            tail = (sums[size] - sums[after]) * down[after]
            hashes.append(tail + values[size] * up[size - after] + sums[before] * up[size - after + 1])
    return tuple([f"{_TERMINATOR}{len(x)}:{a:x}:{b:x}" for a, b in zip(x.tolist(), y.tolist())] for x, y in found)


def _rotations(word: str) -> tuple[list[str], list[int]]:
    """The ranges that ``word`` belongs to, and how."""
    if len(word) > LONG_WORD:
        whole, cut = _long_rotations(word)
    else:
        whole = [word[i:] + _TERMINATOR + word[:i] for i in range(len(word) + 1)]
        cut = [word[i + 1 :] + _TERMINATOR + word[:i] for i in range(len(word))]
    again = [_CUT_LATER if i and word[i - 1] == letter else _CUT for i, letter in enumerate(word)]
    return whole + cut, [_WHOLE] * len(whole) + again


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            turned = [_rotations(word) for word in rows.column(1).to_pylist()]
            ids = rows.column(0).take(pa.array(np.repeat(np.arange(len(turned)), [len(r) for r, _ in turned])))
            columns = [ids, pa.array([r for rs, _ in turned for r in rs], pa.string()), pa.array([k for _, ks in turned for k in ks], pa.int8())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "rotation", "kind"])


def _last_of(forms: DataFrame) -> DataFrame:
    """(id, root) for (id, form): where the forms of each word end.  Each round doubles the steps taken.

    A form is at least twice as frequent as its word, so there are no circles and few rounds.
    """
    roots = materialize(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("id", "root")


def spelling_variants(counts: DataFrame) -> DataFrame:
    """For each frequent word its near words and the more usual spelling: word, form, root, n, n_near, form_n.

    ``counts`` has distinct words and their n; a null word is left out.  Two words are near if they differ by one inserted,
    deleted or replaced letter.  ``form`` is the most frequent near word (ties: the first in code-point order) if it
    occurs at least twice as often, else null; ``root`` follows forms to the last one.
    """
    frequent = counts.where((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LETTERS)).select("word", "n")
    order = F.desc("n"), F.asc("word")
    words = materialize(frequent.repartitionByRange(*order).sortWithinPartitions(*order).select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")

    rotation = Window.partitionBy("rotation")
    among = rotation.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = words.select("id", "word").mapInArrow(_rotate, "id long, rotation string, kind byte").select(
        "id",
        "kind",
        F.first("id").over(among).alias("best"),
        F.nth_value("id", 2).over(among).alias("second"),
        *(F.count_if(F.col("kind") == kind).over(among).alias(name) for kind, name in ((_WHOLE, "whole"), (_CUT, "cut"), (_CUT_LATER, "later"))),
    )
    # a letter can be taken from anywhere in a run of equal ones; only its first place counts
    others = F.when(F.col("kind") == _WHOLE, F.col("cut")).otherwise(F.col("cut") + F.col("later") - 1 + F.when(F.col("kind") == _CUT, F.col("whole")).otherwise(0))
    best = F.when(F.col("best") == F.col("id"), F.col("second")).otherwise(F.col("best"))
    near = materialize(ranges.where("second is not null").groupBy("id").agg(F.sum(others).alias("n_near"), F.min(best).alias("form")), "near")

    by = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n"))
    forms = materialize(near.join(words.select("id", "n"), "id").join(by("form"), "form").where(F.col("form_n") >= MORE_FREQUENT * F.col("n")).select("id", "form", "form_word", "form_n"), "forms")
    roots = _last_of(forms).join(by("root"), "root").select("id", "root_word")
    found = words.join(near.select("id", "n_near"), "id", "left").join(forms, "id", "left").join(roots, "id", "left")
    return found.select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
