"""Benchmark contamination: one Aho-Corasick automaton over all test items, one scan of every text.

Texts and items are normalised to words: runs of ASCII letters and digits and non-ASCII characters,
A-Z lower-cased.  Every word of the benchmark becomes one symbol and any other word a blank, so the
automaton moves once per word and its hits are word positions, which map back to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import append_columns, read_table

#: Words in a row that give an item away; a shorter item counts as a whole.
WINDOW_WORDS = 13
#: A text is contaminated if at least one word in this many lies in a hit.
CONTAMINATED_ONE_IN = 20
#: Benchmark words that one automaton holds.  A larger benchmark is scanned for in several passes.
BLOCK_WORDS = 500_000

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: For UTF-8 bytes: lower-cases A-Z and turns ASCII separators into spaces.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_FIRST_SYMBOL = 0xE000  # above the surrogates


def words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...]) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    """Symbols of the items' words, and an automaton whose hits are (number of words, items)."""
    symbols: dict[bytes, str] = {}
    windows: dict[str, set[str]] = {}
    for item, text in items:
        line = "".join(symbols.setdefault(w, chr(_FIRST_SYMBOL + len(symbols))) for w in words(text))
        for at in range(max(1, len(line) - WINDOW_WORDS + 1)):
            windows.setdefault(line[at : at + WINDOW_WORDS], set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, of in windows.items():
        automaton.add_word(window, (len(window), of))
    automaton.make_automaton()
    return symbols, automaton


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if n := len(words(text or "")):
            if block and size + n > BLOCK_WORDS:
                yield tuple(block)
                block, size = [], 0
            block.append((item or "", text))
            size += n
    if block:
        yield tuple(block)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, hits (hit words: number, start and end in the text) and items (ids, sorted).

    A null text has no words.  Items without words are never found; rows of the benchmark that share
    an item_id are one item, and a missing item_id counts as an empty one.
    """
    hit = "struct<word: int, start: int, end: int>"
    kind = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    found = docs
    for number, block in enumerate(_blocks(benchmark)):

        def scan(texts: pa.Array, block: tuple = block) -> dict[str, pa.Array]:
            symbols, automaton = _automaton(block)
            lengths, hits, items = [], [], []
            for value in texts:
                text = value.as_py()
                line = words(text)
                inside, of = set(), set()
                for end, (n, ids) in automaton.iter("".join(map(symbols.get, line, repeat("\0")))):
                    inside.update(range(end - n + 1, end + 1))
                    of |= ids
                spans = [m.span() for m in _WORD.finditer(text)] if inside else []
                lengths.append(len(line))
                hits.append([{"word": i, "start": spans[i][0], "end": spans[i][1]} for i in sorted(inside)])
                items.append(sorted(of))
            return {"n_words": pa.array(lengths, pa.int64()), f"hits_{number}": pa.array(hits, kind), f"items_{number}": pa.array(items, pa.list_(pa.string()))}

        found = append_columns(found, "text", scan, f"n_words long, hits_{number} array<{hit}>, items_{number} array<string>")
    parts = [c for c in found.columns if c.startswith("hits_") and c not in docs.columns]
    if not parts:  # an empty benchmark: the words are all there is to count
        count = lambda texts: {"n_words": pa.array([len(words(t.as_py())) for t in texts], pa.int64())}
        return append_columns(docs, "text", count, "n_words long").withColumns({"hits": F.array().cast(f"array<{hit}>"), "items": F.array().cast("array<string>")})
    merged = lambda name: F.array_sort(F.array_distinct(F.concat(*(p.replace("hits", name) for p in parts))))
    return found.withColumns({"hits": merged("hits"), "items": merged("items")}).drop(*parts, *(p.replace("hits", "items") for p in parts))


def is_contaminated() -> Column:
    """For the columns of ``find_items``."""
    n_hit = F.size("hits")
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its words, those inside benchmark passages, the items they come from, and the verdict."""
    found = find_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
