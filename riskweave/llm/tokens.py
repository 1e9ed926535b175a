"""Byte-pair token ids of whole texts, and exact token counts for every context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.llm.storage import append_columns, materialize, read_table

#: Split pattern of the rank file's tokenizer.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s+"""
#: White space that overflows the pattern's stack, up to the character that belongs to the next word.
_LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{5000,})(?=\s(?!<\|endoftext\|>)\S)")
#: The vocabulary's added token, which the rank file doesn't list.
ADDED = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=1)
def encoder(rank_file: str) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian unsigned 32-bit numbers.  The name of an added token gives its id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=ADDED)

    def token_ids(text: str) -> bytes:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            parts = _LONG_SPACE.split(text)
            if len(parts) == 1:
                raise
            return b"".join(map(token_ids, parts))

    return token_ids


def count_tokens(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, the encoded length of its text (0 for a null or empty one)."""
    path = rank_file or default_ranks()

    def lengths(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = encoder(path)
        return {"n_tokens": pa.array([len(token_ids(t.as_py())) // 4 for t in texts], pa.int64())}

    return append_columns(docs, "text", lengths, "n_tokens long")


#: Lengths that are summed together first, so that no running total is taken over all lengths in one task.
_BLOCK = 1024


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Answers for every context limit that equals some document's n_tokens, from the exact histogram.

    For each distinct length: how many documents have it; how many are longer and the tokens they
    hold; the share of documents that fit (so a quantile is the first row reaching it); all tokens;
    and the tokens left when longer documents are cut to the limit.  Limits between two lengths
    follow from the next longer row: all documents from that row on are cut.  No documents, no rows.
    """
    histogram = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).withColumn("block", F.floor(F.col("n_tokens") / _BLOCK)), "lengths")
    mass = F.col("documents") * F.col("n_tokens")
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(mass).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = blocks.select("block", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in "nt"), *(F.sum(c).over(everything).alias(f"{c}_all") for c in "nt"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("n_later") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    longer_tokens = F.col("t_later") + F.coalesce(F.sum(mass).over(within), F.lit(0))
    return histogram.join(sums, "block").select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        longer.alias("longer_documents"),
        longer_tokens.alias("longer_tokens"),
        (1 - longer / F.col("n_all")).alias("fitting_share"),
        F.col("t_all").alias("total_tokens"),
        (F.col("t_all") - longer_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"),
    )


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, fitting share and truncated total of the documents at every context limit."""
    return length_histogram(count_tokens(read_table(spark, folder, "documents").select("text")).select("n_tokens"))
