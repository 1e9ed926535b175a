"""Quality rules for documents and for the hosts that they come from, with built-in functions only.

Every document is measured once.  How often the documents of a host fail each rule is then shrunk
towards what is usual among hosts, with a beta prior fitted to all of them, so that a host with two
bad documents isn't judged like one with two thousand.  Hosts that mostly fail a rule take their
remaining documents with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.storage import materialize, read_table

MIN_WORDS = 50
#: Highest share of words inside repeated three-word windows, in per cent.
MAX_REPEATED_PERCENT = 50
#: A host is rejected if it is expected to fail a rule with more than this share of its documents.
MAX_HOST_FAILURE = 0.5

#: What a document fails, by rule; a document without words fails only the first.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "2 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 and 2 * n_dup_lines > n_lines",
}

_SPACE = "[\\x20\\x09-\\x0D]+"


def _computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that later expressions read instead of computing them again.

    The generator keeps the optimizer from inlining them where they are used more than once per word.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))


def measure(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The ``keep`` columns with n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines and n_repeat_words.

    A null text counts as an empty one: all zeros.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    has_word = lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != ""
    words = _computed(
        docs.select(*(F.col(f"`{c}`") for c in keep), text.alias("_text")),
        _words=F.filter(F.split("_text", _SPACE), lambda w: w != ""),
        _lines=F.filter(F.split("_text", "\n"), has_word),
    )
    n = F.size("_words")
    from_word = lambda k: F.slice("_words", k, F.greatest(n - 2, F.lit(0)))
    trios = F.arrays_zip(from_word(1).alias("a"), from_word(2).alias("b"), from_word(3).alias("c"))
    hashed = F.transform(trios, lambda t, i: F.struct(F.xxhash64(t["a"], t["b"], t["c"]).alias("h"), i.alias("i")))
    counted = words.select(
        *keep,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(hashed).alias("_sorted"),
    )
    # equal windows are neighbours once sorted; each adds the words that the one before it doesn't cover
    trio = _computed(counted.withColumnRenamed("_sorted", "_s"), _trios=F.col("_s"))
    same = lambda x, at: F.coalesce(F.get("_trios", at)["h"] == x["h"], F.lit(False))
    twice = F.filter("_trios", lambda x, k: same(x, k - 1) | same(x, k + 1))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    step = lambda s, i: F.struct(i.alias("last"), (s["covered"] + F.least(F.lit(3), i - s["last"])).alias("covered"))
    covered = F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), start, step, lambda s: s["covered"])
    return trio.withColumn("n_repeat_words", covered.cast("long")).drop("_s", "_trios")


def host_verdicts(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """For each host (a missing one is a host too) the shrunk failure rate of every rule, and host_rejected."""
    hosts = measured.groupBy(host_col).agg(F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()))
    hosts = materialize(hosts, "hosts")
    share = lambda name: F.col(name) / F.col("n")
    moments = hosts.agg(F.sum("n").alias("n"), *(F.sum(r).alias(r) for r in RULES), *(F.var_pop(share(r)).alias(f"{r}_spread") for r in RULES)).first()
    for rule in RULES:
        mean = (moments[rule] or 0) / max(moments["n"] or 0, 1)
        spread = max(moments[f"{rule}_spread"] or 0.0, 1e-6)
        strength = max(mean * (1 - mean) / spread - 1, 1.0)  # method of moments: alpha + beta
        hosts = hosts.withColumn(rule, (F.col(rule) + mean * strength) / (F.col("n") + strength))
    return hosts.drop("n").withColumn("host_rejected", F.greatest(*RULES) > MAX_HOST_FAILURE)


def judge(docs: DataFrame) -> DataFrame:
    """Measures of every document, base_failed (too short or repetitive by itself) and kept."""
    measured = materialize(measure(docs), "measures")
    hosts = host_verdicts(measured).select(F.col("source").alias("_host"), "host_rejected")
    failed = F.expr(RULES["short"]) | F.expr(RULES["repetitive"])
    joined = measured.join(hosts, measured["source"].eqNullSafe(hosts["_host"]), "left").drop("_host")
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.col("host_rejected"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    judged = judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rejected")
