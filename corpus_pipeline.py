"""The documents table made ready for training: five stages, each working on all that its predecessor kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import contamination, importance_sampling, near_duplicates, packing, toxicity
from riskweave.llm.storage import materialize, read_table


def _filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``judge`` keeps, with all columns of ``docs`` as they were, whatever names ``judge`` adds."""
    own = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    return judge(docs.withColumnsRenamed(own)).select(*(F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't predict to be toxic.

    Every row is judged by its text alone, so repeated rows share their fate; a null text counts as an empty one.
    """
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.is_held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    return _filtered(docs, lambda rows: toxicity.score(rows, model).where("predicted = 0"))


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards the good ones keeps.

    A null text counts as an empty one.  Rows that repeat an id share its draw.
    """
    ratios = importance_sampling.fit(docs, read_table(spark, sf_dir, "labels").where("quality = 1"))
    draws = materialize(importance_sampling.weigh(docs.select("doc_id", "text"), ratios).select("log_weight", "draw"), "draws")
    least = importance_sampling.cut(draws)
    return _filtered(docs, lambda rows: importance_sampling.weigh(rows, ratios).where(F.col("draw") >= least))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id.

    Rows are told apart by a stored number, as several may share an id.  Null and blank texts have no
    copies and stay, as does a row without an id unless it repeats the text of one with an id.
    """
    def firsts(rows: DataFrame) -> DataFrame:
        rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
        groups = near_duplicates.near_duplicates(rows, "_row").select("_row", "component_id").join(rows.select("_row", "doc_id"), "_row")
        groups = materialize(groups, "groups")
        kept = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
        return rows.join(materialize(groups.join(kept, "_row", "left_anti").select("_row"), "dropped"), "_row", "left_anti")

    return _filtered(docs, firsts)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth; null and empty texts hold none and stay."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _filtered(docs, lambda rows: contamination.find_items(rows, benchmark).where(~contamination.is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences.

    A null or empty text still has its end mark.  Rows that repeat an id are packed one by one.
    """
    return packing.packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", select_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next one starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
