"""Conversations from messages that quote each other, with built-in functions only.

Mail and forum replies repeat what they answer in lines that begin with ``>``, one more for each
earlier reply.  Whole quoted blocks, and lines where only a part is quoted, are normalised, hashed and
joined to the message that wrote them, which gives each message its parent.  Quotes then are redundant and go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.llm.storage import materialize

#: A message that more than one in so many messages refer to is looked up by broadcast.
FREQUENT = 1000


def _passages(text: Column) -> Column:
    """The lines of a text as array<struct<level, line>>: how many quote marks precede it, and the rest."""
    mark = r"^(?:[ \t]*>)+"
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, mark, 0), r"[ \t]", ""))
    return F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(level(line).alias("level"), F.regexp_replace(line, mark + " ?", "").alias("line")))


def _fingerprint(line: Column) -> Column:
    """Equal for passages that differ only in white space and case, as mail programs wrap and trim them."""
    return F.md5(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))).cast("binary"))


def _blocks(lines: Column) -> Column:
    """All that a message holds at each level, least deep first, as array<struct<level, block>>."""
    levels = F.array_sort(F.array_distinct(F.transform(lines, lambda x: x["level"])))
    block = lambda level: F.md5(F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["passage"]), "").cast("binary"))
    return F.transform(levels, lambda level: F.struct(level.alias("level"), block(level).alias("block")))


def _chain(blocks: Column, base: int) -> Column:
    """One hash for the block at level ``base``, one for it and the next deeper block, and so on; empty without the first.

    A reply's chain from level 1 begins like the chain from level 0 of the message that it quotes.
    """
    link = lambda found, x: F.md5(F.concat(F.coalesce(F.get(found, F.size(found) - 1), F.lit("")), (x["level"] - base).cast("string"), F.lit(":"), x["block"]).cast("binary"))
    chain = F.aggregate(F.filter(blocks, lambda x: x["level"] >= base), F.array().cast("array<string>"), lambda found, x: F.concat(found, F.array(link(found, x))))
    return F.when(F.exists(blocks, lambda x: x["level"] == base), chain)


def _look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows``, which are stored, left-joined to ``table``, which has every ``key`` once.

    Long conversations make many rows ask for one key.  Fewer than ``FREQUENT`` keys can have more than their
    share of 1 / ``FREQUENT`` of all rows; these are broadcast, so their rows stay where they are.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("rows"))
    frequent = F.broadcast(counts.where(F.col("rows") * FREQUENT > rows.count()).select(key))
    common = rows.join(frequent, key, "left_semi").join(F.broadcast(table.join(frequent, key, "left_semi")), key, "left")
    return common.unionByName(rows.join(frequent, key, "left_anti").join(table, key, "left"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages`` (message_id, sent_at of any orderable type, text), one row per message.

    Returns message_id, sent_at, conversation_id (its smallest message_id), parent_id (null where a
    conversation starts), depth (replies above it) and text without quoted lines.  Ordered by
    conversation_id, depth and sent_at, every message follows the one that it answers.

    A message answers the earlier one whose whole text it quotes.  Among equal texts, the one that itself
    quotes the same deeper blocks counts, then the first.  If only a part is quoted, the least deeply
    quoted lines decide: the line that the fewest messages wrote points to its first writer, and others
    add to that in proportion to how few messages wrote them.  Messages whose quotes
    nobody wrote, null and empty texts, and messages without an id or time start conversations of
    their own.  Rows that repeat an id are one message, sent at the earliest of their times.
    """
    split = messages.select("message_id", "sent_at", _passages(F.coalesce("text", F.lit(""))).alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    hashed = F.transform(F.filter("lines", lambda x: F.trim(x["line"]) != ""), lambda x: F.struct(x["level"].alias("level"), _fingerprint(x["line"]).alias("passage")))
    parsed = materialize(split.select("message_id", "sent_at", F.trim(F.regexp_replace(own, r"^\s+|\s+$", "")).alias("text"), hashed.alias("lines")), "messages")
    # one time per id: answers then always point back in time, so they can't form a circle
    known = parsed.where("message_id is not null and sent_at is not null")
    times = known.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"))
    known = known.select("message_id", "lines").join(times, "message_id")
    this = F.struct("sent_at", "message_id")

    blocks = materialize(known.select("message_id", "sent_at", _blocks(F.col("lines")).alias("blocks")), "blocks")
    chains = lambda base: blocks.select("message_id", "sent_at", _chain(F.col("blocks"), base).alias("chain")).select("message_id", "sent_at", F.size("chain").alias("size"), F.posexplode("chain").alias("at", "key"))
    ends = F.col("at") + 1 == F.col("size")
    written = chains(0).groupBy("key").agg(F.min(this).alias("first"), F.min(F.when(ends, this)).alias("whole"))
    quoted = chains(1).join(written, "key")
    source = F.coalesce(F.when(ends & (F.col("whole") < this), F.col("whole")), F.when(F.col("first") < this, F.col("first")))
    by_block = quoted.withColumn("source", source).where("source is not null").groupBy("message_id").agg(F.max_by("source", F.struct("at", "source")).alias("block_parent"))

    lines = known.select("message_id", "sent_at", F.inline(F.array_distinct("lines")))
    wrote = lines.where("level = 0").groupBy("passage").agg(F.min(this).alias("first"), F.count("*").alias("writers"))
    quotes = lines.where("level > 0").join(wrote, "passage").where(F.col("first") < this)
    votes = quotes.groupBy("message_id", "level", "first").agg(F.min("writers").alias("writers"), F.sum(1 / F.col("writers")).alias("weight"))
    by_line = votes.groupBy("message_id").agg(F.max_by("first", F.struct(-F.col("level"), -F.col("writers"), "weight", "first")).alias("line_parent"))
    parents = by_block.join(by_line, "message_id", "full").select("message_id", F.coalesce("block_parent", "line_parent")["message_id"].alias("parent_id"))
    parents = materialize(parents, "parents")

    # distance to the start of the conversation, by pointers that reach twice as far in every round;
    # those that have arrived stay out of the next join, where they would all meet at a few messages
    above = parents.select("message_id", F.col("parent_id").alias("at"), F.lit(1).alias("depth"), F.lit(True).alias("moved"))
    while True:
        step = above.select(F.col("message_id").alias("at"), F.col("at").alias("next"), F.col("depth").alias("more"))
        moving = _look_up(above.where("moved"), step, "at").select("message_id", F.coalesce("next", "at").alias("at"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved"))
        above = materialize(moving.unionByName(above.where("not moved")), "depths")
        if not above.where("moved").head(1):
            break

    # every chain of answers now ends at the message that started its conversation
    starts = above.groupBy("at").agg(F.min("message_id").alias("least")).select("at", F.least("at", "least").alias("conversation_id"))
    replies = _look_up(above, starts, "at").join(parents, "message_id").select("message_id", "conversation_id", "parent_id", "depth")
    placed = replies.unionByName(starts.withColumnRenamed("at", "message_id"), allowMissingColumns=True)
    found = parsed.select("message_id", "sent_at", "text").join(placed, "message_id", "left")
    return found.select("message_id", "sent_at", F.coalesce("conversation_id", "message_id").alias("conversation_id"), "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text")
