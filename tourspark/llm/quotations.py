"""Linking replies to the messages they quote, and conversations without quotes.

Replies quote earlier messages behind ``>`` marks, one more for each level. Quoted
passages are normalised, hashed and joined to the messages that first wrote them.
Following these links gives every message its conversation and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourspark.llm.store import keep, let

QUOTE_MARKS = r"^(?:\x20?>)+\x20?"
# The line that mail programs put above a quotation.
ATTRIBUTION = r"(?:wrote|schrieb|a écrit|escribió)\x20?:\x20*$"


def passages(text: Column) -> Column:
    """Runs of lines of one quote level, in order: array of (level, body) with the marks taken off."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", ""))
    lines = F.filter(F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        level(line).alias("level"), F.regexp_replace(line, QUOTE_MARKS, "").alias("body"))),
        lambda x: ~((x["level"] == 0) & x["body"].rlike(ATTRIBUTION)))

    def runs(x: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(x)), lambda i: (i == F.size(x)) | (i == 0) | (
            F.get(x, i)["level"] != F.get(x, i - 1)["level"]))
        return let(starts, lambda s: F.transform(F.slice(s, 1, F.size(s) - 1), lambda start, j: F.struct(
            F.get(x, start)["level"].alias("level"),
            F.array_join(F.transform(F.slice(x, start + 1, F.get(s, j + 1) - start), lambda y: y["body"]), "\n").alias("body"))))

    return F.filter(let(lines, lambda x: F.when(F.size(x) > 0, runs(x)).otherwise(
        F.array().cast("array<struct<level:int,body:string>>"))), lambda p: p["body"].rlike(r"\S"))


def passage_hash(body: Column) -> Column:
    """Equal for passages that differ only in case and white space."""
    return F.md5(F.trim(F.regexp_replace(F.lower(body), r"\s+", " ")))


def with_quotations(passages: DataFrame) -> DataFrame:
    """Each passage with the nearest ones a level deeper, before and after it in the message, as ``around``.

    Takes and keeps message_id, level, place and hash.
    """
    # A passage is seen at its own level and looks for others at the next one.
    sides = passages.withColumn("side", F.explode(F.array(F.struct(F.col("level").alias("at"), F.col("hash").alias("seen")),
                                                          F.struct((F.col("level") + 1).alias("at"), F.lit(None).cast("string").alias("seen")))))
    there = Window.partitionBy("message_id", "side.at")
    nearest = lambda order: F.last("side.seen", ignorenulls=True).over(there.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return (sides.withColumn("before", nearest(F.asc("place"))).withColumn("after", nearest(F.desc("place")))
            .where(F.col("side.seen").isNull()).select(
                "message_id", "level", "place", "hash", F.array_distinct(F.array_compact(F.array("before", "after"))).alias("around")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    Takes message_id (later messages have higher ids) and text; returns one row per
    message_id: conversation_id (its first message), depth (replies between the two),
    message_id, parent_id (null for a first message) and text, what the message itself
    says. Rows are sorted by conversation, depth and id.

    A reply belongs to the earliest message that wrote a passage it quotes, beside the same
    quotation if it has one. Of several quoted passages with such a message the one of the lowest
    level counts, and of these the first; so where nearer messages are missing, a reply belongs to
    one quoted deeper. Rows without an id are left out, repeated ids give one row, null and empty
    texts link with nothing. An empty table gives an empty result. Other columns are ignored.
    """
    parsed = (messages.where(F.col("message_id").isNotNull()).select("message_id", passages(F.col("text")).alias("passages"))
              .select("message_id", F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["body"]), "\n").alias("text"),
                      F.transform("passages", lambda p: F.struct(p["level"].alias("level"), passage_hash(p["body"]).alias("hash"))).alias("hashed")))
    first = F.min(F.struct("text", "hashed")).alias("m")
    parsed = keep(parsed.groupBy("message_id").agg(first).select("message_id", "m.*"), "quoted-passages")

    placed = parsed.select("message_id", F.posexplode("hashed").alias("place", "passage")).select("message_id", "place", "passage.*")
    placed = keep(with_quotations(placed), "placed-passages")
    written, quoted = placed.where(F.col("level") == 0), placed.where(F.col("level") > 0)
    # One row per passage, so a phrase that thousands wrote joins as a single row.
    writer = written.groupBy("hash").agg(F.min("message_id").alias("writer"))
    beside_same = written.select("message_id", "hash", F.explode("around").alias("below")).groupBy("hash", "below").agg(F.min("message_id").alias("writer"))
    found = (quoted.withColumn("below", F.explode("around")).join(beside_same, ["hash", "below"]).withColumn("alone", F.lit(0))
             .unionByName(quoted.join(writer, "hash").withColumn("alone", F.lit(1)), allowMissingColumns=True))
    parent = (found.where(F.col("writer") < F.col("message_id")).groupBy("message_id")
              .agg(F.min(F.struct("level", "place", "alone", "writer")).alias("best")).select("message_id", F.col("best.writer").alias("parent_id")))
    links = keep(parsed.select("message_id").join(parent, "message_id", "left"), "quotation-links")
    placed = first_messages(links)
    return (parsed.select("message_id", "text").join(links, "message_id").join(placed, "message_id")
            .select("conversation_id", "depth", "message_id", "parent_id", "text")
            .repartitionByRange("conversation_id", "depth", "message_id").sortWithinPartitions("conversation_id", "depth", "message_id"))


def first_messages(links: DataFrame) -> DataFrame:
    """Follow parents to the first message: (message_id, conversation_id, depth).

    Each round doubles the distance that a message looks back, so a thread of n replies takes log n
    rounds, and only messages that have not arrived take part in the next one.
    """
    state = ["message_id", "conversation_id", "depth"]
    first = links.where(F.col("parent_id").isNull()).select("message_id", F.col("message_id").alias("conversation_id"), F.lit(0).cast("long").alias("depth"))
    looking = keep(links.where(F.col("parent_id").isNotNull()).select(
        "message_id", F.col("parent_id").alias("conversation_id"), F.lit(1).cast("long").alias("depth")), "first-messages")
    arrived = looking.limit(0)
    while True:
        ahead = looking.unionByName(arrived).select(
            F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("further"), F.col("depth").alias("more"))
        seen = keep(looking.join(ahead, "conversation_id", "left"), "first-messages")
        arrived = arrived.unionByName(seen.where(F.col("further").isNull()).select(*state))
        looking = seen.where(F.col("further").isNotNull()).select(
            "message_id", F.col("further").alias("conversation_id"), (F.col("depth") + F.col("more")).alias("depth"))
        if looking.isEmpty():
            return first.unionByName(arrived)
