"""Builds chat conversations from messages that quote what they answer.

Quote markers (``>`` at the start of a line, one per level) split a message into what its author
wrote and the passages it quotes.  Passages are normalised and hashed level by level, each hash
covering the levels above it: what a reply quotes, hashed as a whole, equals the hash that the
answered message has at the same depth, however many older levels the reply has trimmed.  Several
levels tell apart messages that say the same in different conversations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _passage(lines: Column, level: Column) -> Column:
    """The words at one quote level, lower-cased and with single spaces."""
    at_level = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["text"])
    return F.trim(F.lower(F.regexp_replace(F.array_join(at_level, " "), r"\s+", " ")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, role, text, own, quoted) of every message.

    ``text`` is what the author wrote.  A line "... wrote:" right above a quote belongs to the quote
    and is left out.  ``own`` has a hash for every depth of the message, from its author's words alone
    to all it quotes; ``quoted`` has the same for the quotes alone and is empty without quotes.
    """
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"(?m)^[^>\r\n]*\bwrote:[ \t]*\r?\n(?=[ \t]*>)", "")
    marks = r"^(?:[ \t]*>)*"
    lines = F.transform(F.split(body, r"\r?\n"), lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, marks, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(x, marks + r" ?", "").alias("text")))
    parsed = messages.select(F.col("message_id").cast("long"), F.col("role").cast("string"), lines.alias("lines"))
    deepest = F.array_max(F.transform("lines", lambda x: x["level"]))
    passages = F.transform(F.sequence(F.lit(0), deepest), lambda level: _passage(F.col("lines"), level))
    own_lines = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"])
    parsed = parsed.select("message_id", "role", passages.alias("passages"),
                           F.regexp_replace(F.array_join(own_lines, "\n"), r"^\s+|\s+$", "").alias("text"))
    quoted = F.slice("passages", 2, F.greatest(F.size("passages") - 1, F.lit(0)))
    return parsed.select("message_id", "role", "text", _depth_hashes(F.col("passages")).alias("own"),
                         _depth_hashes(quoted).alias("quoted"))


def _depth_hashes(passages: Column) -> Column:
    """For each depth, a hash of the passages down to it."""
    def extend(hashes: Column, passage: Column) -> Column:
        above = F.coalesce(F.try_element_at(hashes, F.lit(-1)), F.lit(""))
        return F.concat(hashes, F.array(F.md5(F.concat(above, passage).cast("binary"))))

    return F.aggregate(passages, F.array().cast("array<string>"), extend)


def find_parents(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id) of the messages that quote an earlier one.

    Ids are cut into about as many ranges as a range has ids.  A window finds the match within a
    range, and the last match of each range, one row, serves the ranges after it: a passage that
    many messages share is spread over as many groups as it has ranges.
    """
    last = parsed.agg(F.max(F.abs("message_id"))).first()[0] or 0
    span = F.floor(F.col("message_id") / (math.isqrt(last) + 1)).alias("span")
    known = parsed.where("message_id IS NOT NULL")
    said = known.select(F.explode("own").alias("key"), "message_id", span, F.col("message_id").alias("match"),
                        F.lit(None).cast("boolean").alias("whole"))
    ends = F.array(F.struct(F.element_at("quoted", -1).alias("key"), F.lit(True).alias("whole")),
                   F.struct(F.element_at("quoted", 1).alias("key"), F.lit(False).alias("whole")))
    asked = (known.where(F.size("quoted") > 0).select("message_id", span, F.explode(ends).alias("end"))
             .select("end.key", "message_id", "span", F.lit(None).cast("long").alias("match"), "end.whole"))
    within = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = said.unionByName(asked).withColumn("near", F.max("match").over(within)).where("whole IS NOT NULL")
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (said.select("key", "span", "match").unionByName(asked.select("key", "span", "match"))
              .groupBy("key", "span").agg(F.max("match").alias("latest"))
              .select("key", "span", F.max("latest").over(before).alias("earlier")))
    match = F.coalesce("near", "earlier")
    return (near.join(ranges, ["key", "span"]).where(match.isNotNull()).groupBy("message_id")
            .agg(F.max(F.struct("whole", match.alias("id")))["id"].alias("parent_id")))


def link_replies(messages: DataFrame) -> DataFrame:
    """One row per message: conversation_id, reply_level, message_id, parent_id, role and text.

    ``messages`` has message_id (rising with time), role and text.  A message answers the latest
    earlier one that begins, level by level, with all it quotes; failing that, the latest earlier
    one whose own words it quotes.  A conversation is named by its first message, and ordering it by
    reply_level and message_id puts every reply after what it answers.  Texts come without quotes.

    Null and empty texts are empty messages; only an empty quote answers them.  A message without message_id is a
    conversation of its own with a null id.  Repeated rows are returned as often as they occur,
    other columns are ignored and an empty table gives an empty result.
    """
    parsed = cut_lineage(parse_quotes(messages))
    parents = parsed.select("message_id").distinct().join(find_parents(parsed), "message_id", "left")
    reach = cut_lineage(parents.where("message_id IS NOT NULL").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.col("parent_id").isNotNull().cast("long").alias("reply_level"), F.col("parent_id").isNull().alias("settled")))
    settled, rising = reach.where("settled"), reach.where("NOT settled")
    while not rising.isEmpty():  # each pass doubles how far up a message sees; those that see the first message are done
        above = settled.unionByName(rising).select(F.col("message_id").alias("top"), F.col("top").alias("higher"),
                                                   F.col("reply_level").alias("more"), "settled")
        moved = cut_lineage(rising.drop("settled").join(above, "top").select(
            "message_id", "parent_id", F.col("higher").alias("top"), (F.col("reply_level") + F.col("more")).alias("reply_level"), "settled"))
        settled, rising = settled.unionByName(moved.where("settled")), moved.where("NOT settled")
    return (parsed.select("message_id", "role", "text").join(settled.drop("settled"), "message_id", "left")
            .select(F.col("top").alias("conversation_id"), F.coalesce("reply_level", F.lit(0).cast("long")).alias("reply_level"),
                    "message_id", "parent_id", "role", "text"))
