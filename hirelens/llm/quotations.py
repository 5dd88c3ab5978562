"""Turn messages that quote each other into conversations without the quotes.

A line that begins with ``>`` quotes another message, one level for each sign.
Each quoted line is looked up by a hash of its text, less case and spacing,
among the lines that messages of the same scope (a list or thread) wrote
themselves. The first message that wrote a line is its source. A message
replies to the source of its outermost quotes; chains of replies make the
conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

#: The quote signs at the start of a line, with or without spaces between them.
SIGNS = r"^(?:\x20*>)+"


def link_quotations(messages: DataFrame, scope_col: str, order_col: str, text_col: str = "text") -> DataFrame:
    """One row per input row: scope, order, parent, root, depth and ``body``.

    ``order_col`` is a message's number in its scope; a message only replies to
    a lower one. ``parent`` is the number of the message it replies to or null,
    ``root`` that of the first in its conversation and ``depth`` the replies
    between. Sorted by scope, root and order, each conversation reads in reply
    order. ``body`` is the text without the quoted lines that have a source, and
    the blank ones among them; other lines that begin with ``>`` are the
    message's own and stay (null: empty). Of several sources the one with most quoted characters counts, then the latest. Rows
    that share scope and order are one message; a row without either quotes
    nothing and is its own root. Other columns are not read.
    """
    rows = messages.select(F.col(scope_col).alias("scope"), F.col(order_col).alias("order"),
                           F.coalesce(text_col, F.lit("")).alias("text"))
    path = scratch_path(messages.sparkSession, "quotes")
    _parents(rows).write.parquet(path)
    parents = messages.sparkSession.read.parquet(path)
    places = _places(parents.drop("quoted")).join(parents.select("scope", "order", "quoted"), ["scope", "order"])
    body = F.array_join(F.filter(F.split("text", "\r?\n"), lambda x, i: F.col("quoted").isNull() | ~(
        F.array_contains("quoted", i) | x.rlike(SIGNS + r"\s*$"))), "\n")
    return rows.join(places, ["scope", "order"], "left").select(
        F.col("scope").alias(scope_col), F.col("order").alias(order_col), "parent",
        F.coalesce("root", "order").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.btrim(body, F.lit(" \t\r\n")).alias("body"))


def _parents(rows: DataFrame) -> DataFrame:
    """(scope, order, parent, quoted) for each message that quotes an earlier one; ``quoted`` has its quoted lines' numbers."""
    lines = rows.where("scope is not null and order is not null").select(
        "scope", "order", F.posexplode(F.split("text", "\r?\n")).alias("at", "line"))
    content = F.lower(F.btrim(F.regexp_replace(F.regexp_replace("line", SIGNS, ""), r"\s+", " ")))
    lines = lines.select("scope", "order", "at", F.length(F.regexp_replace(F.regexp_extract("line", SIGNS, 0), " ", ""))
                         .alias("level"), content.alias("content")).where("content != ''").select(
        "scope", "order", "at", "level", F.length("content").alias("size"), F.md5("content").alias("passage"))
    # One source for each line, however many messages repeat it.
    sources = lines.where("level = 0").groupBy("scope", "passage").agg(F.min("order").alias("source"))
    found = (lines.where("level > 0").join(sources, ["scope", "passage"]).where("source < order")
             .groupBy("scope", "order", "source").agg(F.min("level").alias("level"), F.sum("size").alias("size"), F.collect_set("at").alias("quoted")))
    return found.groupBy("scope", "order").agg(
        F.min_by("source", F.struct("level", -F.col("size"), -F.col("source"))).alias("parent"),
        F.flatten(F.collect_list("quoted")).alias("quoted"))


def _places(parents: DataFrame) -> DataFrame:
    """(scope, order, parent, root, depth): each round doubles how far up a message looks.

    Messages that have found the first of their conversation take no part in later rounds.
    """
    spark, paths = parents.sparkSession, []
    state = parents.select("*", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("found"))
    while True:
        paths.append(scratch_path(spark, "quotations"))
        state.write.parquet(paths[-1])
        found = spark.read.parquet(*paths).where("found")
        seeking = spark.read.parquet(paths[-1]).where("not found")
        if seeking.isEmpty():
            return found.drop("found")
        up = found.unionByName(seeking).select(
            "scope", F.col("order").alias("root"), F.col("root").alias("up"), F.col("depth").alias("more"),
            F.col("found").alias("ends"))
        # A message without a row quotes nothing: it is the first of its conversation.
        state = seeking.drop("found").join(up, ["scope", "root"], "left").select(
            "scope", "order", "parent", F.coalesce("up", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("found"))
