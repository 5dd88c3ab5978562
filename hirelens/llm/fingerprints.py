"""Fingerprints and shared passages of texts from closed syncmers, in plain DataFrame operations.

A run of ``WIDTH`` words is a closed syncmer if the smallest of its word
hashes is its first or last. The words of the run alone decide that, so an
edit elsewhere changes none of the choices, and the same passage is marked at
the same places wherever it stands. Fingerprints compare whole texts by a few
of these marks; ``shared_passages`` lines up all of them by place, and so finds
a passage however long the texts around it are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a run.
WIDTH = 5
#: Syncmers kept in a fingerprint: those with the smallest hashes.
SIZE = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def syncmers(text: Column) -> Column:
    """The closed syncmers of a text as an array of (place, hash), place in words from 0.

    Words are what white space separates. A text without a closed syncmer, as
    one of fewer than ``WIDTH`` words, is one run; an empty or null text has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")

    def choose(hashes: Column) -> Column:
        def run(first: Column, place: Column) -> Column:
            rest = [F.get(hashes, place + i) for i in range(1, WIDTH)]
            at_edge = F.least(first, rest[-1]) <= F.least(*rest[:-1])
            return F.when(rest[-1].isNotNull() & at_edge,
                          F.struct(place.alias("place"), F.xxhash64(first, *rest).alias("hash")))
        short = F.struct(F.lit(0).alias("place"), F.xxhash64(hashes).alias("hash"))
        return _let(F.filter(F.transform(hashes, run), lambda s: s.isNotNull()), lambda found: F.when(
            (F.size(found) > 0) | (F.size(hashes) == 0), found).otherwise(F.array(short)))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), choose)


def fingerprint(text: Column) -> Column:
    """The smallest syncmer hashes of a text, eight hexadecimal digits each, in order.

    Equal texts have equal fingerprints; that of an empty or null text is empty.
    """
    names = F.transform(syncmers(text), lambda s: F.substring(F.lpad(F.hex(s["hash"]), 16, "0"), 9, 8))
    return F.array_join(F.slice(F.array_sort(F.array_distinct(names)), 1, SIZE), "")


def likeness(one: Column, other: Column) -> Column:
    """How much two texts have in common by their fingerprints, 0 to 1 (two empty ones: 1).

    The share of the smallest hashes of both texts together that both have, an
    estimate of the Jaccard similarity of their syncmers.
    """
    def parts(fp: Column) -> Column:
        return F.regexp_extract_all(fp, F.lit(".{8}"), F.lit(0))

    def compare(pair: Column) -> Column:
        smallest = F.slice(F.array_sort(F.array_union(pair["a"], pair["b"])), 1, SIZE)
        both = F.array_intersect(pair["a"], pair["b"])
        return F.size(F.array_intersect(smallest, both)) / F.size(smallest)

    return F.when(one == other, F.lit(1.0)).otherwise(
        _let(F.struct(parts(one).alias("a"), parts(other).alias("b")), compare))


def shared_passages(queries: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least: int = 3, gap: int = 10) -> DataFrame:
    """Where texts of ``queries`` and ``docs`` with different ids run alike.

    One row per passage: query_id, doc_id, query_start and doc_start (in words
    from 0), n_words and n_marks. A passage has ``least`` common syncmers or
    more, all as far apart in one text as in the other, with at most ``gap``
    words between two of them. Words in which such a passage is equal are missed
    only at its ends, three at most on each side.

    If a run of words repeats within a text, its first occurrence is lined up
    with the first in the other text, the second with the second and so on, so
    the work grows with the length of a text and not its square. Rows without an
    id and null or empty texts share nothing; repeated rows count once. Other
    columns are not read.
    """
    keys = ["query_id", "query_text", "doc_id", "doc_text", "shift"]
    ours = _marks(queries, id_col, text_col).toDF("query_id", "query_text", "hash", "nth", "place")
    theirs = _marks(docs, id_col, text_col).toDF("doc_id", "doc_text", "hash", "nth", "other")
    hits = ours.join(theirs, ["hash", "nth"]).where("query_id != doc_id").withColumn(
        "shift", F.col("other") - F.col("place"))
    along = Window.partitionBy(*keys).orderBy("place")
    apart = F.col("place") - F.lag("place").over(along) > gap + WIDTH
    passages = hits.withColumn("starts", F.coalesce(apart.cast("int"), F.lit(0))).withColumn(
        "passage", F.sum("starts").over(along)).groupBy(*keys, "passage").agg(
        F.min("place").alias("query_start"), F.max("place").alias("last"), F.count("*").alias("n_marks"))
    return passages.where(F.col("n_marks") >= least).select(
        "query_id", "doc_id", "query_start", (F.col("query_start") + F.col("shift")).alias("doc_start"),
        (F.col("last") - F.col("query_start") + WIDTH).alias("n_words"), "n_marks")


def _marks(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each syncmer of each text: id, a hash of the text, its own hash, the how manieth of its kind, and place."""
    found = rows.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"), F.explode(syncmers(F.col(text_col))).alias("s"))
    return found.groupBy("id", "text", F.col("s.hash").alias("hash")).agg(
        F.array_sort(F.collect_set("s.place")).alias("places")).select(
        "id", "text", "hash", F.posexplode("places").alias("nth", "place"))
