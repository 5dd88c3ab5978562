"""Group texts that are nearly the same by weighted MinHash.

A text is the set of its five-word shingles, each weighing its count in the
text times its inverse document frequency over all texts. Consistent weighted
samples, cut into bands, propose pairs: texts with an equal band share a bucket.
Within a bucket the Jaccard similarity itself decides: texts are linked if they
reach the threshold with these weights, or with all shingles weighing the same.
The second keeps copies together whose few edits weigh much beside a passage
that very many texts have. Groups are the connected components of the links, so
texts that only meet by chance never bring others together.

Equal texts are one text throughout, so a third of all rows may be copies of
one page. Buckets with the same texts are compared once. A bucket of many
different texts is cut into blocks, and each pair of blocks is compared on its
own; a comparison skips texts that are already linked through others, and
returns the few links that join its groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .shingles import Sampler, Shingles, shingle_weights
from .wordhash import GOLDEN, mix, slices

#: Samples in a band and bands in all: texts of similarity 0.8 meet in one of them 998 times in 1000.
BAND_ROWS, N_BANDS = 3, 9
#: Bytes of text in one block of a bucket.
BLOCK_BYTES = 8 << 20


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per input row: ``id_col``, group_id and n_texts.

    ``group_id`` is the smallest id in the group and ``n_texts`` its number of
    different texts. A text without words (or null) is like no other: its row
    has its own id and 0 texts. A text of fewer than ``width`` words, but not
    none, is one shingle. Rows with a null id take part in their group; only a
    group of nothing else has a null ``group_id``. Equal texts are told by a
    64-bit hash. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    weights = spark.sparkContext.broadcast(shingle_weights(rows, width))
    id_type = rows.schema["id"].dataType.simpleString()
    path = scratch_path(spark, "near-duplicates")
    (rows.mapInArrow(_signer(weights, width), f"id {id_type}, key bigint, size bigint, bands array<bigint>")
     .write.parquet(path))
    signed = spark.read.parquet(path)

    # Of equal texts, the one with the smallest id stands for all.
    texts = signed.where("size > 0").groupBy("key").agg(
        F.min("id").alias("id"), F.max("size").alias("size"), F.max("bands").alias("bands"))
    links = _links(rows, _buckets(texts), weights, width, threshold)
    groups = connected_components(links)

    keys = texts.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "key", "id", F.coalesce("root", "key").alias("root"))
    of_group = keys.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("n_texts"))
    of_key = keys.drop("id").join(of_group, "root").drop("root")
    return signed.select("id", F.when(F.col("size") > 0, F.col("key")).alias("key")).join(of_key, "key", "left").select(
        F.col("id").alias(id_col), F.when(F.col("n_texts").isNull(), F.col("id")).otherwise(F.col("group_id"))
        .alias("group_id"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"))


def _signer(weights, width: int):
    """A pass that gives each text its bands; size is 0 for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(BAND_ROWS * N_BANDS)
        for batch in batches:
            for part in slices(batch, "text"):
                shingles = Shingles.of(part.column("text"), width)
                has_words = np.diff(shingles.first) > 0
                bands = np.zeros((0, N_BANDS), np.uint64)
                if has_words.any():
                    samples = sampler.samples(shingles, shingles.counts * weights.value[shingles.slots()])
                    bands = np.broadcast_to(np.arange(N_BANDS, dtype=np.uint64), (len(samples), N_BANDS))
                    for k in range(BAND_ROWS):
                        bands = mix(bands * GOLDEN + samples[:, k::BAND_ROWS])
                ends = np.append(0, np.cumsum(has_words * N_BANDS)).astype(np.int32)
                size = pc.binary_length(part.column("text")).fill_null(0).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("key"), pa.array(size * has_words, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64)))],
                    ["id", "key", "size", "bands"])
    return run


def _buckets(texts: DataFrame) -> DataFrame:
    """(band, id, key, size, total) for each text of a bucket; ``total`` is the bucket's size in bytes."""
    bands = texts.select("id", "key", "size", F.explode("bands").alias("band"))
    buckets = bands.groupBy("band").agg(F.count("*").alias("n"), F.sum("size").alias("total"),
                                        F.bit_xor(F.xxhash64("key")).alias("members")).where("n > 1")
    # Copies share most of their bands: one bucket stands for all with the same texts.
    once = buckets.groupBy("n", "total", "members").agg(F.min("band").alias("band"))
    return bands.join(once.select("band", "total"), "band")


def _links(rows: DataFrame, members: DataFrame, weights, width: int, threshold: float) -> DataFrame:
    """Links (a, b) between texts of a bucket that join all groups of similar ones."""
    n_blocks = F.floor(F.col("total") / BLOCK_BYTES).cast("int") + 1
    # A member goes to the cells (i, j), i <= j, that its own block is part of.
    cells = F.when(F.col("n") == 1, F.array("band")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda k: F.xxhash64("band", F.least(k, "block"), F.greatest(k, "block"))))
    placed = members.withColumn("n", n_blocks).withColumn(
        "block", F.pmod(F.xxhash64("key", F.lit(1)), F.col("n")).cast("int")).select(
        "id", "key", "size", F.explode(cells).alias("cell"))
    n_bins = int((placed.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES) + 1
    placed = placed.select(F.col("id").alias("keep"), "key", "cell",
                           F.pmod("cell", F.lit(n_bins)).cast("int").alias("bin"))
    texts = rows.join(placed, "key").where("id <=> keep").select("bin", "cell", "key", "text")
    return texts.groupBy("bin").applyInArrow(
        lambda table: _compare_cells(table, weights.value, width, threshold), "a bigint, b bigint")


def _compare_cells(table: pa.Table, weights: np.ndarray, width: int, threshold: float) -> pa.Table:
    table = table.combine_chunks().sort_by("cell")
    cell, key = (table.column(x).to_numpy() for x in ("cell", "key"))
    starts, texts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), table.column("text").combine_chunks()
    links = []
    for start, end in zip(starts, [*starts[1:], len(cell)], strict=True):
        # A repeated row is there twice; once is enough.
        _, rows = np.unique(key[start:end], return_index=True)
        shingles = Shingles.of(texts.take(pa.array(start + rows)), width)
        links += [(key[start + rows[i]], key[start + rows[j]])
                  for i, j in similar_texts(shingles, shingles.counts * weights[shingles.slots()], threshold)]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def similar_texts(shingles: Shingles, weights: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that connect all texts linked by similarity, without closing circles.

    Two texts are similar if their shingles are, by weight or by number. Each
    text is compared with those that are not yet in its group.
    """
    threshold -= 1e-6
    first, n = shingles.first, len(shingles.first) - 1
    _, names = np.unique(shingles.hashes, return_inverse=True)
    total, number = np.add.reduceat(weights, first[:-1], dtype=np.float64), np.diff(first)
    group, links = np.arange(n), []
    own = np.zeros(len(names) and names.max() + 1, np.float32)
    for i in range(n):
        here = slice(first[i], first[i + 1])
        # The similarity is at most the ratio of the totals.
        near = [np.minimum(x, x[i]) >= threshold * np.maximum(x, x[i]) for x in (total, number)]
        others = np.flatnonzero((group != group[i]) & (near[0] | near[1]))
        if not len(others):
            continue
        own[names[here]] = weights[here]
        lengths = first[others + 1] - first[others]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(first[others] - ends + lengths, lengths)
        mine = own[names[at]]
        weight = np.add.reduceat(np.minimum(mine, weights[at]), ends - lengths, dtype=np.float64)
        common = np.add.reduceat(mine > 0, ends - lengths, dtype=np.int64)
        own[names[here]] = 0
        for j in others[(weight >= threshold * (total[others] + total[i] - weight))
                        | (common >= threshold * (number[others] + number[i] - common))]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links
