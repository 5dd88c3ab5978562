"""Find benchmark passages in training texts with an FM-index over each shard of the texts.

Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z
in lower case. The phrases to look for are all runs of ``width`` words of a
benchmark item, or the whole item if it is shorter. A task indexes its texts
shard by shard. Each distinct phrase is searched backwards in the index, its
occurrences are located through sampled positions, and overlapping ones merge
into the spans to remove.

Words that no phrase contains are all one symbol, which ends a run. Benchmark
items go to the tasks in blocks of about ``BLOCK_BYTES`` of text, one pass over
the texts for each block. What a pass finds is written before the next one, so
tasks never hold more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .fm_index import FMIndex
from .wordhash import LOWER, PUNCTUATION, Words, covered, slices

#: Bytes of benchmark text whose phrases are sent to every task at once.
BLOCK_BYTES = 8 << 20
#: Words indexed together; longer texts continue in the next shard.
SHARD_WORDS = 1 << 20

RESULT = "id {}, text string, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>"


class Phrases:
    """The distinct phrases of some benchmark items, as symbols of their vocabulary."""

    def __init__(self, items: pa.Table, width: int):
        words = Words(items.column("text"), PUNCTUATION, LOWER)
        lengths = np.diff(words.first)
        self.width = width
        self.names = items.column("item").to_pylist()
        self.vocabulary = np.unique(words.hashes)
        symbols = np.append(np.searchsorted(self.vocabulary, words.hashes) + 1, np.zeros(width, np.int64))
        item = np.repeat(np.arange(len(lengths)), np.maximum(lengths - width + 1, lengths > 0))
        place = np.arange(len(item)) - np.searchsorted(item, item)
        size = np.minimum(lengths[item], width)
        table = symbols[(words.first[item] + place)[:, None] + np.arange(width)]
        table[np.arange(width) >= size[:, None]] = 0
        self.symbols, phrase = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.symbols > 0).sum(axis=1)
        pairs = np.unique(np.stack([phrase.ravel(), item], axis=1), axis=0)
        self.items = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(self.symbols) + 1))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase, position of its first word)."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
        # A 0 after each text keeps phrases from running into the next one.
        places = np.insert(np.arange(len(words)), words.first[1:], 0)
        symbols = np.insert(symbols, words.first[1:], 0)
        keep = (symbols > 0) | (np.append(0, symbols[:-1]) > 0)
        places, symbols = places[keep], symbols[keep]
        found = []
        for start in range(0, len(symbols), SHARD_WORDS):
            # Shards overlap by a phrase less one word, so none is cut in two.
            shard = symbols[start:start + SHARD_WORDS + self.width - 1]
            index = FMIndex(shard, len(self.vocabulary))
            low, high = index.search(self.symbols, self.lengths)
            counts = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(counts)), counts)
            rows = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
            found.append((phrase, places[start + index.locate(rows)]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", width: int = 13) -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_hit, spans and items.

    ``spans`` are the disjoint word ranges [start, end) that benchmark phrases
    cover, n_hit their total length, and ``items`` the ids of the items with a
    phrase in the text, sorted as strings. Null texts and items have no words;
    items without words match nothing; rows that share an item id count as one
    item, and one without an id counts for the spans only. Repeated rows each get
    their result. Other columns are not read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")
                             ).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = RESULT.format(id_type)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "*", F.lit(0).cast("bigint").alias("n_words"),
        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block)
        phrases = spark.sparkContext.broadcast(Phrases(part.toArrow(), width))
        last = block == n_blocks - 1
        found = found.mapInArrow(_finder(phrases, last), schema)
        if not last:
            path = scratch_path(spark, "contamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
            phrases.unpersist()
    return found.select(
        F.col("id").alias(id_col), "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        "spans", "items")


def _finder(phrases, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_WORDS * 4):
                yield _find(part, phrases.value, last)
    return run


def _find(batch: pa.RecordBatch, phrases: Phrases, last: bool) -> pa.RecordBatch:
    """Add the occurrences of these phrases to the spans and items found so far."""
    words = Words(batch.column("text"), PUNCTUATION, LOWER)
    phrase, at = phrases.find(words) if len(phrases.vocabulary) else (np.zeros(0, np.int64),) * 2
    hit = covered(at, phrases.lengths[phrase], len(words)) if len(at) else np.zeros(len(words), bool)
    first, rows = words.first, batch.num_rows
    spans, items = batch.column("spans"), batch.column("items")
    if len(spans.flatten()):
        flat = spans.flatten()
        row = np.repeat(np.arange(rows), np.diff(spans.offsets.to_numpy()))
        start, end = (flat.field(x).to_numpy() + first[row] for x in ("start", "end"))
        hit |= covered(start, end - start, len(words))
    names: list[set[str | None]] = [set(x) for x in items.to_pylist()]
    owner = np.searchsorted(first, at, "right") - 1
    for row, k in np.unique(np.stack([owner, phrase], axis=1), axis=0):
        names[row].update(phrases.names[i] for i in phrases.items[phrases.first_item[k]:phrases.first_item[k + 1]])
    # Runs of hit words, cut where a text ends.
    edges = np.zeros(len(words) + 1, bool)
    edges[first] = True
    padded = np.concatenate([[False], hit, [False]])
    starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edges[:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | edges[1:])) + 1
    row = np.searchsorted(first, starts, "right") - 1
    spans = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(starts - first[row]), pa.array(ends - first[row])], ["start", "end"]))
    text = pa.nulls(rows, pa.string()) if last else batch.column("text")
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), text, pa.array(np.diff(first)), spans,
         pa.array([sorted(x - {None}) for x in names], pa.list_(pa.string()))],
        ["id", "text", "n_words", "spans", "items"])
