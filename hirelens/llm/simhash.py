"""Group texts whose SimHash fingerprints differ in few bits, found by Golay-code fuzzy hashing.

A fingerprint has 64 bits; a bit is set if most shingles of the text have it
set in their hash. To find all fingerprints within four bits of each other
without comparing every pair, each is cut into three segments, and segments are
decoded to the Golay codewords around them. Four changed bits leave either two
segments with at most one change each, or one unchanged and two with two
changes. Two segments with one change each share the pair of codewords of one
segment of each fingerprint; two changes in a segment still leave a codeword
near both. So some 45 keys for each fingerprint bring all such pairs together.

Equal fingerprints are one throughout. Where many different ones share a key,
they are linked by a search that drops what it has reached, so a dense group
costs as many links as it has members, not all pairs. A key needs eight bytes
for each different fingerprint that has it, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .golay import nearby
from .wordhash import LOWER, WHITE_SPACE, slices, text_bytes

#: Seed of the shingle hashes.
SEED = 42
#: Where the segments of a fingerprint start, and their number of bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints that differ in this many bits or fewer are linked; the keys are made for it.
DISTANCE = 4
#: Keys that one task compares, and shingles whose bits are added up at once.
BIN_KEYS, BLOCK = 1 << 20, 1 << 18
#: Groups up to this size are compared pair by pair.
SMALL = 16


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4) -> DataFrame:
    """One row per input row: ``id_col``, fingerprint (bigint) and component_id.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints. Words are what ASCII white space separates, with A-Z in lower
    case; a text of fewer than ``width`` words is one shingle. A text without
    words (or null) has fingerprint 0, which is linked like any other. Repeated
    rows stay. A row with a null id takes part in its group; a group of nothing
    else has a null ``component_id``. A text is held whole by one task, with
    some twenty times its size. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "simhash")
    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(_signer(width), f"id {id_type}, fingerprint bigint").write.parquet(path)
    signed = spark.read.parquet(path)

    prints = signed.groupBy("fingerprint").agg(F.min("id").alias("id"))
    roots = connected_components(_links(prints.select("fingerprint"))).withColumnRenamed("node", "fingerprint")
    prints = prints.join(roots, "fingerprint", "left").select(
        "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root"))
    groups = prints.groupBy("root").agg(F.min("id").alias("component_id"))
    return signed.join(prints.drop("id").join(groups, "root"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def _signer(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(fingerprints(part.column("text"), width).view(np.int64))],
                    ["id", "fingerprint"])
    return run


def _single_spaced(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case with one space between words, where words start and end, and each text's first word."""
    data, offsets = text_bytes(texts)
    inside = ~WHITE_SPACE[data]
    before, after = np.append(False, inside)[:-1], np.append(inside, False)[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    first = np.searchsorted(starts, offsets)
    # One separator stays behind each word.
    keep = inside | before
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    data = np.where(inside, LOWER[data], np.uint8(0x20))[keep]
    spaced = np.flatnonzero((inside & ~before)[keep])
    return data.tobytes(), spaced, spaced + lengths, first


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The 64-bit fingerprint of each text."""
    data, starts, ends, first = _single_spaced(texts)
    n_words = np.diff(first)
    n = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    owner = np.repeat(np.arange(len(n)), n)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + first[owner]
    last = np.minimum(begin + width, first[owner + 1]) - 1
    sums = np.zeros((len(n), 64), np.int64)
    for i in range(0, len(owner), BLOCK):
        of = owner[i:i + BLOCK]
        spans = zip(starts[begin[i:i + BLOCK]].tolist(), ends[last[i:i + BLOCK]].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans), "<u8", len(of))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        sums[of[at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * sums > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """One row of keys for each fingerprint, -1 where it has fewer; any two within four bits share one."""
    parts = [(prints >> np.uint64(start)).astype(np.int64) & ((1 << size) - 1) for start, size in SEGMENTS]
    codes = [nearby(p) for p in parts]
    keys = []
    for i in range(3):
        j = (i + 1) % 3
        for kind, a, b in ((i, codes[i][:, :1], codes[j]), (i, codes[i][:, 1:], codes[j][:, :1]),
                           (3 + i, parts[i][:, None], codes[j])):
            keys.append(np.where((a < 0) | (b < 0), -1, kind << 40 | a << 12 | b))
    return np.concatenate(keys, axis=1)


def _links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within reach of each other."""
    n_bins = int(prints.count() * 45 // BIN_KEYS) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 1 << 14):
                part = values[i:i + (1 << 14)]
                keys = fuzzy_keys(part.view(np.uint64))
                used = keys >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[used]), pa.array(np.repeat(part, used.sum(axis=1)))], ["key", "fingerprint"])

    keys = prints.mapInArrow(send, "key bigint, fingerprint bigint")
    return (keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(n_bins)).alias("bin"))
            .applyInArrow(_compare, "a bigint, b bigint").distinct())


def _compare(table: pa.Table) -> pa.Table:
    keys, prints = (table.column(c).to_numpy() for c in ("key", "fingerprint"))
    order = np.argsort(keys)
    keys, prints = keys[order], prints[order].view(np.uint64)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    few = np.repeat(sizes <= SMALL, sizes)
    pairs = [np.zeros((0, 2), np.uint64)]
    for step in range(1, SMALL):
        a, b = prints[:-step], prints[step:]
        near = few[step:] & (keys[:-step] == keys[step:]) & (np.bitwise_count(a ^ b) <= DISTANCE)
        pairs.append(np.stack([a[near], b[near]], axis=1))
    for i in np.flatnonzero(sizes > SMALL):
        pairs += _reach(prints[starts[i]:starts[i] + sizes[i]])
    a, b = np.unique(np.sort(np.concatenate(pairs), axis=1), axis=0).view(np.int64).T
    return pa.table({"a": a, "b": b})


def _reach(rest: np.ndarray) -> Iterator[np.ndarray]:
    """Links that join the members of one large group; each member is reached once."""
    while len(rest):
        found, rest = [rest[:1]], rest[1:]
        while found:
            for x in found.pop():
                near = np.bitwise_count(rest ^ x) <= DISTANCE
                if near.any():
                    found.append(rest[near])
                    yield np.stack([np.full(len(found[-1]), x), found[-1]], axis=1)
                    rest = rest[~near]
