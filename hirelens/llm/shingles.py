"""Texts as weighted sets of word shingles, and samples of them that agree as the sets do."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .wordhash import GOLDEN, WHITE_SPACE, Words, mix, slices, starts_of_windows, window_hashes

#: Shingles are counted by this many bits of their hash, so the table of counts has a fixed size.
SLOT_BITS = 20
#: This share of all texts is added to each count: only shingles about as common weigh less.
COMMON = 0.1
#: Counts travel in pieces of this many slots.
PIECE = 1 << 14
#: Entries in the pool of random values that samples draw from.
POOL_BITS = 16


@dataclass
class Shingles:
    """The distinct shingles of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """All runs of ``width`` words; a text of fewer words, but not none, is one shingle."""
        parts = [cls._of(part.column("text"), width)
                 for part in slices(pa.record_batch([texts], names=["text"]), "text")]
        ends = np.cumsum([0] + [len(p.hashes) for p in parts])
        return cls(np.concatenate([np.zeros(1, np.int64), *[p.first[1:] + n for p, n in zip(parts, ends)]]),
                   *(np.concatenate([np.zeros(0, t), *[getattr(p, x) for p in parts]])
                     for x, t in (("hashes", np.uint64), ("counts", np.int64))))

    @classmethod
    def _of(cls, texts: pa.Array, width: int) -> Shingles:
        words = Words(texts, WHITE_SPACE)
        lengths = np.diff(words.first)
        at = np.flatnonzero(starts_of_windows(words.first, width))
        hashes, owner = [window_hashes(words.hashes, width)[at]], [np.searchsorted(words.first, at, "right") - 1]
        for short in range(1, width):
            rows = np.flatnonzero(lengths == short)
            if len(rows):
                hashes.append(window_hashes(words.hashes, short)[words.first[rows]])
                owner.append(rows)
        # 48 bits tell the shingles of one text apart; the text's number is above them.
        keys = np.sort(np.concatenate(owner).astype(np.uint64) << np.uint64(48)
                       | np.concatenate(hashes) >> np.uint64(16))
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        owner = (keys[starts] >> np.uint64(48)).astype(np.int64)
        return cls(np.searchsorted(owner, np.arange(len(lengths) + 1)),
                   keys[starts] & np.uint64((1 << 48) - 1), np.diff(np.append(starts, len(keys))))

    def slots(self) -> np.ndarray:
        return (self.hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def shingle_weights(texts: DataFrame, width: int) -> np.ndarray:
    """The weight of each shingle slot by how many of all texts have it (inverse document frequency).

    Slots make the counts a table of fixed size for any input. A shingle that
    shares a slot with others counts their texts too, which adds the same
    small share of all texts to nearly every count.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, n = np.zeros(1 << SLOT_BITS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                shingles = Shingles.of(part.column("text"), width)
                counts += np.bincount(shingles.slots(), minlength=len(counts))
                n += int((np.diff(shingles.first) > 0).sum())
        if n:
            pieces = [counts[i:i + PIECE].tobytes() for i in range(0, len(counts), PIECE)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(-1, len(pieces)), pa.int32()),
                 pa.array([np.int64(n).tobytes(), *pieces], pa.binary())], ["piece", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in rows.column("counts").to_pylist())
        return pa.table({"piece": rows.column("piece")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "piece int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect()
    found = {r.piece: np.frombuffer(r.counts, np.int64) for r in rows}
    n = int(found.pop(-1, np.ones(1))[0])
    counts = np.concatenate([found[i] for i in sorted(found)] or [np.zeros(1 << SLOT_BITS)])
    return np.log1p(n / (counts + COMMON * n)).astype(np.float32)


class Sampler:
    """Improved consistent weighted sampling: two sets agree on a sample with
    the probability of their weighted Jaccard similarity.

    The gamma and uniform values belong to a shingle and a sample; they come
    from a fixed pool that a hash of both points into.
    """

    def __init__(self, n_samples: int):
        rng = np.random.default_rng(0)
        gamma = rng.gamma(2, 1, (2, 1 << POOL_BITS))
        self.r, self.log_c = gamma[0].astype(np.float32), np.log(gamma[1]).astype(np.float32)
        self.inverse_r = (1 / gamma[0]).astype(np.float32)
        self.shift = rng.random(1 << POOL_BITS, np.float32)
        self.keys = mix(np.arange(1, n_samples + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)

    def samples(self, shingles: Shingles, weights: np.ndarray) -> np.ndarray:
        """One row of 32-bit samples for each text that has shingles."""
        first = shingles.first[:-1][np.diff(shingles.first) > 0]
        log_weight = np.log(weights, dtype=np.float32)
        out = np.zeros((len(first), len(self.keys)), np.uint64)
        for k, key in enumerate(self.keys):
            drawn = shingles.hashes * key
            at = (drawn >> np.uint64(64 - POOL_BITS)).astype(np.int32)
            shift = self.shift[at]
            step = np.floor(log_weight * self.inverse_r[at] + shift)
            # The smallest value wins; 99 keeps it positive, so its bits sort as it does.
            value = np.maximum(self.log_c[at] - self.r[at] * (step - shift + 1) + np.float32(99), 0)
            name = (drawn ^ (drawn >> np.uint64(29))) + step.astype(np.int64).astype(np.uint64) * GOLDEN
            name = name & np.uint64(0xFFFFFFFF)
            out[:, k] = np.minimum.reduceat(value.view(np.uint32).astype(np.uint64) << np.uint64(32) | name, first)
        return out & np.uint64(0xFFFFFFFF)
