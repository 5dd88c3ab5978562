"""Words of Arrow text columns as 64-bit hashes, computed for many texts at once with numpy.

Nothing here makes a Python object for each word, so memory stays at a few
arrays the size of the bytes at hand; callers bound these with ``slices``.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the hashes (golden ratio and the splitmix64 finaliser).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


#: A random-looking 64-bit value for each byte value.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the n + 1 offsets between them (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


#: Most texts that are worked on together.
MAX_ROWS = 1 << 15


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of up to MAX_ROWS rows and about ``size`` bytes of text (one row at least)."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = min(max(start + 1, int(np.searchsorted(ends, before + size, "right"))), start + MAX_ROWS)
        yield batch.slice(start, end - start)
        start = end


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table over byte values that is true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything that ends a word when only ASCII letters, digits and all non-ASCII text count.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: The byte values with A-Z turned to a-z.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


@functools.lru_cache(1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, x)), dtype=np.uint64)
                 for x in (GOLDEN, inverse))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of GOLDEN and of its inverse modulo 2 ** 64."""
    up, down = _power_table(max(1 << 21, 1 << n.bit_length()))
    return up[:n], down[:n]


class Words:
    """The words of a run of texts: where each starts and ends in ``data``, and its hash.

    ``first[i]:first[i + 1]`` are the words of text i. ``fold`` maps byte
    values before hashing, to ignore case for instance; ``data`` keeps the
    bytes as they were.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, separators: np.ndarray,
                 fold: np.ndarray | None = None):
        self.data, offsets = text_bytes(texts)
        self.separators, self.offsets = separators, offsets
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A word also ends where its text does, even if the next begins with a word.
        joined = inside[offsets] & inside[offsets + 1]
        starts[offsets[joined]] = ends[offsets[joined]] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.starts, offsets)
        values = (BYTE_VALUES if fold is None else BYTE_VALUES[fold])[self.data]
        self._sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * powers(len(self.data))[0], out=self._sums[1:])
        self.hashes = self._hash(self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from the start of each word to ``ends``."""
        down = powers(len(self.data) + 1)[1]
        # The sum of value * GOLDEN ** place over these bytes, place 0 at the word's start.
        return mix((self._sums[ends] - self._sums[self.starts]) * down[self.starts]
                   + (ends - self.starts).astype(np.uint64))

    def heads(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, or of all if it has fewer."""
        return self._hash(np.minimum(self.starts + size, self.ends))

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text cut down to the words to keep, with one space between them."""
        lengths = np.diff(self.first)
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        inner = kept_before[:-1] > np.repeat(kept_before[self.first[:-1]], lengths)
        steps = np.zeros(len(self.data) + 1, np.int8)
        # All but the first kept word of a text take the separator before them along.
        steps[(self.starts - inner)[keep]] += 1
        np.subtract.at(steps, self.ends[keep], 1)
        mask = np.cumsum(steps[:-1], dtype=np.int8) > 0
        data = self.data[mask]
        data[self.separators[data]] = 0x20
        offsets = np.concatenate([[0], np.cumsum(mask)])[self.offsets]
        return pa.LargeStringArray.from_buffers(
            len(lengths), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())

    def owners(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive values (runs may cross texts)."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    n, done, out, block, size = len(hashes) - width + 1, 0, None, hashes, 1
    while True:
        if width & size:
            part = block[done:done + n]
            out = part if out is None else mix(out * GOLDEN + part)
            done += size
        if done == width:
            return out
        block = mix(block[:-size] * MIX_1 + block[size:])
        size *= 2


def starts_of_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Which word positions start a run of ``width`` words that stays inside its text."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.arange(len(ends)) + width <= ends


def covered(starts: np.ndarray, width: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any of the runs that begin at ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:-1]) > 0
