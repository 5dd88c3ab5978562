"""Find stretches of a text that repeat a phrase over and over, and cut them down to one.

A run is a stretch of words with period p (words p apart are equal) that is
as long as it can be. Cut off its last period, and what is left occurs twice,
p words apart, and neither occurrence can be made longer to the left or right:
a maximal pair. The other way round, a maximal pair whose distance is small
against its length spans exactly a run. So runs are read off the maximal pairs
and nothing has to be extended.

Maximal pairs come from the tree of LCP intervals: ranges of the sorted
suffixes that begin with the same words. Going up from the longest common
beginnings, each interval keeps the places of its suffixes in order, with the
class of the word to the left of each. Where two intervals join, places of one
meet their neighbours in the other; a pair of different classes is maximal.
Neighbours are enough, because a phrase that repeats three times or more
cannot also begin anywhere within its first period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import GOLDEN, WHITE_SPACE, Words, covered, slices, window_hashes

RESULT = "id {}, n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, kept_text string"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24,
                         min_repeats: int = 3) -> DataFrame:
    """One row per input row: ``id_col``, n_words, runs and kept_text.

    ``runs`` lists every run of at least ``min_words`` words and
    ``min_repeats`` periods (two or more) by start, then period; words count
    from 0. Its period is the smallest it has. ``kept_text`` lacks the words
    that lie in a run behind its first period; the rest is joined by one space.
    Words are what ASCII white space separates. A null or empty text has no
    words, no runs and an empty ``kept_text``. Repeated rows and null ids stay
    as they are. A text is held whole by one task, with some fifty times its
    size, or 200 times if it has runs. Other columns are not read.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("need min_words >= 1 and min_repeats >= 2")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _collapse(part, min_words, min_repeats)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, RESULT.format(id_type)).withColumnRenamed("id", id_col)


def _collapse(batch: pa.RecordBatch, min_words: int, min_repeats: int) -> pa.RecordBatch:
    words = Words(batch.column("text"), WHITE_SPACE)
    lengths = np.diff(words.first)
    runs = find_runs(words.hashes, words.first, min_words, min_repeats)
    start, length, period = runs.T
    owner = np.searchsorted(words.first, start, "right") - 1
    gone = covered(start + period, length - period, len(words))
    ends = np.searchsorted(owner, np.arange(len(lengths) + 1)).astype(np.int32)
    fields = [pa.array(x) for x in (start - words.first[owner], length, period)]
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(lengths),
         pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type))),
         words.joined(~gone)], ["id", "n_words", "runs", "kept_text"])


def shortest_repeat(min_words: int, min_repeats: int) -> int:
    """The fewest words that occur twice in a run: its length without one period."""
    return min(max(min_words, min_repeats * p) - p for p in range(1, min_words + 1))


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """(start, length, period) of all runs by start, then period.

    ``first[i]:first[i + 1]`` are the words of text i; runs stay inside a text.
    """
    shortest = shortest_repeat(min_words, min_repeats)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Only texts that have some words twice can have a run; most have not.
    at = np.flatnonzero(text[shortest - 1:] == text[:max(0, len(text) - shortest + 1)])
    windows = window_hashes(words, shortest)[at] + text[at].astype(np.uint64) * GOLDEN
    order = np.argsort(windows)
    twice = np.zeros(len(first) - 1, bool)
    twice[text[at[order[1:][windows[order[1:]] == windows[order[:-1]]]]]] = True
    places = np.flatnonzero(twice[text])
    if not len(places):
        return np.zeros((0, 3), np.int64)
    runs = _runs(text[places], words[places], shortest, min_words, min_repeats)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def _runs(text: np.ndarray, words: np.ndarray, shortest: int, min_words: int, min_repeats: int) -> np.ndarray:
    # Words of different texts differ, so nothing matches across texts.
    order = np.lexsort((words, text))
    changed = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    names = np.empty(len(words), np.int32)
    names[order] = np.append(0, np.cumsum(changed))
    suffixes, common = _sorted_suffixes(names)
    # The word to the left; the first of a text has one of its own.
    left = np.append(-1, names[:-1])
    left[np.flatnonzero(np.append(True, text[1:] != text[:-1]))] = -1
    left = left.tolist()

    found: dict[tuple[int, int], int] = {}
    joins = np.flatnonzero(common >= shortest)
    joins = joins[np.argsort(-common[joins], kind="stable")]
    places = {}  # the places of an interval's suffixes in order, by its lowest and its highest rank
    for rank, length in zip(joins.tolist(), common[joins].tolist(), strict=True):
        # The interval that ends with this suffix joins the one that begins with the next.
        low, a = places.pop(rank, None) or (rank, [int(suffixes[rank])])
        high, b = places.pop(rank + 1, None) or (rank + 1, [int(suffixes[rank + 1])])
        places.pop(low, None), places.pop(high, None)
        few, many = (a, b) if len(a) < len(b) else (b, a)
        for x in few:
            i = bisect_left(many, x)
            for y in many[max(i - 1, 0):i + 1]:
                period = abs(x - y)
                if left[x] != left[y] and length + period >= max(min_words, min_repeats * period):
                    span = min(x, y), length + period
                    found[span] = min(period, found.get(span, period))
        # In a run each place comes behind all others, so this moves little.
        for x in few:
            insort(many, x)
        places[low], places[high] = (high, many), (low, many)
    runs = np.array([(*span, period) for span, period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _sorted_suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the sorted suffixes start, and how many words each has in common with the next."""
    n = len(names)
    ranks, size = [names], 1
    while True:
        # Ranks by twice as many words; beyond the end comes before everything.
        behind = np.zeros(n, np.int64)
        behind[:max(0, n - size)] = ranks[-1][size:].astype(np.int64) + 1
        pairs = ranks[-1].astype(np.int64) << 32 | behind
        order = np.argsort(pairs, kind="stable")
        new = np.empty(n, np.int32)
        new[order] = np.append(0, np.cumsum(pairs[order][1:] != pairs[order][:-1]))
        size *= 2
        if new[order[-1]] == n - 1:
            break
        ranks.append(new)
    common = np.zeros(max(0, n - 1), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = order[:-1] + common, order[1:] + common
        inside = np.maximum(a, b) < n
        same = inside.copy()
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        common += same.astype(np.int64) << k
    return order, common
