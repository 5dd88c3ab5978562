"""Remove passages that occur more than once in a collection of texts.

A window is a run of ``width`` consecutive words of one text. Every word in a
window whose words also start anywhere else, in the same text or another, is
removed. Windows are judged on the texts as they came in.

Hashing every window of every text would move eight bytes for each word. The
search uses a difference cover instead: a few residues modulo a period such
that any two positions have a common shift to a pair of residues in the cover.
Two equal windows therefore share a shorter window, the anchor, that starts at
a cover position in both texts. Only anchors are exchanged first; the full
windows around anchors that repeat are the candidates, and these are exchanged
in a second round that settles which of them occur twice.

Texts are dealt into chunks by a hash of their content and key. A chunk sends
each distinct hash once and is told which of them others sent too, so a passage that
stands in a third of all texts costs one entry for each chunk, not one for
each text. Hashes have 64 bits; two different windows are taken for equal only
if both their anchors and their own hashes collide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import WHITE_SPACE, Words, covered, starts_of_windows, window_hashes

#: Residues for each period, such that their differences give every value modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}

#: Bytes of text in a chunk; a chunk and its hashes, some 50 times as large, are held by one task.
CHUNK_BYTES = 2 << 20

HASHES = "bucket int, chunk int, hash bigint"
ANSWERS = "chunk int, hash bigint"
RESULT = "id {}, n_words bigint, n_removed bigint, kept_text string"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             width: int = 35) -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_removed and kept_text.

    Words are what ASCII white space separates; kept words are joined by one
    space. A null text has no words and gives an empty kept_text. A repeated
    row counts as another text, so its passages repeat. Rows keep a null id.
    Other columns are not read.
    """
    if width < 1:
        raise ValueError("width must be positive")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // CHUNK_BYTES) + 1
    chunks = texts.withColumn("chunk", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")) \
        .groupBy("chunk")
    anchors = chunks.applyInArrow(lambda key, texts: _send_anchors(key, texts, width, n), HASHES)
    repeated = _answers(anchors).groupBy("chunk")
    windows = chunks.cogroup(repeated).applyInArrow(
        lambda key, texts, answers: _send_windows(key, texts, answers, width, n), HASHES)
    repeated = _answers(windows).groupBy("chunk")
    id_type = texts.schema["id"].dataType.simpleString()
    return (chunks.cogroup(repeated)
            .applyInArrow(lambda texts, answers: _remove(texts, answers, width), RESULT.format(id_type))
            .withColumnRenamed("id", id_col))


def cover_for(width: int) -> tuple[int, np.ndarray]:
    """The period for windows of ``width`` words and its cover as a lookup table.

    The longest period within two thirds of the window: fewer anchors, each
    still long enough to be rare.
    """
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * width)
    return period, np.isin(np.arange(period), COVERS[period])


def _answers(messages: DataFrame) -> DataFrame:
    """Tell each chunk which of the hashes it sent also occur elsewhere."""
    return messages.groupBy("bucket").applyInArrow(_find_repeated, ANSWERS)


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of the anchors and their hashes."""
    period, cover = cover_for(width)
    place = np.arange(len(words)) - np.repeat(words.first[:-1], np.diff(words.first))
    length = width - period + 1
    at = np.flatnonzero(cover[place % period] & starts_of_windows(words.first, length))
    return at, window_hashes(words.hashes, length)[at]


def _candidates(words: Words, width: int, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the windows that contain a repeated anchor."""
    at, hashes = _anchors(words, width)
    seen = np.zeros(len(words) + 1, np.int64)
    seen[at + 1] = _repeated(hashes, answers)
    seen = np.cumsum(seen)
    starts = np.flatnonzero(starts_of_windows(words.first, width))
    starts = starts[seen[starts + cover_for(width)[0]] > seen[starts]]
    return starts, window_hashes(words.hashes, width)[starts]


def _repeated(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Which hashes occur twice in this chunk, or elsewhere by the answers it got."""
    values, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    elsewhere = answers.column("hash").to_numpy().view(np.uint64)
    return ((counts > 1) | np.isin(values, elsewhere))[inverse]


def _send(key: tuple, hashes: np.ndarray, n: int) -> pa.Table:
    """This chunk's distinct hashes, each with its bucket of hash values.

    One row for each hash: their number grows with the text alone, not with
    chunks times buckets.
    """
    values = np.unique(hashes)
    buckets = (values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
    return pa.table({
        "bucket": buckets.astype(np.int32), "chunk": np.full(len(values), key[0].as_py(), np.int32),
        "hash": values.view(np.int64)})


def _send_anchors(key: tuple, texts: pa.Table, width: int, n: int) -> pa.Table:
    return _send(key, _anchors(Words(texts.column("text"), WHITE_SPACE), width)[1], n)


def _send_windows(key: tuple, texts: pa.Table, answers: pa.Table, width: int, n: int) -> pa.Table:
    words = Words(texts.column("text"), WHITE_SPACE)
    return _send(key, _candidates(words, width, answers)[1], n)


def _find_repeated(messages: pa.Table) -> pa.Table:
    """For each chunk, the hashes that another one sent too."""
    _, which, counts = np.unique(messages.column("hash").to_numpy(), return_inverse=True, return_counts=True)
    return messages.select(["chunk", "hash"]).filter(pa.array(counts[which] > 1))


def _remove(texts: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    words = Words(texts.column("text"), WHITE_SPACE)
    # The answers are about windows now; the anchors only chose which to ask about.
    at = np.flatnonzero(starts_of_windows(words.first, width))
    hashes = window_hashes(words.hashes, width)[at]
    gone = covered(at[_repeated(hashes, answers)], width, len(words))
    removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
    return pa.table({"id": texts.column("id"), "n_words": np.diff(words.first),
                     "n_removed": np.diff(removed), "kept_text": words.joined(~gone)})
