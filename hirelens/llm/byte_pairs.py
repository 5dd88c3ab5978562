"""Byte-level BPE encoding and decoding of whole texts.

The merges of a vocabulary become a finite-state transducer that reads one
byte at a time and emits tokens as soon as no later byte can change them. Two
facts make its states finite. A sequence of tokens is the encoding of its
bytes exactly if each pair of neighbours is, so the last token of every prefix
is determined by the token before it. And a boundary is still open only while
the bytes after it begin some token, which bounds the lookahead by the longest
token. States are built when a text first needs them and kept for the next.
"""

from __future__ import annotations

import base64
import codecs
import gc
import marshal
import re
from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the vocabulary's texts are cut into before encoding; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the pattern above understands it.
SPACE = r"\t-\r \x85\xa0  -     　"
#: No match of the pattern reaches over the ends of these parts, which are quicker to find.
PARTS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Remembered parts and states are dropped when there are so many, to bound memory.
MAX_PARTS, MAX_STATES = 250_000, 250_000


#: What the transducer knows between two bytes. First the last settled token, or
#: None where it no longer matters. Then the boundaries that the text to come may
#: still use: the bytes since each, and the tokens that lead to it from the settled
#: one. The last boundary is the place reached, if a token ends there.
State = tuple[int | None, tuple[tuple[bytes, tuple[int, ...]], ...]]


def _pack(state: State) -> bytes:
    """A state as bytes, which take a fraction of the memory; equal states give equal bytes."""
    # Later versions of the format depend on how often a value is in use elsewhere.
    return marshal.dumps(state, 2)


class BytePairs:
    """A vocabulary of byte strings and their ranks; the rank is the token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._reset()

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    def __setstate__(self, state: dict) -> None:
        self.__init__(state["ranks"])

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def _reset(self) -> None:
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.prefixes = {token[:k] for token in self.ranks for k in range(1, len(token))}
        self.halves: dict[bytes, list[bytes]] = {}
        self.parts: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall
        self.states: list[bytes] = []
        #: 256 times the number of each state.
        self.numbers: dict[bytes, int] = {}
        #: From 256 times a state's number plus the next byte: 256 times the next state's number, after the
        #: tokens settled if there are any.
        self.moves: dict[int, int | tuple[tuple[int, ...], int]] = {}
        self.pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = _pack((None, ((b"", ()),)))
        self.states[:] = [start]
        self.numbers = {start: 0}
        self.moves.clear()
        self.pairs.clear()

    def merge(self, text: bytes, n: int = 1) -> list[bytes]:
        """Encode by the definition: merge the neighbours of lowest rank, while any, down to n parts."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > n:
            ranks = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best > len(self.ranks):
                break
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes the token; one for a byte, more if merges never make it."""
        if token not in self.halves:
            self.halves[token] = self.merge(token, 2)
        return self.halves[token]

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether merging ``left + right`` ends in these two tokens.

        Undoes the merges next to the boundary from the last to the first. At
        each step the parts that touch it must not merge before one of them
        grows; of equal ranks, the leftmost merges first.
        """
        none = len(self.ranks) + 1
        left_grows = right_grows = none
        while True:
            rank = self.ranks.get(left + right, none)
            if rank < left_grows and rank <= right_grows and rank != none:
                return False
            if len(left) == len(right) == 1:
                return True
            if len(right) == 1 or len(left) > 1 and self.ranks[left] > self.ranks[right]:
                left_grows, left = self.ranks[left], self._halves(left)[-1]
            else:
                right_grows, right = self.ranks[right], self._halves(right)[0]

    def _ends_with(self, before: int | None, token: int) -> bool:
        """Whether a text whose last token is ``before`` can go on with this one."""
        pair = token if before is None else (before + 1 << 32) + token
        if pair not in self.pairs:
            text = self.tokens[token]
            self.pairs[pair] = len(self._halves(text)) <= 2 and (
                before is None or self._follows(self.tokens[before], text))
        return self.pairs[pair]

    def _advance(self, move: int) -> int | tuple[tuple[int, ...], int]:
        settled_last, still_open = marshal.loads(self.states[move >> 8])
        last, reached, boundaries = bytes([move & 255]), None, []
        for since, path in still_open:
            since += last
            if since in self.prefixes:
                boundaries.append((since, path))
            if reached is None and since in self.ranks:
                token = self.ranks[since]
                if self._ends_with(path[-1] if path else settled_last, token):
                    reached = *path, token
        if reached is not None:
            boundaries.append((b"", reached))
        paths = [path for _, path in boundaries]
        # Tokens on the way to every open boundary are settled.
        low, high, settled = min(paths), max(paths), 0
        while settled < len(low) and low[settled] == high[settled]:
            settled += 1
        tokens = low[:settled]
        # The last settled token matters only while the boundary right after it is open.
        before = None if len(low) > settled else tokens[-1] if tokens else settled_last
        state = _pack((before, tuple([(since, path[settled:]) for since, path in boundaries])))
        full = len(self.states) >= MAX_STATES
        if full:
            self._forget()
        following = self.numbers.setdefault(state, len(self.states) << 8)
        if following >> 8 == len(self.states):
            self.states.append(state)
        step = (tokens, following) if tokens else following
        if not full:
            self.moves[move] = step
        return step

    def transduce(self, piece: bytes) -> list[int]:
        """Encode one match of the pattern, byte by byte."""
        out, state, moves = [], 0, self.moves
        for byte in piece:
            step = moves.get(state + byte)
            if step is None:
                step = self._advance(state + byte)
            if type(step) is int:
                state = step
            else:
                tokens, state = step
                out += tokens
        return out + list(marshal.loads(self.states[state >> 8])[1][-1][1])

    def _encode_part(self, part: str) -> bytes:
        ids = array("I")
        for piece in self.split(part):
            piece = piece.encode()
            token = self.ranks.get(piece)
            ids.extend([token] if token is not None else self.transduce(piece))
        if len(self.parts) >= MAX_PARTS:
            self.parts = {}
        if len(part) < 100:
            self.parts[part] = ids.tobytes()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text as unsigned 32-bit integers."""
        known = self.parts
        return b"".join([known.get(part) or self._encode_part(part) for part in PARTS.findall(text)])

    def decode(self, ids: Sequence[int], step: int = 4096) -> Iterator[str]:
        """The text ``step`` tokens at a time: each part has the characters that are complete by then.

        Bytes that are no UTF-8 become replacement characters.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), step):
            yield decoder.decode(b"".join([self.tokens[i] for i in ids[start:start + step]]))
        yield decoder.decode(b"", True)


def encode_texts(docs: DataFrame, vocabulary: BytePairs, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_tokens and ids.

    ``ids`` holds the token ids as unsigned 32-bit little-endian integers, the
    form in which training files keep them. A null text is empty and has no
    tokens. Null ids and repeated rows pass through; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                # What the transducer remembers has no cycles; looking for garbage in it is slow.
                gc.disable()
                try:
                    ids = pa.array([encode(t.as_py() or "") for t in part.column("text")], pa.binary())
                finally:
                    gc.enable()
                yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids binary")
            .select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids"))


def decode_texts(tokens: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Add ``text``, decoded from ``ids`` as ``encode_texts`` gives them (null: empty), to its rows."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = ["".join(decode(array("I", x.as_py() or b""))) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "text"])

    columns = tokens.drop("text")
    return columns.mapInArrow(run, columns.withColumn("text", F.lit("")).schema)
