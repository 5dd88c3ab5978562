"""The binary Golay code: each 23-bit word lies within three bits of exactly one codeword.

A codeword is named by its upper 12 bits. Words that differ in one bit mostly
belong to the same codeword; where they don't, each lies four bits from the
codeword of the other. ``nearby`` therefore gives every codeword within three
or four bits, six at most.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code.
GENERATOR = 0b110001110101


def remainders(words: np.ndarray) -> np.ndarray:
    """What is left of each word after division by the generator; 0 for codewords."""
    rest = np.array(words, np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return rest


@functools.cache
def _errors() -> np.ndarray:
    """The bits to flip to reach each codeword within four bits, by remainder; -1 fills the row."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(5) for bits in combinations(range(LENGTH), n)])
    table = np.full((1 << CHECK_BITS, 6), -1)
    used = np.zeros(1 << CHECK_BITS, np.int64)
    for pattern, rest in zip(patterns.tolist(), remainders(patterns).tolist(), strict=True):
        table[rest, used[rest]] = pattern
        used[rest] += 1
    return table


def nearby(words: np.ndarray) -> np.ndarray:
    """For each word, six codewords: its own, then the others that a single flipped bit leads to (or -1)."""
    errors = _errors()[remainders(words)]
    return np.where(errors < 0, -1, (np.asarray(words, np.int64)[:, None] ^ errors) >> CHECK_BITS)
