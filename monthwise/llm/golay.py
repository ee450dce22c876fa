"""The perfect binary Golay code on 23 bits: every word is within three bits of exactly one codeword."""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011


def _syndrome(word: int) -> int:
    """Remainder of the word's polynomial by the generator."""
    for shift in range(LENGTH - CHECK_BITS - 1, -1, -1):
        if word >> (shift + CHECK_BITS) & 1:
            word ^= GENERATOR << shift
    return word


@cache
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and the high 11 bits, and per syndrome up to six bit patterns.

    XOR with the first pattern gives the codeword within three bits; the others (0 where there is
    none) give the codewords exactly four bits away.
    """
    low = np.array([_syndrome(x) for x in range(1 << 12)], dtype=np.int64)
    high = np.array([_syndrome(x << 12) for x in range(1 << 11)], dtype=np.int64)
    unit = [_syndrome(1 << i) for i in range(LENGTH)]
    patterns = np.zeros((1 << CHECK_BITS, 6), dtype=np.int64)
    filled = np.ones(1 << CHECK_BITS, dtype=np.int64)
    for weight in range(1, 5):
        for bits in combinations(range(LENGTH), weight):
            at = 0
            for i in bits:
                at ^= unit[i]
            pattern = sum(1 << i for i in bits)
            if weight < 4:
                patterns[at, 0] = pattern
            else:
                patterns[at, filled[at]] = pattern
                filled[at] += 1
    return low, high, patterns


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (12 bits) of the codewords within four bits of each word, and which of the six are real.

    The first is the codeword within three bits. Two words that differ in one bit share it with one of
    the other's six; two words that differ in two bits have one of their six in common.
    """
    low, high, patterns = tables()
    found = patterns[low[words & 0xFFF] ^ high[words >> 12]]
    real = found != 0
    real[:, 0] = True
    return (words[:, None] ^ found) >> CHECK_BITS, real
