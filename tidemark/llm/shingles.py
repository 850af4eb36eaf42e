"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5  # in a shingle
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20)
BYTE = _random.integers(1, 2**64, 256, np.uint64)
BASE, MIX, *PLACE = _random.integers(1, 2**64, WORDS + 3, np.uint64) | np.uint64(1)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


class Powers:
    """Powers of the byte hash's base and of its inverse, for positions up to the longest text so far."""

    size = 0

    @classmethod
    def up_to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= cls.size:
            cls.size = max(2 * n, 1 << 16)
            cls.base, cls.inverse = (np.cumprod(np.full(cls.size, x, np.uint64)) for x in (BASE, INVERSE))
        return cls.base[:n], cls.inverse


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. Sorting is far faster here than numpy's own way."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word, a run of anything but ASCII white space; A to Z count as lower case."""
    data = np.frombuffer(text.encode().lower(), np.uint8)
    space = np.ones(len(data) + 2, bool)
    np.take(SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    base, inverse = Powers.up_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * base, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]) if len(starts) else starts.astype(np.uint64)


def shingle_hashes(text: str) -> np.ndarray:
    """The hash of each shingle of the text; one of fewer words is a single shingle, an empty one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, min(len(words), WORDS), np.uint64)
    for at, factor in enumerate(PLACE[: min(len(words), WORDS)]):
        total += words[at : at + n] * factor
    return mixed(total)


def shingle_set(text: str) -> np.ndarray:
    """The distinct hashes of the text's shingles, ascending."""
    return distinct(shingle_hashes(text))
