"""Hashes of all words in many texts at once, without a Python step per word.

Words end at ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text that are hashed at a time.
BYTES_AT_ONCE = 1 << 20

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
#: The same codes for letters A-Z and a-z.
_CASELESS_CODE = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.roll(_CODE, -32), _CODE)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each run: differences of one running polynomial sum."""
    size = 1 << max(20, len(values).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, size)[: len(values)])])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def word_hashes(texts: list[bytes], caseless: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For stretches of ``texts`` in turn: words per text, each word's first byte in it, and its hash."""
    codes = _CASELESS_CODE if caseless else _CODE
    borders = np.cumsum([len(x) for x in texts]) // BYTES_AT_ONCE
    for group in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(borders)) + 1) if texts else ():
        some = [texts[i] for i in group]
        data = np.frombuffer(b"\n".join([b"", *some, b""]), np.uint8)
        space = _SPACE[data]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = change[::2], change[1::2]
        firsts = np.cumsum([1, *(len(x) + 1 for x in some)])
        counts = np.diff(np.searchsorted(starts, firsts))
        yield counts, (starts - np.repeat(firsts[:-1], counts)).astype(np.int64), run_hashes(codes[data], starts, ends)
