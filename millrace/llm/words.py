"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of many texts at once, so no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

CHUNK_BYTES = 1 << 18

_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RADIX))[ASCII_LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the radix and of its inverse."""
    out = []
    for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Texts(NamedTuple):
    """Bytes of consecutive rows; row ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def texts(column: pa.Array) -> Iterator[Texts]:
    """The rows of a string column in runs of about ``CHUNK_BYTES``; null is empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    if not len(filled):
        return
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    low = 0
    while low < len(filled):
        high = int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1
        high = min(max(high, low + 1), len(filled))
        yield Texts(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


class Words(NamedTuple):
    """Where the words of some texts lie: row, first byte and end of each."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_words(part: Texts) -> Words:
    size = len(part.data)
    space = SPACE[part.data]
    before = np.ones(size + 1, bool)  # a word may start at this byte
    before[1:] = space
    before[part.offsets] = True
    after = np.ones(size + 1, bool)  # a word may end before this byte
    after[:-1] = space
    after[part.offsets] = True
    ink = ~space
    starts = np.flatnonzero(ink & before[:-1])
    ends = np.flatnonzero(ink & after[1:]) + 1
    count = np.diff(np.searchsorted(starts, part.offsets))
    return Words(np.repeat(np.arange(len(count)), count), starts, ends)


def hash_words(part: Texts, words: Words, *, head: int | None = None) -> np.ndarray:
    """64-bit hashes of the words with A-Z lower-cased, or of their first ``head`` bytes."""
    size = 1 << max(19, int(len(part.data)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[part.data] * up[: len(part.data)], out=sums[1:])
    ends = words.ends if head is None else np.minimum(words.ends, words.starts + head)
    return mix((sums[ends] - sums[words.starts]) * down[words.starts])


def run_hashes(part: Texts, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1 to ``longest``, row and hash of all runs of so many words inside a text."""
    words = find_words(part)
    hashed = runs = hash_words(part, words)
    out = [(words.rows, hashed)]
    for more in range(1, longest):
        runs = mix(runs[:-1] * np.uint64(_RADIX) + hashed[more:])
        inside = words.rows[more:] == words.rows[:-more]
        out.append((words.rows[more:][inside], runs[inside]))
    return out


def shingle_sets(part: Texts, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole word sequence as the only element;
    a text without words has none.
    """
    words = find_words(part)
    hashed = hash_words(part, words)
    count = np.bincount(words.rows, minlength=len(part.offsets) - 1)
    first = np.concatenate([[0], np.cumsum(count)])
    runs = np.zeros(max(0, len(hashed) - width + 1), np.uint64)
    for j in range(width):
        runs = runs * np.uint64(_RADIX) + hashed[j : j + len(runs)]
    runs = mix(runs)
    out = []
    for i, n in enumerate(count):
        if n >= width:
            out.append(np.unique(runs[first[i] : first[i] + n - width + 1]))
        elif n:
            whole = np.full(1, n, np.uint64)
            for h in hashed[first[i] : first[i] + n]:
                whole = mix(whole * np.uint64(_RADIX) + h)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
