"""Words of many texts at once, as 64-bit hashes, with NumPy over the UTF-8 bytes.

A word is a run of bytes other than the ASCII white space characters (space,
tab, line feed, vertical tab, form feed, carriage return); A-Z counts as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: a bijection of 64-bit integers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def steps(count: int) -> np.ndarray:
    """SplitMix64's sequence: distinct well spread 64-bit integers."""
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


# One number a byte, with upper case as lower case and nothing for white space.
_BYTE = steps(256)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_BLANK] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 12, _BASE))


def powers(count: int) -> np.ndarray:
    global _POWERS
    if count > len(_POWERS):
        _POWERS = np.cumprod(np.full(max(count, 2 * len(_POWERS)), _BASE))
    return _POWERS


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of values; runs begin at `starts` and end at the next one."""
    values, starts = values[starts[0]:], starts - starts[0]
    lengths = np.diff(starts, append=len(values))
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(values * powers(int(lengths.max()))[place], starts))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the byte offset of each; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return raw, bounds - bounds[0]


@dataclass
class Words:
    raw: np.ndarray      # bytes of all texts
    bounds: np.ndarray   # byte offset of each text, and the end
    starts: np.ndarray   # byte offset of each word
    hashes: np.ndarray   # its hash
    first: np.ndarray    # number of the first word of each text, and the number of all words


def split_words(texts: pa.Array) -> Words:
    raw, bounds = text_bytes(texts)
    seen = ~_BLANK[raw]
    begins = seen.copy()
    begins[1:] &= ~seen[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[inner] = seen[inner]
    starts = np.flatnonzero(begins)
    hashes = run_hashes(_BYTE[raw], starts) if len(starts) else np.empty(0, np.uint64)
    return Words(raw, bounds, starts, hashes, np.searchsorted(starts, bounds))
