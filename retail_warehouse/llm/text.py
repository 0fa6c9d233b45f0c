"""Words and word shingles of whole texts, computed on Arrow buffers.

A word is a maximal run of characters other than the ASCII white space
(space, tab to carriage return), with A-Z lower-cased. All functions work on
the UTF-8 bytes of a whole column slice at once, so no Python object is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about this many bytes, which bounds a task's
#: temporary arrays; a single longer text is handled whole.
CHUNK_BYTES = 256 << 10

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64, up to n."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the start of each text in them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that cover the column, each of at most ``max_bytes`` unless it is one text."""
    _, bounds = byte_buffer(texts)
    lo, n = 0, len(texts)
    while lo < n:
        hi = int(np.searchsorted(bounds, bounds[lo] + max_bytes, "right")) - 1
        hi = min(n, max(lo + 1, hi))
        yield lo, hi
        lo = hi


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the index of each text's first word."""
    raw, bounds = byte_buffer(texts)
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    low = _LOWER[raw]
    word = ~_WHITE[low]
    first = word.copy()
    first[1:] &= ~word[:-1]
    cuts = bounds[:-1][bounds[:-1] < n]
    first[cuts] = word[cuts]
    last = word.copy()
    last[:-1] &= first[1:] | ~word[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _power_tables(n)
    terms = (low.astype(np.uint64) + np.uint64(1)) * up
    sums = np.cumsum(terms)
    hashes = mix64((sums[ends] - sums[starts] + terms[starts]) * down[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of ``width`` words of one text; of all its words, if it has fewer."""
    width = min(width, len(words))
    if width == 0:
        return words
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out + words[i:i + len(out)]) * np.uint64(_BASE)
        out ^= out >> np.uint64(32)
    return mix64(out + np.uint64(width))
