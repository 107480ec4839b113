"""Split and hash whole columns of text at once.

A token is a maximal run of bytes of one class. Its hash is a polynomial in its
bytes modulo 2**64, read off running sums over the column's buffer, so no Python
object is made per token. Texts are worked through in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Byte classes. 0 separates tokens: space and the control characters 9 to 13.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
#: As WORDS, but runs of ASCII punctuation are tokens of their own.
WORDS_AND_SYMBOLS = WORDS.copy()
WORDS_AND_SYMBOLS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
#: Lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)

SLICE_BYTES = 1 << 21
#: Bytes hashed at once: their running sums fit a core's cache.
_BLOCK = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Tokens:
    """Tokens of several texts: ``hashes[first[i]:first[i + 1]]`` belong to text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """The text each token belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return offsets - offsets[0], data


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes; a longer
    text is a slice of its own."""
    if not batch.num_rows:
        return
    ends = buffers(batch[column])[0][1:]
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]``, in half the time."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)


def tokenise(texts: pa.Array, classes: np.ndarray = WORDS, fold: np.ndarray = LOWER) -> Tokens:
    offsets, data = buffers(texts)
    n = len(data)
    data = _translated(data, fold)
    kind = np.zeros(n + 2, np.uint8)
    kind[1:-1] = _translated(data, classes)
    edge = kind[1:] != kind[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(edge & (kind[1:] != 0))
    ends = np.flatnonzero(edge & (kind[:-1] != 0))
    return Tokens(_hash(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _BLOCK - 1, "right")))
        span = int(ends[to - 1] - base)
        power, inverse = (_POWERS, _INVERSES) if span <= _BLOCK else (_powers(_BASE, span), _powers(_INVERSE, span))
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum((data[base : base + span].astype(np.uint64) + np.uint64(1)) * power[:span], out=sums[1:])
        first, last = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[last] - sums[first]) * inverse[first]
        at = to
    return mix(hashes)


def ngrams(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` tokens inside one text, and the offsets of
    each text's first. A text with fewer tokens, but at least one, gives a single
    n-gram of all it has."""
    counts = np.diff(tokens.first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(made)])
    start = np.repeat(tokens.first[:-1] - first[:-1], made) + np.arange(first[-1])
    last = np.repeat(tokens.first[1:], made)
    out = np.full(len(start), width, np.uint64)
    for k in range(width):
        at = start + k
        inside = at < last
        value = tokens.hashes[np.minimum(at, len(tokens.hashes) - 1)] if len(start) else out
        out = np.where(inside, mix(out * np.uint64(_BASE) + value), out)
    return out, first
