"""Words of Arrow text columns as flat arrays of 64-bit hashes.

The functions work on whole batches at once, so that Python never loops over
words. Hashes are the same in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a single longer text is still taken whole.
SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_GAPS = np.zeros(256, dtype=bool)
_GAPS[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_KNOWN_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64, copy=True)
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        with np.errstate(over="ignore"):
            known = np.multiply.accumulate(steps)
        if len(known) <= 4 * SLICE_BYTES:
            _KNOWN_POWERS[base] = known
    return known[:count]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which the words start and end."""
    if not len(raw):
        none = np.zeros(0, dtype=np.int64)
        return none, none
    gap = _GAPS[raw]
    first = np.empty(len(raw), dtype=bool)
    first[0] = True
    first[1:] = gap[:-1]
    inner = bounds[1:-1]
    inner = inner[inner < len(raw)]
    first[inner] = True
    starts = np.flatnonzero(first & ~gap)
    last = np.empty(len(raw), dtype=bool)
    last[-1] = True
    last[:-1] = gap[1:]
    last[inner[inner > 0] - 1] = True
    return starts, np.flatnonzero(last & ~gap) + 1


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of each text, and the bounds of each text in that array.

    With ``lower``, the letters A to Z count as a to z.
    """
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds)
    return span_hashes(raw, starts, ends, lower), np.searchsorted(starts, bounds)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash of the bytes of each span."""
    with np.errstate(over="ignore"):
        total = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[raw] * powers(_BASE, len(raw)), out=total[1:])
        unshift = powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)
        return mix((total[ends] - total[starts]) * unshift[starts] + (ends - starts).astype(np.uint64))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the number of the text that holds each.

    A text with fewer words is one run; a text without words has none.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total *= np.uint64(_BASE)
            total += np.where(left > k, padded[k : k + len(hashes)], np.uint64(0))
    whole = left >= size
    whole[bounds[:-1][(counts > 0) & (counts < size)]] = True
    return mix(total[whole]), owner[whole]
