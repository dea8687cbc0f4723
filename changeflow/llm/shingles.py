"""Hashes of words and of word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text taken at once; the arrays for them need some 40 times as much memory.
CHUNK_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd numbers of 64 bits."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE = numbers(256, 1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z as a-z
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The powers 0 to at least ``n`` - 1 of ``base``, modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where each text's words begin and end among them.

    ``data`` holds the texts' UTF-8 bytes and ``offsets`` their bounds. Words
    are parted by ASCII white space; A-Z count as a-z.
    """
    space = _SPACE[data]
    after, before = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    after[1:], before[:-1] = space, space
    after[offsets], before[offsets] = True, True  # texts touch each other without white space
    starts, ends = np.flatnonzero(~space & after[:-1]), np.flatnonzero(~space & before[1:]) + 1
    out, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[data[low:high]] * _power(_BASE, high - low)[: high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mixed((sums[b] - sums[a]) * _power(pow(_BASE, -1, 1 << 64), high - low)[a] + (b - a).astype(np.uint64))
        first = last
    return out, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``width`` words of a text, and each text's bounds among them.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none. Repeated shingles come repeatedly.
    """
    count = np.diff(bounds)
    n = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    to = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(to[-1]) + np.repeat(bounds[:-1] - to[:-1], n)
    end, out = np.repeat(bounds[1:], n), np.zeros(to[-1], np.uint64)
    for k, factor in enumerate(numbers(width, 2)):
        here = at + k
        inside = here < end
        out += np.where(inside, words[np.minimum(here, len(words) - 1)], np.uint64(k + 1)) * factor
    return mixed(out), to


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches with about a chunk of text each: rows, UTF-8 bytes and the texts' bounds.

    Null texts count as empty; a longer text comes alone.
    """
    for batch in (b for b in batches if b.num_rows):
        texts = batch[column].cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
            first = last
