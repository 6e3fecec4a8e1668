"""Words of a text as 64-bit hashes, for whole Arrow batches at once.

A word is a run of bytes other than the six ASCII white-space characters.  Hashes
depend on the word's bytes alone, so they agree between tasks, machines and runs.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Text handled at a time; working arrays take about thirty times as much."""

_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)


@dataclass
class WordHashes:
    """The hashes of all words of a batch; text i has those from bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        marks = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def flat_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a space after each, and where each begins."""
    values = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
    begins = np.cumsum([0, *(len(x) + 1 for x in values)])
    joined = b" ".join([*values, b""])
    return np.frombuffer(joined.lower() if lower else joined, np.uint8), begins


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(n: int, step: int = _STEP) -> np.ndarray:
    steps = np.full(n, step, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_words(texts: pa.Array, lower: bool = False) -> WordHashes:
    """Hash every word; ``lower`` takes A-Z as a-z first.

    A word's hash is a polynomial in its bytes, taken from running sums over the
    whole array: the difference between its ends, shifted back to where it starts.
    """
    data, begins = flat_bytes(texts, lower)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not((data == 32) | ((data >= 9) & (data <= 13)), out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    room = 1 << max(len(data), 1).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(room)[: len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(room, _STEP_BACK)[starts]
    return WordHashes(mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, begins))


def shingles(words: WordHashes, size: int) -> WordHashes:
    """Hashes of every run of ``size`` words; a shorter text is one run, an empty one has none."""
    h, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    place = np.arange(len(h)) - np.repeat(bounds[:-1], counts)
    left = np.repeat(counts, counts) - place
    sums = np.zeros(len(h), np.uint64)
    for k, weight in enumerate(_powers(size + 1)[1:]):
        ahead = np.zeros(len(h), np.uint64)
        ahead[: len(h) - k] = h[k:]
        sums += np.where(left > k, ahead * weight, np.uint64(0))
    chosen = (left >= size) | (place == 0)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    length = np.minimum(left[chosen], size).astype(np.uint64)
    return WordHashes(mix(sums[chosen] + length), np.concatenate([[0], np.cumsum(runs)]))


def windows(words: WordHashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``size`` words of one text starts, and the run's hash."""
    h = words.hashes
    room = 1 << max(len(h), 1).bit_length()
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * _powers(room)[: len(h)], out=sums[1:])
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(h)) + size <= ends)
    return starts, mix((sums[starts + size] - sums[starts]) * _powers(room, _STEP_BACK)[starts])
