"""Word hashes and byte n-gram counts of whole texts, computed on numpy arrays.

These run inside Spark tasks. Work arrays cover a block of a text at a time, so a
very long text needs little more memory than its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, 2 * BLOCK), _powers(_INVERSE, 2 * BLOCK)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash and the start of every word; A-Z counts as a-z.

    A word's hash is a polynomial in its bytes, so that all words of a block are
    hashed by one product and one sum per word.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), BLOCK)), len(starts)))
    for i, j in zip(cuts[:-1], cuts[1:]):
        first, n = starts[i], ends[j - 1] - starts[i]
        up, down = (_UP, _DOWN) if n <= len(_UP) else (_powers(_BASE, n), _powers(_INVERSE, n))
        at = starts[i:j] - first
        hashes[i:j] = np.add.reduceat(_BYTE[data[first:first + n]] * up[:n], at) * down[at]
    return mix(hashes), starts


def text_groups(batch: pa.RecordBatch, limit: int = 4 * BLOCK) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows of a batch with about ``limit`` bytes of ``text``, and those texts.

    A null text becomes an empty one.
    """
    first, size = 0, 0
    group: list[bytes] = []
    for text in batch.column("text"):
        group.append(text.as_py() or b"")
        size += len(group[-1])
        if size >= limit:
            yield batch.slice(first, len(group)), group
            first, size, group = first + len(group), 0, []
    if group:
        yield batch.slice(first), group


def words_by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and bounds: text i has those from bounds[i] to bounds[i + 1]."""
    hashes, starts = word_hashes(b"\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate(([0], np.searchsorted(starts, ends)))


def ngram_counts(text: bytes, n: int, bins: int) -> np.ndarray:
    """How often the byte n-grams of a text fall in each of ``bins`` hash bins (a power of 2)."""
    data = np.frombuffer(text.lower(), np.uint8)
    counts = np.zeros(bins, np.int64)
    for start in range(0, len(data) - n + 1, BLOCK):
        part = data[start:start + BLOCK + n - 1].astype(np.uint32)
        code = part[:len(part) - n + 1].copy()
        for i in range(1, n):
            code = (code << np.uint32(8)) | part[i:len(part) - n + 1 + i]
        code *= np.uint32(0x9E3779B1)
        counts += np.bincount(code >> np.uint32(33 - bins.bit_length()), minlength=bins)
    return counts
