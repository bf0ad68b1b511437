"""Hash the words and word shingles of whole Arrow batches of texts with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A word's hash depends
on its bytes alone, so equal words hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in stretches of about this many bytes, or one text if it is longer.
STRETCH = 1 << 19
#: Most texts in a stretch, so that a text's number fits the low-order bits left free by hashes.
MOST_TEXTS = 4096
_FACTOR = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype="u8")
    lower[65:91] += np.uint64(32)
    values = mixed(lower + np.uint64(1)) | np.uint64(1)
    values[[32, *range(9, 14)]] = 0
    return values


BYTE_VALUES = _byte_values()


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of an odd factor and of its inverse modulo 2 to the 64."""
    return _powers(1 << max(STRETCH, size).bit_length())


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(size, factor, "u8")
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and text offsets of successive stretches of ``texts``; null is empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    kind = "<i8" if pa.types.is_large_string(texts.type) else "<i4"
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype("i8")
    data = np.frombuffer(data, "u1") if data else np.zeros(0, "u1")
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + STRETCH, "right")) - 1
        last = min(max(last, first + 1), first + MOST_TEXTS, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a stretch in order, and where each text's words start and end."""
    values = BYTE_VALUES[data]
    visible = values != 0
    begins = visible.copy()
    begins[1:] &= ~visible[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = visible[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, "u8"), bounds
    raised, inverses = powers(len(data))
    values *= raised[:len(values)]
    return mixed(np.add.reduceat(values, starts) * inverses[starts]), bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct shingle hashes (52 bits) of each text, and where each text's start.

    A text with fewer than ``width`` words, but not none, has all its words as one shingle.
    """
    words, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    total = int(counts.sum())
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(total) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    padded = np.concatenate([words, np.zeros(width, "u8")])
    missing = n_words[text] < width
    hashes = np.zeros(total, "u8")
    for i in range(width):
        word = padded[at + i]
        if missing.any():
            word = np.where(missing & (i >= n_words[text]), np.uint64(0), word)
        hashes = hashes * np.uint64(_FACTOR) + word
    keyed = np.sort((text.astype("u8") << np.uint64(52)) | (mixed(hashes) >> np.uint64(12)))
    keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])] if total else keyed
    starts = np.searchsorted(keyed, np.arange(len(counts) + 1).astype("u8") << np.uint64(52)) \
        if len(counts) < 4096 else np.append(
            np.searchsorted(keyed, np.arange(len(counts)).astype("u8") << np.uint64(52)), len(keyed))
    return keyed & np.uint64((1 << 52) - 1), starts
