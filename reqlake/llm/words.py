"""Words and word shingles of many texts at once, as numpy arrays.

A word is a longest run of characters other than space and the five ASCII
controls from tab to carriage return. Lists of different lengths are kept as one
flat array with offsets: text ``i`` owns ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(3).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about ``size`` bytes of text, so memory follows the longest text only."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, and the offsets of each text's words. A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return words.filter(real), before[lists.offsets.to_numpy()]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process: a polynomial over its bytes."""
    if not len(words):
        return np.zeros(0, np.uint64)
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    text = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    starts, lengths = ends[:-1] - ends[0], np.diff(ends)
    powers = np.cumprod(np.append(np.uint64(1), np.full(lengths.max(), BASE)))
    terms = BYTE_CODES[text] * powers[np.arange(len(text)) - np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(terms, starts) + lengths.astype(np.uint64) * BASE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each value with its bits spread over the whole 64-bit range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every window of ``width`` words, in order, and their offsets.

    A text with fewer words than that has one: its whole sequence. A text
    without words has none.
    """
    counts = np.diff(offsets)
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
    left = np.repeat(counts, counts) - place
    windows = np.zeros(len(hashes), np.uint64)
    for k in range(min(width, len(hashes))):
        windows[: len(hashes) - k] += np.where(left[: len(hashes) - k] > k, hashes[k:] * MULTIPLIERS[k], np.uint64(0))
    short = counts < width
    first = (left >= width) | (np.repeat(short, counts) & (place == 0))
    windows += np.where(left < width, left, 0).astype(np.uint64) * MULTIPLIERS[width]
    made = np.where(short, np.minimum(counts, 1), counts - width + 1)
    return mixed(windows[first]), np.concatenate(([0], np.cumsum(made)))
