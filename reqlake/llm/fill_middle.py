"""Documents rearranged so that a language model learns to fill in a missing middle.

A text is cut at two places between units, each a word with the white space before it,
and its three parts are put in another order with marks between them. Every byte
of the texts belongs to one of four classes, by whether it goes on with a character and
whether it ends a unit. A wavelet matrix counts the bytes of a class before any place: two
such ranks add up to the units there, two others to the characters. Bisection on
the units finds each cut, for all texts of a slice at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.tables import read
from reqlake.llm.words import text_slices

SEED = 42
RATE = 50  # percent of the documents that are rearranged
SUFFIX_FIRST = 80  # percent of these that start with their suffix
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BitVector:
    """Bits packed in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, places: np.ndarray) -> np.ndarray:
        """How many ones lie before each place."""
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that counts any of them before any place.

    Each level holds one bit of every number, highest first, and then sorts the
    sequence by that bit, keeping its order otherwise.
    """

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (numbers >> bit & 1).astype(bool)
            zeros = numbers[~ones]
            self.levels.append((bit, BitVector(ones), len(zeros)))
            numbers = np.concatenate((zeros, numbers[ones]))

    def rank(self, number: int, places: np.ndarray) -> np.ndarray:
        """How often ``number`` occurs before each place."""
        first = np.zeros(1, np.int64)
        for bit, vector, zeros in self.levels:
            if number >> bit & 1:
                first, places = zeros + vector.ones(first), zeros + vector.ones(places)
            else:
                first, places = first - vector.ones(first), places - vector.ones(places)
        return places - first


class Boundaries:
    """Units and characters before any byte of some texts that lie end to end."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        space = (data == 32) | (data - np.uint8(9) < 5)
        ends_unit = ~space
        ends_unit[:-1] &= space[1:]
        ends_unit[ends[ends > 0] - 1] = True  # a text's last unit may be white space alone
        goes_on = data & 0xC0 == 0x80
        self.classes = WaveletMatrix(2 * goes_on.astype(np.uint8) + ends_unit, bits=2)

    def units(self, places: np.ndarray) -> np.ndarray:
        return self.classes.rank(1, places) + self.classes.rank(3, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        return self.classes.rank(0, places) + self.classes.rank(1, places)

    def after_units(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` to ``high`` that has the wanted number of units before it."""
        while (low < high).any():
            half = (low + high) // 2
            enough = self.units(half) >= wanted
            low, high = np.where(enough, low, np.minimum(half + 1, high)), np.where(enough, half, high)
        return low


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def rearranged(rows: pa.RecordBatch, seed: int, rate: int, suffix_first: int) -> pa.RecordBatch:
    """Every row's units, form, cuts and new text."""
    texts = pc.fill_null(rows.column("text"), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
    boundaries = Boundaries(data, ends[ends > starts])
    n = boundaries.units(ends) - boundaries.units(starts)

    drawn = np.array([draws(seed, i) for i in rows.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1) + boundaries.units(starts)[:, None]
    first, second = (boundaries.after_units(cuts[:, k], starts, ends) for k in (0, 1))
    before = [boundaries.characters(places) for places in (starts, first, second)]
    marked = pc.match_substring_regex(texts, ANY_MARK).to_numpy(zero_copy_only=False)
    plain = (starts == ends) | marked | (drawn[:, 2] % 100 >= rate)
    forms = np.where(plain, "plain", np.where(drawn[:, 3] % 100 < suffix_first, "spm", "psm"))

    whole, outputs = data.tobytes(), []
    for form, a, b, c, d in zip(forms, starts, first, second, ends):
        prefix, middle, suffix = whole[a:b], whole[b:c], whole[c:d]
        if form == "psm":
            parts = PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle
        elif form == "spm":
            parts = SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle
        else:
            parts = (whole[a:d],)
        outputs.append(b"".join(parts))
    return pa.RecordBatch.from_arrays(
        [
            rows.column("doc_id"),
            pa.array(n),
            pa.array(forms.tolist(), pa.string()),
            pa.array(before[1] - before[0], mask=plain),
            pa.array(before[2] - before[1], mask=plain),
            pa.array(outputs, pa.string()),
        ],
        names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
    )


def fill_in_middle(
    documents: DataFrame, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``rate`` percent of the texts are rearranged: ``suffix_first`` percent of these as suffix, prefix,
    middle (``spm``), the others as prefix, suffix, middle (``psm``). All else is ``plain``: the text as it is,
    with null lengths. So are empty texts and texts that hold one of the marks already. A null
    text is empty. The cuts depend on seed and id alone, so rows that share an id and a text get the same
    output, and a null id counts as one more id. Texts are never shortened; a task holds one
    slice of a few megabytes, or one longer text. Other columns are ignored.
    """

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            yield rearranged(rows, seed, rate, suffix_first)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(slices, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text from which an output was made."""
    part = F.split(output, ANY_MARK)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, half of them rearranged, with digests of each output and of the text restored from it."""
    digests = [
        F.sha2(F.col("output"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    ]
    return fill_in_middle(read(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )
