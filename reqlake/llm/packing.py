"""Documents packed into fixed-length training sequences, similar ones side by side.

Each document's hashed word counts are projected to a few dimensions, and its
cell's number along a Hilbert curve orders the documents: neighbours on the curve
use similar words. Their token ids are then laid end to end and cut every
``SEQUENCE_LENGTH`` ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reqlake.llm.tables import read, stored
from reqlake.llm.tokens import SLICE_BYTES, default_vocabulary, text_encoder
from reqlake.llm.words import split_words, text_slices, word_hashes

SEQUENCE_LENGTH = 4096
END_ID = 2
HASHED_WORDS = 256
DIMENSIONS = 4
BITS = 8
SAMPLED_PER_PART = 200
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tail binary"
)


def hilbert_numbers(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whose entries have ``bits`` bits.

    Bits are handled from the highest plane down: each plane's corner of the cube
    is undone by the turns and swaps that the curve made above it.
    """
    x = cells.astype(np.int64).T.copy()
    dimensions = len(x)
    plane = 1 << (bits - 1)
    while plane > 1:
        low = plane - 1
        for i in range(dimensions):
            turned = (x[i] & plane) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        plane >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    plane = 1 << (bits - 1)
    while plane > 1:
        flip ^= np.where(x[-1] & plane, plane - 1, 0)
        plane >>= 1
    x ^= flip
    number = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            number = (number << 1) | ((x[i] >> bit) & 1)
    return number


def curve_numbers(texts: pa.Array) -> np.ndarray:
    """The Hilbert number of each text; a text without words lies in the middle cell."""
    words, offsets = split_words(texts)
    buckets = (word_hashes(words) % np.uint64(HASHED_WORDS)).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    counts = np.bincount(rows * HASHED_WORDS + buckets, minlength=len(texts) * HASHED_WORDS)
    vectors = np.sqrt(counts.reshape(-1, HASHED_WORDS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    directions = np.random.default_rng(11).normal(size=(HASHED_WORDS, DIMENSIONS))
    directions -= directions.mean(axis=0)  # text length then has little say
    places = 0.5 + 0.5 * np.tanh(vectors @ directions)
    return hilbert_numbers(np.minimum(places * (1 << BITS), (1 << BITS) - 1), BITS)


def curve_places(texts: pa.Array, ties: pa.Array) -> np.ndarray:
    """The Hilbert number of each text, followed by bits of a hash that also split many texts of one cell."""
    slices = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], size=SLICE_BYTES)
    numbers = np.concatenate([np.zeros(0, np.int64), *(curve_numbers(s.column("text")) for s in slices)])
    rest = ties.to_numpy().view(np.uint64) >> np.uint64(1 + DIMENSIONS * BITS)
    return numbers << (63 - DIMENSIONS * BITS) | rest.astype(np.int64)


@F.arrow_udf(LongType())
def curve_place(texts: pa.Array, ties: pa.Array) -> pa.Array:
    return pa.array(curve_places(texts, ties))


def in_stretches(keyed: DataFrame, starts: np.ndarray) -> DataFrame:
    """``keyed`` with each text's ``place`` and the ``stretch`` it lies in, for stretches that begin at ``starts``.

    One function finds both: with two, each task would hold two Python workers.
    """

    @F.arrow_udf("place long, stretch int")
    def placed(texts: pa.Array, ties: pa.Array) -> pa.Array:
        places = curve_places(texts, ties)
        stretches = np.searchsorted(starts, places, side="right").astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(places), pa.array(stretches)], names=["place", "stretch"])

    return keyed.withColumn("placed", placed("text", "tie")).select(*keyed.columns, "placed.*")


def along_curve(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in partitions that are even stretches of the curve, each in its order.

    A sample finds where the stretches begin, so the place of most texts is computed once.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, documents.count() // (parts * SAMPLED_PER_PART))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "tie", F.xxhash64("doc_id", "text")
    )
    sample = keyed.where(F.pmod("tie", F.lit(every)) == 0).select(curve_place("text", "tie").alias("place"))
    shares = [i / parts for i in range(1, parts)] or [1.0]
    starts = np.array(sample.agg(F.percentile_approx("place", shares, 100 * parts)).first()[0] or [], np.int64)
    return (
        in_stretches(keyed, starts[: parts - 1])
        .repartitionById(parts, F.col("stretch"))
        .sortWithinPartitions("place", "tie", "doc_id")
        .select("doc_id", "text")
    )


class Sequences:
    """Lays documents end to end and cuts them into sequences numbered from ``first_id``."""

    def __init__(self, first_id: int):
        self.sequence_id, self.offset = first_id, 0

    def cut(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Start and end of each piece of a document, with its sequence and offset there."""
        start = 0
        while start < length:
            end = min(length, start + SEQUENCE_LENGTH - self.offset)
            yield start, end, self.sequence_id, self.offset
            self.offset += end - start
            start = end
            if self.offset == SEQUENCE_LENGTH:
                self.sequence_id, self.offset = self.sequence_id + 1, 0


def pack_documents(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every document ends with id 2; a null text is empty, so it has that id
    alone. Rows with equal ids or texts are all packed. Other columns are
    ignored. Only the very last sequence may be short.

    Each task packs one stretch of the curve. What is left over at its end is
    less than a sequence; the leftovers of all tasks are packed in turn.
    """
    vocabulary = vocabulary or default_vocabulary()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        sequences = Sequences(TaskContext.get().partitionId() << 32)
        last: list[tuple] = []
        for rows in text_slices(batches, size=SLICE_BYTES):
            flat, offsets = encoder.encode(rows.column("text"), END_ID)
            pieces = []
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), offsets, offsets[1:]):
                for start, end, sequence_id, offset in sequences.cut(int(b - a)):
                    if offset == 0:
                        pieces += last
                        last = []
                    ids = flat[a + start : a + end].astype("<u4").tobytes()
                    last.append((doc_id, start, end - start, zlib.crc32(ids), int(b - a), sequence_id, offset, ids))
            if sequences.offset == 0:
                pieces += last
                last = []
            yield table([piece[:-1] + (None,) for piece in pieces])
        yield table(last)

    pieces = stored(along_curve(documents).mapInArrow(packed, PIECE_SCHEMA), "packed")
    whole = pieces.where("tail IS NULL").drop("tail")
    tails = pieces.where("tail IS NOT NULL").repartition(1).sortWithinPartitions("sequence_id", "offset")
    return whole.unionByName(tails.mapInArrow(repacked, PIECE_SCHEMA).drop("tail"))


def table(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    columns = zip(*pieces) if pieces else [[]] * 8
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def repacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leftovers laid end to end; their sequence numbers are negative, so they clash with none."""
    sequences = Sequences(-(1 << 62))
    for rows in batches:
        pieces = []
        for row in rows.to_pylist():
            for a, b, sequence_id, offset in sequences.cut(row["length"]):
                ids = row["tail"][4 * a : 4 * b]
                place = (row["doc_id"], row["start"] + a, b - a, zlib.crc32(ids), row["doc_tokens"])
                pieces.append((*place, sequence_id, offset, None))
        yield table(pieces)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 token ids."""
    return pack_documents(read(spark, tables_dir, "documents"))
