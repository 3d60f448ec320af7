"""Reproducible global shuffle of documents into shards.

Rows are numbered by document id. A keyed Feistel permutation maps each row
number to a place in the shuffled order; the place gives shard and slot. Nothing
is stored: whoever knows seed, row count and shard count can compute where a row
went (``shuffled``) or which row holds a slot (``unshuffled``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.tables import read, stored
from reqlake.llm.words import MULTIPLIERS, mixed

SHARDS = 24
SEED = 20_260_701
ROUNDS = 6


def _walk(numbers: np.ndarray, n_rows: int, seed: int, rounds: range) -> np.ndarray:
    """Feistel network on the next even number of bits, repeated until the value is a row number."""
    half = np.uint64(max(1, ((n_rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.array(numbers, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in rounds:
            left, right = right, left ^ (mixed(right + MULTIPLIERS[[r]] * np.uint64(seed + 1)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n_rows]
    return out.astype(np.int64)


def shuffled(row_numbers: np.ndarray, n_rows: int, seed: int = SEED) -> np.ndarray:
    """The place of each row number in the shuffled order of ``n_rows`` rows."""
    return _walk(row_numbers, n_rows, seed, range(ROUNDS))


def unshuffled(places: np.ndarray, n_rows: int, seed: int = SEED) -> np.ndarray:
    """The row number at each place: the inverse of ``shuffled``."""
    half = np.uint64(max(1, ((n_rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)

    def swapped(x: np.ndarray) -> np.ndarray:
        return ((x & mask) << half) | (x >> half)

    # Run backwards, a Feistel network is itself with its halves swapped.
    out = np.array(places, np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = swapped(out[walking])
        left, right = x >> half, x & mask
        for r in reversed(range(ROUNDS)):
            left, right = right, left ^ (mixed(right + MULTIPLIERS[[r]] * np.uint64(seed + 1)) & mask)
        out[walking] = swapped((left << half) | right)
        walking = walking[out[walking] >= n_rows]
    return out.astype(np.int64)


def numbered(rows: DataFrame, order: list[str], number: str) -> tuple[DataFrame, int]:
    """``rows`` with a gapless number in the given order, and how many there are.

    Only these rows are sorted and stored, so callers pass narrow ones. Row
    counts of the sorted partitions, one each, give every partition its start.
    """
    placed = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(number, F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright(number, 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts, total = [], 0
    for part_id, count in counts:
        starts.append((part_id, total))
        total += count
    offsets = rows.sparkSession.createDataFrame(starts, "part long, part_start long")
    place = F.col(number).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("part", part)
        .join(F.broadcast(offsets), "part")
        .withColumn(number, F.col("part_start") + place)
        .drop("part", "part_start"),
        total,
    )


def shard_documents(documents: DataFrame, n_shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every row, with shard sizes at most one row apart.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``row_number``, ``shard`` and ``slot``. Other columns are
    ignored. A null text has no bytes and checksum 0. Rows are numbered by id,
    nulls first, then by text; equal rows are interchangeable. An empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed, n_rows = numbered(rows, ["doc_id", "text_crc32", "text_hash"], "row_number")

    @F.arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(shuffled(numbers.to_numpy(zero_copy_only=False), n_rows, seed))

    return (
        placed.withColumn("place", place("row_number"))
        .withColumn("shard", (F.col("place") % n_shards).cast("int"))
        .withColumn("slot", F.floor(F.col("place") / n_shards))
        .drop("text_hash", "place")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt out to 24 shards of equal row counts."""
    return shard_documents(read(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
