"""Token ids stored as Parquet list columns, written for selective reads.

One row per document: its id, how many token ids it has, where they start within
the file's partition, and the ids themselves. Ids are dictionary-encoded, which
packs a vocabulary of 49,408 into 16 bits; the counts and starts fall back to
delta encoding. Row groups and pages are small enough that a reader who wants a
range of documents, or only the counts, skips the rest by the page indexes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.llm.tables import read
from reqlake.llm.tokens import SLICE_BYTES, default_vocabulary, text_encoder
from reqlake.llm.words import text_slices
from reqlake.session import scratch_folder

END_ID = 1
FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # with it, integers outside a dictionary are delta-encoded
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(documents: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text and write the files in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null text is empty. Null ids come first;
    rows that share an id are ordered by their text. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    vocabulary = vocabulary or default_vocabulary()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        part, total = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches, size=SLICE_BYTES):
            ids, offsets = encoder.encode(rows.column("text"), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(rows.num_rows, part, np.int32)),
                    pa.array(total + offsets[:-1]),
                    pa.array(np.diff(offsets).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
                ],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            total += int(offsets[-1])

    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
        .mapInArrow(encoded, FILE_SCHEMA)
        .write.options(**FILE_OPTIONS)
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows with ``start``: how many ids the documents before them have in all.

    Finding the starts reads only the counts. The partition table that is
    broadcast has one row per written file.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(folder)
    totals = sorted(rows.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts, total = [], 0
    for part, tokens in totals:
        starts.append((part, total))
        total += tokens
    bases = spark.createDataFrame(starts, "part int, base long")
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long"), "ids"
    )


def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``ids`` replaced by the CRC-32 of its little-endian 32-bit values."""
    for rows in batches:
        lists = rows.column("ids")
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        offsets = lists.offsets.to_numpy()
        sums = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])), np.int64, rows.num_rows)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), rows.column("start"), rows.column("n_tokens"), pa.array(sums)],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    folder = scratch_folder(spark, "token_files")
    write_token_files(read(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
