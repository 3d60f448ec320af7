"""Import of archives whose files do not agree on their column types.

Early daily loads let each file's values decide its types: an integer column with a
null in it became floating point, a column without any value has no type at all, times have
nanoseconds, and the file of a day without requests has no types whatever. Spark needs one
schema for all files, so each file is decoded by the schema that it carries and its columns are
cast to the archive's types. Every cast is exact; a value that would change stops the import.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reqlake.schema import ARCHIVE_SCHEMA, RAW_SCHEMA
from reqlake.sources import archive
from reqlake.sources.tables import read_archive

DAY_FOLDER = re.compile(r"/year=(\d{4})/month=(\d{2})/day=(\d{2})/[^/]*$")
ROWS_AT_ONCE = 50_000


def as_type(column: pa.Array, kind: pa.DataType) -> pa.Array:
    """The column in another type, every value unchanged. Not-a-number stands for null.

    Raises ``pa.ArrowInvalid`` for a fraction, an overflow or a time between two microseconds.
    """
    if pa.types.is_floating(column.type):
        column = pc.if_else(pc.is_nan(column), pa.scalar(None, column.type), column)
    return column.cast(kind)


def file_rows(content: bytes, day: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """The rows of one day file in the archive's schema. Missing columns are null, and others are left out."""
    file = pq.ParquetFile(io.BytesIO(content))
    fields = list(to_arrow_schema(RAW_SCHEMA))
    present = [f.name for f in fields if f.name in file.schema_arrow.names]
    for rows in file.iter_batches(ROWS_AT_ONCE, columns=present):
        columns = [
            as_type(rows.column(f.name), f.type) if f.name in present else pa.nulls(rows.num_rows, f.type) for f in fields
        ]
        keys = [pa.array([key] * rows.num_rows, pa.string()) for key in day]
        yield pa.RecordBatch.from_arrays([*columns, *keys], names=ARCHIVE_SCHEMA.names)


def read_legacy_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the ``year=/month=/day=`` folders under ``root``, with the folder's keys.

    A task holds one encoded file, as the load that wrote it did, and decodes it in pieces. Files
    over 2 GB are beyond Spark's reader of whole files and raise an error.
    """

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                if not (day := DAY_FOLDER.search(path)):
                    raise ValueError(f"{path} does not lie in a year=/month=/day= folder")
                try:
                    yield from file_rows(content.as_py(), day.groups())
                except pa.ArrowInvalid as error:
                    raise ValueError(f"{path} cannot be converted exactly: {error}") from error

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return files.load(root).select("path", "content").mapInArrow(decoded, ARCHIVE_SCHEMA)


def import_legacy_archive(spark: SparkSession, legacy_root: str, archive_root: str) -> DataFrame:
    """Store the legacy archive as a new one with fixed types, and return that read back.

    Days keep their folders, those without rows too. The old files are only read, and
    ``archive_root`` must not exist yet.
    """
    archive.write_archive_copy(read_legacy_archive(spark, legacy_root), archive_root)
    empty = set(archive.listed_days(spark, legacy_root)) - set(archive.listed_days(spark, archive_root))
    for day in sorted(empty):
        archive.write_empty_day(spark, archive_root, day)
    return read_archive(spark, archive_root)
