"""Tables read by the corpus operators, and tables stored on the way."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.session import scratch_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    It cuts the lineage: what is expensive runs once, and a lost executor
    costs only the tasks it was running.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_keys(table: DataFrame) -> DataFrame:
    """``row``, all columns of a row in one, and ``key``, a number that no other row has.

    The key is the row's place in its file, so it is the same whenever a stored table is read; other
    tables are stored first. One row per file is broadcast.
    """
    try:
        place = table.select(F.struct(*table.columns).alias("row"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return with_keys(stored(table, "table"))
    paths = sorted(path for (path,) in place.select("file_path").distinct().collect())
    files = table.sparkSession.createDataFrame(list(zip(paths, range(len(paths)))), "file_path string, file long")
    key = F.shiftleft("file", 40) + F.col("row_index")
    return place.join(F.broadcast(files), "file_path").select("row", key.alias("key"))
