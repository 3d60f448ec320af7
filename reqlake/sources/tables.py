"""Readers for the source table, the raw archive and the control tables.

Every reader applies a fixed schema instead of inferring one, so a zero-row
file, a NULL-only column or a partition folder never changes the types.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reqlake.functions.expressions import partition_date
from reqlake.schema import ARCHIVE_SCHEMA, CHECK_RULES_SCHEMA, LOAD_RUNS_SCHEMA, RAW_SCHEMA
from pyspark.sql import functions as F


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The source request table stored as Parquet, with the ten raw columns."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_archive(
    spark: SparkSession,
    root: str,
    first_day: dt.date | None = None,
    end_day: dt.date | None = None,
) -> DataFrame:
    """Every archived row with its ``year``, ``month`` and ``day`` keys as strings.

    ``root`` is either a ``year=/month=/day=`` partitioned folder or a flat
    Parquet table that carries the three key columns. Optional bounds select
    the days in ``[first_day, end_day)``; on a partitioned folder the bound
    is evaluated on the keys alone, so only the matching folders are listed
    and read.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(root)
    day = partition_date()
    if first_day is not None:
        df = df.where(day >= F.lit(first_day))
    if end_day is not None:
        df = df.where(day < F.lit(end_day))
    return df


def read_check_rules(spark: SparkSession, path: str) -> DataFrame:
    """The declared checks: rule id, model, column, check name, accepted values."""
    return spark.read.schema(CHECK_RULES_SCHEMA).parquet(path)


def read_load_runs(spark: SparkSession, path: str) -> DataFrame:
    """The load queue: run id, type, interval bounds, queue time and note."""
    return spark.read.schema(LOAD_RUNS_SCHEMA).parquet(path)


class TableFolder:
    """A folder that holds one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("requests"))

    def raw_requests(self) -> DataFrame:
        return read_archive(self.spark, self.path("raw_requests"))

    def check_rules(self) -> DataFrame:
        return read_check_rules(self.spark, self.path("check_rules"))

    def load_runs(self) -> DataFrame:
        return read_load_runs(self.spark, self.path("load_runs"))
