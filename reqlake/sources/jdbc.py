"""Parallel JDBC reads of the source request table.

Spark opens one connection per slice; each slice is a ``WHERE`` predicate,
and together the predicates cover every row exactly once, NULL keys
included. Slices over ``created_at`` suit interval loads (each executor reads
a time range of one day); slices over ``id`` suit full scans. Slices do not
share a database snapshot, so load only closed intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.schema import RAW_COLUMNS, RAW_SCHEMA

DEFAULT_FETCH_SIZE = 10_000


def _sql_time(value: dt.datetime) -> str:
    return "TIMESTAMP '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"


def key_slices(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """Predicates splitting ``column`` into ranges; the first also takes NULLs.

    ``lower`` and ``upper`` only shape the ranges: the first and last
    predicates are open-ended, so no row outside the bounds is lost.
    """
    slices = max(1, slices)
    if slices == 1 or upper <= lower:
        return ["1 = 1"]
    step = (upper - lower) / slices
    cuts = sorted({int(lower + step * i) for i in range(1, slices)})
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def interval_slices(start: dt.datetime, end: dt.datetime, slices: int, column: str = "created_at") -> list[str]:
    """Predicates splitting ``[start, end)`` into equal time ranges (NULL times excluded)."""
    slices = max(1, slices)
    step = (end - start) / slices
    bounds = [start + step * i for i in range(slices)] + [end]
    return [
        f"{column} >= {_sql_time(a)} AND {column} < {_sql_time(b)}"
        for a, b in zip(bounds, bounds[1:])
    ]


def _conform(df: DataFrame) -> DataFrame:
    """Cast to the fixed raw schema, whatever types the driver reported."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_jdbc_requests(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    predicates: list[str],
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """The ten raw columns of ``table``, one Spark partition per predicate."""
    props = {
        **properties,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    query = f"(SELECT {', '.join(RAW_COLUMNS)} FROM {table}) AS source_requests"
    return _conform(spark.read.jdbc(url, query, predicates=predicates, properties=props))


def read_jdbc_interval(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    start: dt.datetime,
    end: dt.datetime,
    slices: int = 8,
) -> DataFrame:
    """Rows of ``[start, end)``, read by ``slices`` parallel time ranges."""
    return read_jdbc_requests(spark, url, table, properties, interval_slices(start, end, slices))


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    slices: int = 8,
    key: str = "id",
) -> DataFrame:
    """The whole table, split on ``key`` between its current minimum and maximum."""
    bounds = spark.read.jdbc(
        url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) AS key_bounds", properties=properties
    ).first()
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    preds = ["1 = 1"] if lo is None else key_slices(key, int(lo), int(hi) + 1, slices)
    return read_jdbc_requests(spark, url, table, properties, preds)
