"""The date-partitioned raw archive: write, reload by day, list partitions.

Layout: ``<root>/year=YYYY/month=MM/day=DD/*.parquet``, keys zero-padded and
taken from each row's own UTC ``created_at``. Rows are stored unchanged with
the fixed raw schema.

Reloading a day replaces that day and nothing else. Days that receive rows
are replaced by one dynamic partition overwrite; a day that receives none
gets a zero-row file written over its folder, because a dynamic overwrite
only touches the partitions present in the data and would keep the day's
old rows. The empty write happens only for days known to be empty, after
the source read succeeded, so a failed read never erases a day.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reqlake.functions.expressions import interval_filter, partition_date, partition_keys
from reqlake.schema import PARTITION_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from reqlake.sources.tables import read_archive

# Upper bound on rows per written file, so a huge day is split into many files.
MAX_RECORDS_PER_FILE = 5_000_000

_KEY_RE = re.compile(r"year=(\d{4})/month=(\d{2})/day=(\d{2})(?:/|$)")


class IntervalError(ValueError):
    """A load interval that is not a whole number of UTC days."""


def day_folder(root: str, day: dt.date) -> str:
    """The partition folder of one UTC day under ``root``."""
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def as_midnight(value) -> dt.date:
    """The date of a midnight; raises ``IntervalError`` for any other time."""
    if isinstance(value, dt.datetime):
        if value.time() != dt.time(0):
            raise IntervalError(f"{value} is not a UTC midnight")
        return value.date()
    if isinstance(value, dt.date):
        return value
    return as_midnight(dt.datetime.fromisoformat(str(value)))


def whole_days(first_day, end_day) -> list[dt.date]:
    """The days of ``[first_day, end_day)``; rejects partial or reversed ranges."""
    first, end = as_midnight(first_day), as_midnight(end_day)
    if end <= first:
        raise IntervalError(f"empty or reversed range [{first}, {end})")
    return [first + dt.timedelta(days=i) for i in range((end - first).days)]


def keyed_rows(rows: DataFrame) -> DataFrame:
    """The ten raw columns plus partition keys from each row's own time."""
    return rows.where(F.col("created_at").isNotNull()).select(
        *RAW_COLUMNS, *partition_keys("created_at")
    )


def _writer(keyed: DataFrame, many_days: bool = True):
    """Writer of keyed rows, one folder per day, rows clustered by time.

    When the rows span several days they are first rebalanced by day:
    adaptive execution hashes each day to its own writers, splits a big day
    into advisory-size pieces and merges small ones, so a load from an
    unordered source writes a few well-sized files per day instead of one
    small file per task and day. A single day is written as read.
    """
    if many_days:
        keyed = keyed.hint("rebalance", *PARTITION_COLUMNS)
    return (
        keyed.sortWithinPartitions(*PARTITION_COLUMNS, "created_at")
        .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
    )


def write_partitioned(rows: DataFrame, root: str, mode: str = "errorifexists") -> Observation:
    """Store rows unchanged under their UTC date; rows with a NULL time are skipped.

    Rows are rebalanced by day (see ``_writer``), then each writer sorts its
    rows by time, so rows of a day are clustered for row-group pruning on
    ``created_at``.
    """
    observation = Observation("write_partitioned")
    keyed = keyed_rows(rows).observe(observation, F.count(F.lit(1)).alias("rows_written"))
    _writer(keyed).mode(mode).parquet(root)
    return observation


def write_empty_day(spark: SparkSession, root: str, day: dt.date) -> None:
    """Replace one day's folder with a single zero-row file of the raw schema."""
    spark.createDataFrame([], RAW_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        day_folder(root, day)
    )


@dataclass(frozen=True)
class LoadResult:
    days: list[dt.date]
    days_with_rows: frozenset[dt.date]
    rows_written: int


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's Hadoop file system."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def replace_days(
    spark: SparkSession, source: DataFrame, root: str, first_day, end_day
) -> LoadResult:
    """Load every UTC day of ``[first_day, end_day)`` from ``source`` into the archive.

    Afterwards each day in the range holds exactly the source rows whose
    ``created_at`` falls in it (an empty partition when there are none) and
    every other day is untouched. Loading a range equals loading its days one
    at a time, in any order.
    """
    days = whole_days(first_day, end_day)
    start = dt.datetime.combine(days[0], dt.time(0))
    end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time(0))
    rows = source.where(interval_filter("created_at", start, end))
    observation = Observation("replace_days")
    keyed = keyed_rows(rows)
    day_key = F.concat_ws("-", *PARTITION_COLUMNS)
    keyed = keyed.observe(
        observation,
        F.count(F.lit(1)).alias("rows_written"),
        F.collect_set(day_key).alias("days_written"),
    )
    (
        _writer(keyed, many_days=len(days) > 1)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .parquet(root)
    )
    metrics = observed_or_empty(observation, keyed)
    written = {dt.date.fromisoformat(d) for d in (metrics.get("days_written") or [])}
    for day in days:
        if day not in written:
            write_empty_day(spark, root, day)
    return LoadResult(days, frozenset(written), int(metrics.get("rows_written") or 0))


def observed_or_empty(observation: Observation, rows: DataFrame) -> dict:
    """The observed metrics of a finished write, or ``{}`` when its input was empty.

    Adaptive execution can drop a plan whose input turns out empty, taking
    the metrics with it; only then (checked with a one-row probe) does an
    empty result stand for "no rows written".
    """
    try:
        return dict(observation.get)
    except Exception:
        if rows.limit(1).count() == 0:
            return {}
        raise


def day_files(spark: SparkSession, root: str) -> dict[dt.date, str]:
    """A digest of the data file names of every day that has a partition folder with one, empty files included.

    Every write names its files anew, so a day's names change exactly when it is
    loaded again. Only the ``year=/month=/day=`` folders are globbed and listed; the
    driver keeps one entry per day.
    """
    if not path_exists(spark, root):
        return {}
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/year=*/month=*/day=*")
    fs = pattern.getFileSystem(conf)
    found = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath()
        m = _KEY_RE.search(folder.toString())
        if not m or not status.isDirectory():
            continue
        names = sorted(f.getPath().getName() for f in fs.listStatus(folder) if f.isFile())
        names = [name for name in names if name.endswith(".parquet")]
        if names:
            found[dt.date(*map(int, m.groups()))] = hashlib.sha256("/".join(names).encode()).hexdigest()
    return found


def listed_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Every day that has a partition folder holding a data file, empty files included."""
    return sorted(day_files(spark, root))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive partition, empty ones included: ``day``, ``row_count``."""
    days = listed_days(spark, root)
    listed = spark.createDataFrame([(d,) for d in days], "day date")
    if not days:
        return listed.withColumn("row_count", F.lit(0).cast("long"))
    counts = (
        read_archive(spark, root)
        .groupBy(partition_date().alias("day"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # one row per day on both sides: bounded by the days of the history
    return (
        listed.join(F.broadcast(counts), "day", "left")
        .select("day", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
        .orderBy("day")
    )


def day_row_counts(spark: SparkSession, root: str, days: Iterable[dt.date]) -> dict[dt.date, int]:
    """Rows stored for each of the given days (0 when absent), read by key only."""
    days = sorted(set(days))
    if not days or not path_exists(spark, root):
        return {d: 0 for d in days}
    present = (
        read_archive(spark, root, days[0], days[-1] + dt.timedelta(days=1))
        .groupBy(partition_date().alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    found = {r["day"]: int(r["n"]) for r in present}
    return {d: found.get(d, 0) for d in days}


def write_archive_copy(archived: DataFrame, root: str) -> None:
    """Copy archive rows (ten columns plus keys) into a new partitioned folder.

    The rows keep the keys they already carry, so a copied archive has the
    same partitions, half-day and missing days included.
    """
    _writer(archived.select(*RAW_COLUMNS, *PARTITION_COLUMNS)).mode("errorifexists").parquet(root)
