"""Published figures that queued loads are going to change."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket, partition_date, utc_date
from reqlake.operators import load_queue, marts, rollups
from reqlake.schema import RAW_COLUMNS, STAGING_RENAMES
from reqlake.session import scratch_folder
from reqlake.sources.tables import TableFolder

SIDES = ["before", "after"]


def queued_days(load_runs: DataFrame) -> DataFrame:
    """``queued_day``: every UTC day that a valid queued run would reload, once."""
    valid, _ = load_queue.validity()
    days = F.sequence(utc_date("interval_start"), F.date_sub(utc_date("interval_end"), 1))
    return load_runs.where(valid).select(F.explode(days).alias("queued_day")).distinct()


def rows_before_and_after(load_runs: DataFrame, source: DataFrame, archived: DataFrame) -> DataFrame:
    """Staging rows with the ``sides`` they belong to: the archive as it is, as the queue would leave it, or both."""
    days = F.broadcast(queued_days(load_runs))  # one row per calendar day
    both, (before, after) = F.array(*map(F.lit, SIDES)), (F.array(F.lit(side)) for side in SIDES)
    kept = archived.join(days, partition_date() == F.col("queued_day"), "left").select(
        *RAW_COLUMNS, F.when(F.col("queued_day").isNull(), both).otherwise(before).alias("sides")
    )
    loaded = source.join(days, utc_date("created_at") == F.col("queued_day")).select(*RAW_COLUMNS, after.alias("sides"))
    rows = kept.unionByName(loaded)
    return rows.withColumnsRenamed(STAGING_RENAMES)


def figures(mart: DataFrame, name: str, side: str) -> DataFrame:
    """A mart in long form: a row per bucket and figure."""
    key = mart.columns[0]
    values = [column for column in mart.columns if column not in ("hour", "day", "upstream")]
    bucket = F.lit(None).cast("timestamp_ntz") if key == "upstream" else F.col(key)
    upstream = F.col(key) if key == "upstream" else F.lit(None).cast("string")
    pairs = F.array(*(F.struct(F.lit(v).alias("figure"), F.col(v).cast("double").alias("value")) for v in values))
    return mart.select(
        F.lit(name).alias("mart"), bucket.alias("bucket_start"), upstream.alias("upstream"), F.lit(side).alias("side"), F.inline(pairs)
    )


def mart_restatements(load_runs: DataFrame, source: DataFrame, archived: DataFrame) -> DataFrame:
    """Every figure of the four marts that applying the load queue would change, with both values.

    A value is null where its bucket does not exist on that side. Nothing but a scratch table is written. The archive and the
    source are read once for the sums per backend and hour, from which three marts follow, and once
    more for the latencies, then only for the days that the queue touches.
    """
    spark = archived.sparkSession
    rows = rows_before_and_after(load_runs, source, archived)
    folder = scratch_folder(spark, "request_sums")
    rollups.request_sums(rows, "sides").write.parquet(folder)
    sums = spark.read.parquet(folder)
    changed = sums.where(F.size("sides") == 1).select(day_bucket("hour").alias("changed_day")).distinct()
    # a day's figures need all its rows, also those that stay; one row per calendar day is broadcast
    touched = rows.join(F.broadcast(changed), day_bucket("requested_at") == F.col("changed_day"), "left_semi")
    parts = []
    for side in SIDES:
        of_side = F.array_contains("sides", side)
        built = {
            "mart_traffic_by_hour": rollups.traffic_by_hour(sums.where(of_side)),
            "mart_latency_percentiles": marts.mart_latency_percentiles(touched.where(of_side)),
            "mart_error_rate": rollups.error_rate_by_day(sums.where(of_side)),
            "mart_traffic_by_upstream": rollups.traffic_by_upstream(sums.where(of_side)),
        }
        parts += [figures(mart, name, side) for name, mart in built.items()]
    values = [F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"value_{side}") for side in SIDES]
    return (
        functools.reduce(DataFrame.unionByName, parts)
        .groupBy("mart", "bucket_start", "upstream", "figure")
        .agg(*values)
        .where(~F.col("value_before").eqNullSafe(F.col("value_after")))
    )


def queued_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures that the queue in ``load_runs`` would change."""
    tables = TableFolder(spark, tables_dir)
    return mart_restatements(tables.load_runs(), tables.requests(), tables.raw_requests())
