"""Approximate aggregates for very large histories.

All of them are mergeable sketches that Spark combines map-side, so their
memory per group is fixed however many rows the group holds:
Greenwald-Khanna summaries for percentiles, HyperLogLog sketches for
distinct counts and a frequent-items sketch for heavy hitters.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket
from reqlake.operators.marts import LATENCY_NAMES, LATENCY_PROBS

# Percentile sketch accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# HyperLogLog sketch size (log2 of buckets): relative standard error about
# 0.4% at 16, so estimates stay well inside 2% of the exact count.
DISTINCT_LG_K = 16
# Frequent-items sketch: tracked items (error <= 3.5/tracked of all rows).
HEAVY_TRACKED = 10_000


def _approx_latency(staging: DataFrame, key) -> DataFrame:
    pct = F.percentile_approx(
        "duration_ms", [float(p) for p in LATENCY_PROBS], PERCENTILE_ACCURACY
    ).alias("_pct")
    grouped = staging.groupBy(key).agg(F.count(F.lit(1)).alias("total_requests"), pct)
    key_name = grouped.columns[0]
    return grouped.select(
        key_name,
        "total_requests",
        *[F.col("_pct")[i].cast("double").alias(name) for i, name in enumerate(LATENCY_NAMES)],
    )


def approx_latency_percentiles_by_day(staging: DataFrame) -> DataFrame:
    """Exact requests and sketch p50/p95/p99 latency per UTC day (rank error <= 0.01%)."""
    return _approx_latency(staging, day_bucket("requested_at").alias("day"))


def approx_latency_percentiles_by_upstream(staging: DataFrame) -> DataFrame:
    """Exact requests and sketch p50/p95/p99 latency per exact upstream text."""
    return _approx_latency(staging, F.col("upstream"))


def approx_distinct(column: str) -> F.Column:
    """Estimated distinct non-NULL values of a column, as a long."""
    sketch = F.hll_sketch_agg(F.col(column), DISTINCT_LG_K)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_distinct_clients_by_day(staging: DataFrame) -> DataFrame:
    """Exact requests and estimated distinct client addresses per UTC day."""
    return staging.groupBy(day_bucket("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        approx_distinct("client_ip").alias("distinct_clients"),
    )


def approx_distinct_paths_by_upstream(staging: DataFrame) -> DataFrame:
    """Exact requests and estimated distinct request paths per exact upstream text."""
    return staging.groupBy("upstream").agg(
        F.count(F.lit(1)).alias("requests"),
        approx_distinct("request_path").alias("distinct_paths"),
    )


def approx_unique_request_ids(staging: DataFrame) -> DataFrame:
    """Total rows, rows without an id, and the estimated number of distinct ids."""
    return staging.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("request_id").isNull()).alias("null_ids"),
        approx_distinct("request_id").alias("approx_distinct_ids"),
    )


def approx_top_paths(staging: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Paths holding at least ``min_share`` of all rows, with sketch counts.

    One pass: the row count and a frequent-items sketch of the non-NULL paths
    are computed together. With 10,000 tracked items the count error is at
    most 0.035% of the rows, so a 0.75% cut reports every path above 1% and
    none below 0.5%. A share below the sketch's error cannot be told apart and is refused.
    """
    if min_share <= 3.5 / HEAVY_TRACKED:
        raise ValueError(f"min_share must be above {3.5 / HEAVY_TRACKED}")
    # So many paths can reach the share, with one more for rounding and for the null path.
    most = math.ceil(1 / (min_share - 3.5 / HEAVY_TRACKED)) + 2
    path = F.when(F.col("request_path").isNotNull(), F.col("request_path"))
    sketch = F.call_function("approx_top_k", path, F.lit(most), F.lit(HEAVY_TRACKED))
    summary = staging.agg(F.count(F.lit(1)).alias("_n"), sketch.alias("_top"))
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.select(
        F.col("_item.item").alias("request_path"),
        F.col("_item.count").cast("long").alias("approx_requests"),
        "_n",
    ).where(
        F.col("request_path").isNotNull()
        & (F.col("approx_requests") >= F.col("_n") * F.lit(min_share))
    ).drop("_n")
