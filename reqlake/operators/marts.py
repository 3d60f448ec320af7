"""The four serving marts, their dashboard view and their consistency check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket, hour_bucket, is_error, rounded_ratio
from reqlake.functions.percentiles import exact_percentiles
from reqlake.operators.staging import with_staging

LATENCY_NAMES = ["p50_duration_ms", "p95_duration_ms", "p99_duration_ms"]
LATENCY_PROBS = (0.5, 0.95, 0.99)


def mart_traffic_by_hour(staging: DataFrame) -> DataFrame:
    """Requests and response bytes per UTC hour, oldest first, NULL hour last."""
    return (
        staging.groupBy(hour_bucket("requested_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.sum("response_size").alias("total_response_bytes"),
        )
        .orderBy(F.asc_nulls_last("hour"))
    )


def mart_latency_percentiles(staging: DataFrame) -> DataFrame:
    """Requests and exact, unrounded p50, p95 and p99 latency per UTC day."""
    daily = staging.select(day_bucket("requested_at").alias("day"), "duration_ms")
    return exact_percentiles(
        daily, ["day"], "duration_ms", LATENCY_PROBS, LATENCY_NAMES
    ).orderBy(F.asc_nulls_last("day"))


def error_counts(staging: DataFrame, keys: list) -> DataFrame:
    """Rows, error rows (status >= 400) and their 4-decimal ratio per key."""
    return (
        staging.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.count_if(is_error("status_code")).alias("error_requests"),
        )
        .withColumn("error_rate", rounded_ratio("error_requests", "total_requests", 4))
    )


def mart_error_rate(staging: DataFrame) -> DataFrame:
    """Requests, errors and error rate per UTC day, oldest first."""
    return error_counts(staging, [day_bucket("requested_at").alias("day")]).orderBy(
        F.asc_nulls_last("day")
    )


def upstream_summary(staging: DataFrame) -> DataFrame:
    """Requests, mean latency (2 decimals) and errors per exact upstream text."""
    return (
        staging.groupBy("upstream")
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.sum("duration_ms").alias("_duration_sum"),
            F.count("duration_ms").alias("_duration_n"),
            F.count_if(is_error("status_code")).alias("error_requests"),
        )
        .select(
            "upstream",
            "total_requests",
            rounded_ratio("_duration_sum", "_duration_n", 2).alias("avg_duration_ms"),
            "error_requests",
        )
    )


def mart_traffic_by_upstream(staging: DataFrame) -> DataFrame:
    """Per-upstream summary, busiest first (ties by upstream text)."""
    return upstream_summary(staging).orderBy(F.desc("total_requests"), F.asc_nulls_last("upstream"))


def build_marts(staging: DataFrame) -> dict[str, DataFrame]:
    return {
        "mart_traffic_by_hour": mart_traffic_by_hour(staging),
        "mart_latency_percentiles": mart_latency_percentiles(staging),
        "mart_error_rate": mart_error_rate(staging),
        "mart_traffic_by_upstream": mart_traffic_by_upstream(staging),
    }


def overview_metrics(latency: DataFrame, error_rate: DataFrame) -> DataFrame:
    """Dashboard rows per day from the daily latency and error-rate marts.

    Both inputs hold one row per UTC day, so the error-rate side is bounded
    by the number of days in the history (36,525 rows per century) and is
    broadcast. Days match NULL to NULL; nothing is recombined across days.
    """
    lat = latency.select("day", "total_requests", "p95_duration_ms")
    err = error_rate.select(F.col("day").alias("_err_day"), "error_rate")
    joined = lat.join(F.broadcast(err), lat["day"].eqNullSafe(err["_err_day"]), "left")
    return joined.select("day", "total_requests", "p95_duration_ms", "error_rate").orderBy(
        F.asc_nulls_last("day")
    )


def mart_consistency(staging: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """One row comparing the row and error totals of the marts with staging."""
    spark = staging.sparkSession

    def total(df: DataFrame, c: str) -> F.Column:
        return df.agg(F.coalesce(F.sum(c), F.lit(0)).cast("long")).scalar()

    row = spark.range(1).select(
        staging.agg(F.count(F.lit(1))).scalar().alias("staging_rows"),
        total(marts["mart_traffic_by_hour"], "total_requests").alias("hour_total"),
        total(marts["mart_latency_percentiles"], "total_requests").alias("latency_total"),
        total(marts["mart_error_rate"], "total_requests").alias("error_rate_total"),
        total(marts["mart_traffic_by_upstream"], "total_requests").alias("upstream_total"),
        total(marts["mart_error_rate"], "error_requests").alias("errors_by_day"),
        total(marts["mart_traffic_by_upstream"], "error_requests").alias("errors_by_upstream"),
    )
    totals = ["hour_total", "latency_total", "error_rate_total", "upstream_total"]
    same = F.lit(True)
    for t in totals:
        same = same & (F.col(t) == F.col("staging_rows"))
    same = same & (F.col("errors_by_day") == F.col("errors_by_upstream"))
    return row.withColumn("consistent", same)


# Reference SQL (DuckDB) for the marts over the ``stg`` view. Ratios use exact
# integer rounding, halves away from zero.
def rounded_sql(num: str, den: str, digits: int) -> str:
    scale = 10**digits
    q = f"((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den})))"
    return (
        f"(CASE WHEN {den} = 0 THEN NULL WHEN {q} = 0 THEN 0.0 "
        f"ELSE sign({num}) * sign({den}) * {q}::DOUBLE / {scale} END)"
    )


HOURLY_TRAFFIC_BODY = """
SELECT date_trunc('hour', requested_at) AS hour, count(*)::BIGINT AS total_requests,
       sum(response_size)::BIGINT AS total_response_bytes
FROM stg GROUP BY 1
"""

DAILY_LATENCY_BODY = """
SELECT date_trunc('day', requested_at) AS day, count(*)::BIGINT AS total_requests,
       percentile_cont(0.5) WITHIN GROUP (ORDER BY duration_ms) AS p50_duration_ms,
       percentile_cont(0.95) WITHIN GROUP (ORDER BY duration_ms) AS p95_duration_ms,
       percentile_cont(0.99) WITHIN GROUP (ORDER BY duration_ms) AS p99_duration_ms
FROM stg GROUP BY 1
"""

DAILY_ERROR_RATE_BODY = f"""
SELECT day, n AS total_requests, e AS error_requests, {rounded_sql('e', 'n', 4)} AS error_rate
FROM (SELECT date_trunc('day', requested_at) AS day, count(*)::BIGINT AS n,
             (count(*) FILTER (WHERE status_code >= 400))::BIGINT AS e
      FROM stg GROUP BY 1)
"""

UPSTREAM_TRAFFIC_BODY = f"""
SELECT upstream, n AS total_requests, {rounded_sql('s', 'c', 2)} AS avg_duration_ms,
       e AS error_requests
FROM (SELECT upstream, count(*)::BIGINT AS n, sum(duration_ms)::BIGINT AS s,
             count(duration_ms)::BIGINT AS c,
             (count(*) FILTER (WHERE status_code >= 400))::BIGINT AS e
      FROM stg GROUP BY 1)
"""

HOURLY_TRAFFIC_SQL = with_staging(HOURLY_TRAFFIC_BODY)
DAILY_LATENCY_SQL = with_staging(DAILY_LATENCY_BODY)
DAILY_ERROR_RATE_SQL = with_staging(DAILY_ERROR_RATE_BODY)
UPSTREAM_TRAFFIC_SQL = with_staging(UPSTREAM_TRAFFIC_BODY)

OVERVIEW_SQL = with_staging(
    """
SELECT lat.day, lat.total_requests, lat.p95_duration_ms, err.error_rate
FROM lat LEFT JOIN err ON lat.day IS NOT DISTINCT FROM err.day
""",
    lat=DAILY_LATENCY_BODY,
    err=DAILY_ERROR_RATE_BODY,
)

MART_CONSISTENCY_SQL = with_staging(
    """
SELECT *, (hour_total = staging_rows AND latency_total = staging_rows
           AND error_rate_total = staging_rows AND upstream_total = staging_rows
           AND errors_by_day = errors_by_upstream) AS consistent FROM t
""",
    h=HOURLY_TRAFFIC_BODY,
    l=DAILY_LATENCY_BODY,
    r=DAILY_ERROR_RATE_BODY,
    u=UPSTREAM_TRAFFIC_BODY,
    t="""SELECT (SELECT count(*) FROM stg)::BIGINT AS staging_rows,
       (SELECT coalesce(sum(total_requests), 0) FROM h)::BIGINT AS hour_total,
       (SELECT coalesce(sum(total_requests), 0) FROM l)::BIGINT AS latency_total,
       (SELECT coalesce(sum(total_requests), 0) FROM r)::BIGINT AS error_rate_total,
       (SELECT coalesce(sum(total_requests), 0) FROM u)::BIGINT AS upstream_total,
       (SELECT coalesce(sum(error_requests), 0) FROM r)::BIGINT AS errors_by_day,
       (SELECT coalesce(sum(error_requests), 0) FROM u)::BIGINT AS errors_by_upstream""",
)


def _over_dedup(body: str) -> str:
    from reqlake.operators.staging import DEDUP_BODY

    return with_staging(body.replace("FROM stg", "FROM dedup"), dedup=DEDUP_BODY)


DEDUP_ERROR_RATE_SQL = _over_dedup(DAILY_ERROR_RATE_BODY)
DEDUP_UPSTREAM_TRAFFIC_SQL = _over_dedup(UPSTREAM_TRAFFIC_BODY)
