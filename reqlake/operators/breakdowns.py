"""Traffic, latency and error breakdowns over staging.

Each report is one grouped aggregate with map-side combining; exact
percentiles go through ``exact_percentiles`` so a hot group (``/healthz``,
the busiest backend, the busiest day) is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket, hour_bucket, is_error, rounded_ratio
from reqlake.functions.percentiles import exact_percentiles
from reqlake.functions.ranking import top_k, top_k_per_group
from reqlake.operators.marts import LATENCY_NAMES, LATENCY_PROBS, error_counts, rounded_sql
from reqlake.operators.staging import with_staging


def traffic_by_method(staging: DataFrame) -> DataFrame:
    """Requests, errors and unrounded mean latency per exact method text."""
    return staging.groupBy("http_method").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(is_error("status_code")).alias("error_requests"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def status_code_by_day(staging: DataFrame) -> DataFrame:
    """Requests per (UTC day, status code); NULL day and NULL status are groups."""
    return staging.groupBy(day_bucket("requested_at").alias("day"), "status_code").agg(
        F.count(F.lit(1)).alias("requests")
    )


def user_agent_by_day(staging: DataFrame) -> DataFrame:
    """Requests per (UTC day, exact User-Agent text); empty and NULL agents differ."""
    return staging.groupBy(day_bucket("requested_at").alias("day"), "user_agent").agg(
        F.count(F.lit(1)).alias("requests")
    )


def latency_percentiles_by_upstream_day(staging: DataFrame) -> DataFrame:
    """Requests and exact p50/p95/p99 latency per (UTC day, exact upstream text)."""
    rows = staging.select(day_bucket("requested_at").alias("day"), "upstream", "duration_ms")
    return exact_percentiles(rows, ["day", "upstream"], "duration_ms", LATENCY_PROBS, LATENCY_NAMES)


def hourly_latency_percentiles(staging: DataFrame) -> DataFrame:
    """Requests and exact p50/p95/p99 latency per UTC hour."""
    rows = staging.select(hour_bucket("requested_at").alias("hour"), "duration_ms")
    return exact_percentiles(rows, ["hour"], "duration_ms", LATENCY_PROBS, LATENCY_NAMES)


def latency_percentiles_by_path(staging: DataFrame) -> DataFrame:
    """Exact percentiles and counts for every distinct path, rare ones included."""
    rows = staging.select("request_path", "duration_ms", "status_code")
    return exact_percentiles(
        rows,
        ["request_path"],
        "duration_ms",
        LATENCY_PROBS,
        LATENCY_NAMES,
        sums={"error_requests": F.count_if(is_error("status_code"))},
    ).select("request_path", "total_requests", "error_requests", *LATENCY_NAMES)


def error_rate_by_upstream_day(staging: DataFrame) -> DataFrame:
    """Requests, errors and 4-decimal error rate per (UTC day, exact upstream text)."""
    return error_counts(staging, [day_bucket("requested_at").alias("day"), "upstream"])


def error_rate_by_hour(staging: DataFrame) -> DataFrame:
    """Requests, errors and 4-decimal error rate per UTC hour."""
    return error_counts(staging, [hour_bucket("requested_at").alias("hour")])


def response_bytes_by_upstream_hour(staging: DataFrame) -> DataFrame:
    """Requests and summed response bytes per (UTC hour, exact upstream text)."""
    return staging.groupBy(hour_bucket("requested_at").alias("hour"), "upstream").agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.sum("response_size").alias("total_response_bytes"),
    )


def top_paths_by_day(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested exact paths of each UTC day."""
    counts = (
        staging.where(F.col("requested_at").isNotNull() & F.col("request_path").isNotNull())
        .groupBy(day_bucket("requested_at").alias("day"), "request_path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("request_path")], k)
    return ranked.select("day", "rank", "request_path", "requests")


def top_clients_by_day(staging: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest exact client addresses of each UTC day, with their errors."""
    counts = (
        staging.where(F.col("requested_at").isNotNull() & F.col("client_ip").isNotNull())
        .groupBy(day_bucket("requested_at").alias("day"), "client_ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error("status_code")).alias("error_requests"),
        )
    )
    ranked = top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("client_ip")], k)
    return ranked.select("day", "rank", "client_ip", "requests", "error_requests")


def busiest_hours(staging: DataFrame, k: int = 24) -> DataFrame:
    """The ``k`` UTC hours with the most requests over all history."""
    hourly = (
        staging.where(F.col("requested_at").isNotNull())
        .groupBy(hour_bucket("requested_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_requests"),
            F.sum("response_size").alias("total_response_bytes"),
        )
    )
    ranked = top_k(hourly, [F.desc("total_requests"), F.asc("hour")], k)
    return ranked.select("rank", "hour", "total_requests", "total_response_bytes")


def slow_requests_by_day(staging: DataFrame) -> DataFrame:
    """Rows slower than their own day's exact p99 latency.

    The per-day p99 table has one row per UTC day in the history (36,525
    rows per century), so it is broadcast and the rows are filtered where
    they are read, with no shuffle of the request rows themselves.
    """
    timed = staging.where(F.col("requested_at").isNotNull()).withColumn(
        "day", day_bucket("requested_at")
    )
    p99 = exact_percentiles(
        timed.select("day", "duration_ms"), ["day"], "duration_ms", (0.99,), ["day_p99"], None
    ).withColumnRenamed("day", "_p99_day")
    joined = timed.join(F.broadcast(p99), timed["day"] == p99["_p99_day"], "inner")
    return joined.where(F.col("duration_ms") > F.col("day_p99")).drop("_p99_day")


def normalized_upstream(c: str = "upstream") -> F.Column:
    """Upstream name without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def upstream_health_by_day(staging: DataFrame) -> DataFrame:
    """Per backend (spelling variants merged) and UTC day: traffic, errors, latency.

    One row per (normalized upstream, day) present, NULL upstream and NULL
    day one group each: ``total_requests``, ``error_requests``,
    ``error_rate`` (4 decimals, halves away from zero) and exact p50, p95
    and p99 latency, all from one pass of the exact-percentile plan.
    """
    rows = staging.select(
        normalized_upstream().alias("upstream"),
        day_bucket("requested_at").alias("day"),
        "duration_ms",
        "status_code",
    )
    health = exact_percentiles(
        rows,
        ["upstream", "day"],
        "duration_ms",
        LATENCY_PROBS,
        LATENCY_NAMES,
        sums={"error_requests": F.count_if(is_error("status_code"))},
    )
    return health.select(
        "upstream",
        "day",
        "total_requests",
        "error_requests",
        rounded_ratio("error_requests", "total_requests", 4).alias("error_rate"),
        *LATENCY_NAMES,
    )


def upstream_name_variants(staging: DataFrame) -> DataFrame:
    """Raw upstream spellings that collapse to one name after trim and lower-case.

    Works on the distinct spellings only (one row per spelling), so the
    window over a normalised name holds a handful of rows.
    """
    from pyspark.sql import Window

    spellings = (
        staging.where(F.col("upstream").isNotNull())
        .groupBy("upstream")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("normalized", normalized_upstream())
    )
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return (
        spellings.withColumn("_variants", variants)
        .where(F.col("_variants") >= 2)
        .select("upstream", "normalized", "n_records")
    )


# Reference SQL (DuckDB) for the breakdowns, over the ``stg`` view.
def _pct_sql(value: str = "duration_ms") -> str:
    return ", ".join(
        f"percentile_cont({p}) WITHIN GROUP (ORDER BY {value}) AS {name}"
        for p, name in zip(LATENCY_PROBS, LATENCY_NAMES)
    )


_ERR = "(count(*) FILTER (WHERE status_code >= 400))::BIGINT"
_DAY = "date_trunc('day', requested_at)"
_HOUR = "date_trunc('hour', requested_at)"

TRAFFIC_BY_METHOD_SQL = with_staging(f"""
SELECT http_method, count(*)::BIGINT AS total_requests, {_ERR} AS error_requests,
       avg(duration_ms) AS avg_duration_ms
FROM stg GROUP BY 1
""")

STATUS_CODE_BY_DAY_SQL = with_staging(f"""
SELECT {_DAY} AS day, status_code, count(*)::BIGINT AS requests FROM stg GROUP BY 1, 2
""")

USER_AGENT_BY_DAY_SQL = with_staging(f"""
SELECT {_DAY} AS day, user_agent, count(*)::BIGINT AS requests FROM stg GROUP BY 1, 2
""")

UPSTREAM_DAY_LATENCY_SQL = with_staging(f"""
SELECT {_DAY} AS day, upstream, count(*)::BIGINT AS total_requests, {_pct_sql()}
FROM stg GROUP BY 1, 2
""")

HOURLY_LATENCY_SQL = with_staging(f"""
SELECT {_HOUR} AS hour, count(*)::BIGINT AS total_requests, {_pct_sql()}
FROM stg GROUP BY 1
""")

PATH_LATENCY_SQL = with_staging(f"""
SELECT request_path, count(*)::BIGINT AS total_requests, {_ERR} AS error_requests, {_pct_sql()}
FROM stg GROUP BY 1
""")

UPSTREAM_DAY_ERROR_RATE_SQL = with_staging(f"""
SELECT day, upstream, n AS total_requests, e AS error_requests,
       {rounded_sql('e', 'n', 4)} AS error_rate
FROM (SELECT {_DAY} AS day, upstream, count(*)::BIGINT AS n, {_ERR} AS e FROM stg GROUP BY 1, 2)
""")

HOURLY_ERROR_RATE_SQL = with_staging(f"""
SELECT hour, n AS total_requests, e AS error_requests, {rounded_sql('e', 'n', 4)} AS error_rate
FROM (SELECT {_HOUR} AS hour, count(*)::BIGINT AS n, {_ERR} AS e FROM stg GROUP BY 1)
""")

UPSTREAM_HOUR_BYTES_SQL = with_staging(f"""
SELECT {_HOUR} AS hour, upstream, count(*)::BIGINT AS total_requests,
       sum(response_size)::BIGINT AS total_response_bytes
FROM stg GROUP BY 1, 2
""")

TOP_PATHS_BY_DAY_SQL = with_staging(f"""
SELECT day, rank, request_path, requests FROM (
  SELECT day, request_path, requests,
         (row_number() OVER (PARTITION BY day ORDER BY requests DESC, request_path))::INTEGER AS rank
  FROM (SELECT {_DAY} AS day, request_path, count(*)::BIGINT AS requests FROM stg
        WHERE requested_at IS NOT NULL AND request_path IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
""")

TOP_CLIENTS_BY_DAY_SQL = with_staging(f"""
SELECT day, rank, client_ip, requests, error_requests FROM (
  SELECT *, (row_number() OVER (PARTITION BY day ORDER BY requests DESC, client_ip))::INTEGER AS rank
  FROM (SELECT {_DAY} AS day, client_ip, count(*)::BIGINT AS requests, {_ERR} AS error_requests
        FROM stg WHERE requested_at IS NOT NULL AND client_ip IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
""")

BUSIEST_HOURS_SQL = with_staging(f"""
SELECT rank, hour, total_requests, total_response_bytes FROM (
  SELECT *, (row_number() OVER (ORDER BY total_requests DESC, hour))::INTEGER AS rank
  FROM (SELECT {_HOUR} AS hour, count(*)::BIGINT AS total_requests,
               sum(response_size)::BIGINT AS total_response_bytes
        FROM stg WHERE requested_at IS NOT NULL GROUP BY 1))
WHERE rank <= 24
""")

SLOW_REQUESTS_SQL = with_staging(f"""
SELECT s.*, p.day, p.day_p99
FROM stg s JOIN (
  SELECT {_DAY} AS day, percentile_cont(0.99) WITHIN GROUP (ORDER BY duration_ms) AS day_p99
  FROM stg WHERE requested_at IS NOT NULL GROUP BY 1) p
  ON date_trunc('day', s.requested_at) = p.day
WHERE s.duration_ms > p.day_p99
""")

UPSTREAM_VARIANTS_SQL = with_staging("""
SELECT upstream, normalized, n_records FROM (
  SELECT upstream, normalized, n_records, count(*) OVER (PARTITION BY normalized) AS spellings
  FROM (SELECT upstream, lower(regexp_replace(upstream, '^\\s+|\\s+$', '', 'g')) AS normalized,
               count(*)::BIGINT AS n_records
        FROM stg WHERE upstream IS NOT NULL GROUP BY 1))
WHERE spellings >= 2
""")

UPSTREAM_HEALTH_BY_DAY_SQL = with_staging(f"""
SELECT upstream, day, n AS total_requests, e AS error_requests,
       {rounded_sql('e', 'n', 4)} AS error_rate, p50_duration_ms, p95_duration_ms, p99_duration_ms
FROM (SELECT lower(regexp_replace(upstream, '^\\s+|\\s+$', '', 'g')) AS upstream, {_DAY} AS day,
             count(*)::BIGINT AS n, {_ERR} AS e, {_pct_sql()}
      FROM stg GROUP BY 1, 2)
""")
