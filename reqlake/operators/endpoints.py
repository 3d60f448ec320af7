"""API endpoints, with the ids in their paths folded together, compared from week to week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import is_error, rounded_ratio, utc_date
from reqlake.functions.percentiles import exact_percentiles
from reqlake.operators.staging import with_staging

# A whole segment with a digit in it, unless it is a version such as v2.
ID_SEGMENT = r"(?<![^/])(?!v[0-9]++(?![^/]))[^/0-9]*+[0-9][^/]*+"


def endpoint(path: str | Column) -> Column:
    """The path up to its first ``?``, with ``{id}`` for every segment that holds a digit, but for versions."""
    return F.regexp_replace(F.substring_index(path, "?", 1), ID_SEGMENT, "{id}")


def endpoint_weekly_changes(staging: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Requests, error rate and p95 latency per method and endpoint in the week up to ``last_day`` and the one before.

    ``last_day`` is the date of the latest request by default. Every endpoint seen in either week has a
    row; a week without it has zero requests and null figures. Both weeks are computed in one pass over
    their fourteen days, and latencies are counted per value first, so a busy endpoint does not gather in one task.
    """
    rows = staging.where("requested_at IS NOT NULL AND request_path IS NOT NULL")
    last_day = last_day or rows.agg(F.max(utc_date("requested_at"))).first()[0]
    if last_day is None:
        last_day = dt.date(1970, 1, 1)  # no rows, so any week is as empty
    first_now, first_before = (last_day - dt.timedelta(days=days) for days in (6, 13))
    start, end = (dt.datetime.combine(day, dt.time(0)) for day in (first_before, last_day + dt.timedelta(days=1)))
    weekly = rows.where((F.col("requested_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("requested_at") < F.lit(end).cast("timestamp_ntz"))).select(
        "http_method",
        endpoint("request_path").alias("endpoint"),
        (utc_date("requested_at") >= F.lit(first_now)).alias("is_now"),
        "duration_ms",
        "status_code",
    )
    figures = exact_percentiles(
        weekly,
        ["http_method", "endpoint", "is_now"],
        "duration_ms",
        [0.95],
        sums={"errors": F.count_if(is_error("status_code"))},
    ).withColumn("error_rate", rounded_ratio("errors", "total_requests", 4))

    def of_week(column: str, is_now: bool) -> Column:
        return F.max(F.when(F.col("is_now") == is_now, F.col(column)))

    weeks = {"before": False, "now": True}
    return figures.groupBy("http_method", "endpoint").agg(
        *[F.coalesce(of_week("total_requests", w), F.lit(0)).alias(f"requests_{name}") for name, w in weeks.items()],
        *[of_week("error_rate", w).alias(f"error_rate_{name}") for name, w in weeks.items()],
        *[of_week("p95_duration_ms", w).alias(f"p95_duration_ms_{name}") for name, w in weeks.items()],
    )


# The endpoint of a path, in reference SQL.
ENDPOINT_SQL = """array_to_string(list_transform(string_split(string_split(request_path, '?')[1], '/'), lambda s:
         CASE WHEN regexp_matches(s, '[0-9]') AND NOT regexp_full_match(s, 'v[0-9]+') THEN '{id}' ELSE s END), '/')"""

ENDPOINT_WEEKLY_CHANGES_SQL = with_staging(
    """
SELECT http_method, endpoint,
       count(*) FILTER (NOT is_now) AS requests_before,
       count(*) FILTER (is_now) AS requests_now,
       round(count(*) FILTER (NOT is_now AND status_code >= 400) / nullif(count(*) FILTER (NOT is_now), 0), 4) AS error_rate_before,
       round(count(*) FILTER (is_now AND status_code >= 400) / nullif(count(*) FILTER (is_now), 0), 4) AS error_rate_now,
       quantile_cont(duration_ms, 0.95) FILTER (NOT is_now) AS p95_duration_ms_before,
       quantile_cont(duration_ms, 0.95) FILTER (is_now) AS p95_duration_ms_now
FROM weekly GROUP BY ALL
""",
    timed="SELECT *, CAST(requested_at AS DATE) AS d FROM stg WHERE requested_at IS NOT NULL AND request_path IS NOT NULL",
    weekly="""
SELECT http_method, status_code, duration_ms, d > (SELECT max(d) FROM timed) - 7 AS is_now,
       """ + ENDPOINT_SQL + """ AS endpoint
FROM timed WHERE d > (SELECT max(d) FROM timed) - 14""",
)
