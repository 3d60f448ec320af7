"""What is behind a day's surge of errors, compared with the same weekday a week before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import is_error, utc_date
from reqlake.operators.breakdowns import normalized_upstream
from reqlake.operators.endpoints import ENDPOINT_SQL, endpoint
from reqlake.operators.staging import with_staging

DIMENSIONS = ["upstream", "http_method", "endpoint", "status_code"]


def error_surge_drivers(staging: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Errors on ``day`` and seven days earlier, for every combination of values of every subset of ``DIMENSIONS``.

    ``day`` is the date with the most errors by default, the latest of several. ``dimensions`` names the subset;
    columns outside it are null. ``share_of_rise`` is the combination's part of the whole rise, null if errors did
    not change in number. Errors are counted once per full combination, and the 16 subsets are summed from
    these counts. The driver gets one row per day.
    """
    errors = staging.where(is_error("status_code") & F.col("requested_at").isNotNull()).withColumn(
        "date", utc_date("requested_at")
    )
    per_day = {row["date"]: row["count"] for row in errors.groupBy("date").count().collect()}
    day = day or max(per_day, key=lambda d: (per_day[d], d), default=dt.date(1970, 1, 1))  # no errors: any day is as empty
    week_before = day - dt.timedelta(days=7)
    rise = per_day.get(day, 0) - per_day.get(week_before, 0)

    counts = (
        errors.where(F.col("date").isin(day, week_before))
        .groupBy(
            normalized_upstream().alias("upstream"), "http_method", endpoint("request_path").alias("endpoint"), "status_code"
        )
        .agg(
            F.count_if(F.col("date") == week_before).alias("errors_before"),
            F.count_if(F.col("date") == day).alias("errors_now"),
        )
    )
    subset = F.concat_ws(",", *(F.when(F.grouping(name) == 0, F.lit(name)) for name in DIMENSIONS))
    return (
        counts.cube(*DIMENSIONS)
        .agg(
            subset.alias("dimensions"),
            F.sum("errors_before").alias("errors_before"),
            F.sum("errors_now").alias("errors_now"),
        )
        .select(
            "dimensions",
            *DIMENSIONS,
            "errors_before",
            "errors_now",
            F.try_divide((F.col("errors_now") - F.col("errors_before")).cast("double"), F.lit(float(rise))).alias("share_of_rise"),
        )
    )


ERROR_SURGE_DRIVERS_SQL = with_staging(
    """
SELECT concat_ws(',', CASE WHEN grouping(upstream) = 0 THEN 'upstream' END, CASE WHEN grouping(http_method) = 0 THEN 'http_method' END,
                 CASE WHEN grouping(endpoint) = 0 THEN 'endpoint' END, CASE WHEN grouping(status_code) = 0 THEN 'status_code' END) AS dimensions,
       upstream, http_method, endpoint, status_code,
       count(*) FILTER (d < (SELECT d FROM peak)) AS errors_before, count(*) FILTER (d = (SELECT d FROM peak)) AS errors_now,
       (count(*) FILTER (d = (SELECT d FROM peak)) - count(*) FILTER (d < (SELECT d FROM peak)))
         / nullif((SELECT count(*) FILTER (d = (SELECT d FROM peak)) - count(*) FILTER (d = (SELECT d FROM peak) - 7) FROM errors), 0) AS share_of_rise
FROM errors WHERE d IN ((SELECT d FROM peak), (SELECT d FROM peak) - 7)
GROUP BY CUBE (upstream, http_method, endpoint, status_code)
""",
    errors=f"""
SELECT lower(regexp_replace(upstream, '^\\s+|\\s+$', '', 'g')) AS upstream, http_method, {ENDPOINT_SQL} AS endpoint, status_code,
       CAST(requested_at AS DATE) AS d
FROM stg WHERE status_code >= 400 AND requested_at IS NOT NULL""",
    peak="SELECT d FROM errors GROUP BY d ORDER BY count(*) DESC, d DESC LIMIT 1",
)
