"""Sessions of API clients: stretches of requests without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlake.operators.staging import with_staging

PAUSE_SECONDS = 30 * 60
# Rows of one client in the same ten minutes always share a session.
BIN = "10 minutes"


def client_path_sessions(staging: DataFrame) -> DataFrame:
    """One row per session and path: its span, all its requests and those of the path.

    A client's session ends where no request follows for 30 minutes. Rows without a
    client address or time are left out. Requests are first counted per client, path and
    ten minutes, which combines before the shuffle, so a health probe that makes a
    tenth of all requests reaches the session step as a few rows per hour.
    """
    rows = staging.where("client_ip IS NOT NULL AND requested_at IS NOT NULL")
    counts = rows.groupBy("client_ip", F.window("requested_at", BIN).start.alias("bin"), "request_path").agg(
        F.min("requested_at").alias("first"), F.max("requested_at").alias("last"), F.count(F.lit(1)).alias("requests")
    )
    in_order = Window.partitionBy("client_ip").orderBy("bin")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    sessions = (
        counts.groupBy("client_ip", "bin")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", F.coalesce(pause >= PAUSE_SECONDS * 1_000_000, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("starts").over(so_far))
        .select("client_ip", "bin", "session")
    )
    paths = (
        counts.join(sessions, ["client_ip", "bin"])
        .groupBy("client_ip", "session", "request_path")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("path_requests"))
    )
    session = Window.partitionBy("client_ip", "session")
    spans = paths.select(
        "client_ip",
        F.min("first").over(session).alias("session_start"),
        F.max("last").over(session).alias("session_end"),
        F.sum("path_requests").over(session).alias("session_requests"),
        "request_path",
        "path_requests",
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / 1e6
    return spans.select(
        "client_ip",
        "session_start",
        "session_end",
        seconds.alias("session_seconds"),
        "session_requests",
        "request_path",
        "path_requests",
    )


# The same rows from plain window functions over every request.
CLIENT_PATH_SESSIONS_SQL = with_staging(
    """
SELECT client_ip, session_start, session_end,
       date_diff('microsecond', session_start, session_end) / 1e6 AS session_seconds,
       session_requests::BIGINT AS session_requests, request_path, count(*)::BIGINT AS path_requests
FROM (SELECT client_ip, request_path, min(t) OVER s AS session_start, max(t) OVER s AS session_end,
             count(*) OVER s AS session_requests
      FROM numbered WINDOW s AS (PARTITION BY client_ip, session))
GROUP BY ALL
""",
    timed="""SELECT client_ip, request_path, requested_at AS t,
                    lag(requested_at) OVER (PARTITION BY client_ip ORDER BY requested_at) AS previous
             FROM stg WHERE client_ip IS NOT NULL AND requested_at IS NOT NULL""",
    numbered="""SELECT *, sum(CASE WHEN previous IS NULL OR t - previous >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY client_ip ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM timed""",
)
