"""Small hand-built request rows with known marts and check failures.

The rows are made up for the tests: they cover hour and day edges, the
statuses 399 and 400, every accepted method, zero values, an empty day
(2026-07-31) and a single-row day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reqlake.schema import RAW_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


SMALL_CLEAN = [
    (1, "GET", "/a", 200, 10, 100, "api-1", "10.0.0.1", "curl/8", ts("2026-07-29 00:00:00")),
    (2, "POST", "/a", 201, 20, 200, "api-1", "10.0.0.2", "curl/8", ts("2026-07-29 00:59:59.999999")),
    (3, "GET", "/b", 302, 30, 0, "api-2", "10.0.0.1", None, ts("2026-07-29 01:00:00")),
    (4, "PUT", "/b", 399, 40, 50, "api-1", "10.0.0.3", "curl/8", ts("2026-07-29 01:30:00")),
    (5, "DELETE", "/c", 400, 100, 25, "api-2", "10.0.0.2", "curl/8", ts("2026-07-29 23:59:59.999999")),
    (6, "PATCH", "/c", 500, 0, 10, "api-1", "10.0.0.1", "curl/8", ts("2026-07-30 00:00:00")),
    (7, "HEAD", "/a", 200, 5, 0, "api-2", "10.0.0.4", None, ts("2026-07-30 00:10:00")),
    (8, "OPTIONS", "/a", 204, 15, 0, "api-3", "10.0.0.4", "curl/8", ts("2026-07-30 12:00:00")),
    (9, "CONNECT", "/d", 502, 7, 300, "api-3", "10.0.0.5", "curl/8", ts("2026-08-01 08:00:00")),
]

DIRTY_EXTRA = [
    (1, "GET", "/a", 200, 10, 100, "api-1", "10.0.0.1", "curl/8", ts("2026-07-30 05:00:00")),
    (None, "get", "/a", 200, -5, 10, "api-1", "10.0.0.1", "curl/8", ts("2026-07-30 06:00:00")),
    (None, "TRACE", "/a", None, 3, -1, None, "10.0.0.1", "curl/8", ts("2026-07-30 07:00:00")),
    (10, "TRACE", "/a", 200, None, None, "api-2", "10.0.0.1", "curl/8", ts("2026-08-02 00:00:00")),
    (11, None, "/a", 200, 1, 1, "api-2", "10.0.0.1", "curl/8", None),
]

SMALL_DIRTY = SMALL_CLEAN + DIRTY_EXTRA


def frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), RAW_SCHEMA)
