"""The staging view and its optional de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlake.schema import RAW_COLUMNS, STAGING_COLUMNS, STAGING_RENAMES


def stg_requests(archive: DataFrame) -> DataFrame:
    """Every archive row with four columns renamed and the partition keys dropped.

    Nothing is filtered, trimmed, recased or de-duplicated, so dirty rows reach
    the marts and the checks exactly as they were loaded.
    """
    cols = []
    for c in RAW_COLUMNS:
        expr = F.col(c)
        if c == "created_at":
            expr = expr.cast("timestamp_ntz")
        cols.append(expr.alias(STAGING_RENAMES.get(c, c)))
    return archive.select(*cols)


# Tie-break order after requested_at: the remaining columns, compared in turn.
DEDUP_ORDER = [
    "requested_at",
    "http_method",
    "request_path",
    "status_code",
    "duration_ms",
    "response_size",
    "upstream",
    "client_ip",
    "user_agent",
]


def newest_row() -> F.Column:
    """The greatest row of a group in ``DEDUP_ORDER`` (NULL fields lowest)."""
    return F.max(F.struct(*[F.col(c) for c in DEDUP_ORDER]))


def dedup_requests(staging: DataFrame) -> DataFrame:
    """One row per non-NULL ``request_id``, the newest; NULL-id rows all kept.

    The newest row is the one with the latest ``requested_at`` (a NULL time
    loses to any time), then the greatest remaining columns in
    ``DEDUP_ORDER``, NULLs lowest and text by code point. It is a ``max`` over
    a struct, a plain aggregate with map-side combining, so an id repeated
    millions of times collapses before the shuffle instead of being sorted
    in one task.
    """
    kept = (
        staging.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(newest_row().alias("best"))
        .select("request_id", *[F.col(f"best.{c}").alias(c) for c in DEDUP_ORDER])
    )
    no_id = staging.where(F.col("request_id").isNull())
    return kept.select(*STAGING_COLUMNS).unionByName(no_id.select(*STAGING_COLUMNS))


# Reference SQL (DuckDB) over a ``raw_requests`` view: the staging rows.
STAGING_SQL = """
SELECT id AS request_id, method AS http_method, path AS request_path, status_code,
       duration_ms, response_size, upstream, client_ip, user_agent,
       CAST(created_at AS TIMESTAMP) AS requested_at
FROM raw_requests
"""

def with_staging(body: str, **ctes: str) -> str:
    """Reference SQL ``body`` preceded by the ``stg`` view and further named views."""
    parts = [f"stg AS ({STAGING_SQL})"] + [f"{name} AS ({sql})" for name, sql in ctes.items()]
    return "WITH " + ",\n".join(parts) + "\n" + body


# Reference SQL: staging with one newest row per non-NULL id, NULL ids kept.
DEDUP_BODY = """
SELECT request_id, http_method, request_path, status_code, duration_ms, response_size,
       upstream, client_ip, user_agent, requested_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY request_id
        ORDER BY requested_at DESC NULLS LAST, http_method DESC NULLS LAST,
                 request_path DESC NULLS LAST, status_code DESC NULLS LAST,
                 duration_ms DESC NULLS LAST, response_size DESC NULLS LAST,
                 upstream DESC NULLS LAST, client_ip DESC NULLS LAST,
                 user_agent DESC NULLS LAST) AS rn
      FROM stg WHERE request_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM stg WHERE request_id IS NULL
"""

STAGING_VIEW_SQL = with_staging("SELECT * FROM stg")
DEDUP_SQL = with_staging(DEDUP_BODY)
