"""Reads of the source request table: interval extracts, dry runs and samples.

The source is any DataFrame with the ten raw columns: a JDBC read
(``reqlake.sources.jdbc``) in production or a Parquet table. Interval
predicates are plain comparisons on ``created_at``, so they reach the source
as pushed filters (a ``WHERE`` clause over JDBC, row-group pruning on
Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reqlake.functions.expressions import interval_filter
from reqlake.schema import PREVIEW_COLUMNS, RAW_COLUMNS


def interval_rows(source: DataFrame, start, end, columns=RAW_COLUMNS) -> DataFrame:
    """Source rows with ``start <= created_at < end``; NULL times never match."""
    return source.where(interval_filter("created_at", start, end)).select(*columns)


def time_order() -> list:
    """Time order with tie-breakers.

    Order among equal times is free; the extra keys let the range partitioner
    split a run of rows sharing one timestamp across several tasks.
    """
    return [F.asc_nulls_last("created_at"), F.asc_nulls_last("id"), F.asc_nulls_last("path")]


def interval_extract(
    source: DataFrame, start, end, observation: Observation | None = None
) -> tuple[DataFrame, Observation]:
    """The ten raw columns of an interval in time order, and its matched-row count.

    The count is an observed metric of the same scan: it is filled in when the
    returned DataFrame is first executed (``observation.get["matched_rows"]``).
    """
    observation = observation or Observation("interval_extract")
    ordered = interval_rows(source, start, end).orderBy(*time_order())
    # observed above the sort: the sort's sampling pass must not count rows
    return ordered.observe(observation, F.count(F.lit(1)).alias("matched_rows")), observation


def interval_preview(source: DataFrame, start, end) -> DataFrame:
    """Dry run of an extract: seven columns in time order plus ``matched_rows``.

    Nothing is written. The match count is a scalar subquery over the same
    filtered scan, attached to every row.
    """
    rows = interval_rows(source, start, end, PREVIEW_COLUMNS)
    matched = rows.agg(F.count(F.lit(1))).scalar()
    return rows.select(*PREVIEW_COLUMNS, matched.alias("matched_rows")).orderBy(*time_order())


def latest_requests(source: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows (NULL times first, then id descending, NULL ids first).

    The sort runs as a per-task top-``n`` (``TakeOrderedAndProject``); the
    table's total row count rides along as a scalar subquery.
    """
    newest = source.orderBy(
        F.desc_nulls_first("created_at"), F.desc_nulls_first("id")
    ).limit(n)
    total = source.agg(F.count(F.lit(1))).scalar()
    return newest.select(*PREVIEW_COLUMNS, total.alias("total_rows"))


def total_count(source: DataFrame) -> DataFrame:
    """Rows in the whole table; 0 when it is empty."""
    return source.agg(F.count(F.lit(1)).alias("total_rows"))


# Reference SQL (DuckDB) over ``requests`` and ``raw_requests``; the interval
# is the whole source span, from its first midnight to the one after its end.
_SPAN = """created_at >= (SELECT date_trunc('day', min(created_at)) FROM requests)
  AND created_at < (SELECT date_trunc('day', max(created_at)) + INTERVAL 1 DAY FROM requests)"""

INTERVAL_EXTRACT_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM requests WHERE {_SPAN}"

INTERVAL_PREVIEW_SQL = f"""
SELECT {', '.join(PREVIEW_COLUMNS)}, (count(*) OVER ())::BIGINT AS matched_rows
FROM requests WHERE {_SPAN}
"""

LATEST_REQUESTS_SQL = f"""
SELECT {', '.join(PREVIEW_COLUMNS)}, (SELECT count(*) FROM requests)::BIGINT AS total_rows
FROM requests ORDER BY created_at DESC NULLS FIRST, id DESC NULLS FIRST LIMIT 5
"""

RAW_SCAN_SQL = "SELECT * FROM raw_requests"
