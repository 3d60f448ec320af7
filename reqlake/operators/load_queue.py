"""Validation and dry runs of queued load runs.

A run asks for the interval ``[interval_start, interval_end)`` to be loaded.
It can be applied only when both bounds are UTC midnights and the end lies
after the start; anything else would erase part of a day or load nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlake.functions.expressions import utc_date


def is_midnight(ts: str) -> Column:
    """True when a time is exactly a UTC midnight."""
    return F.col(ts) == F.col(ts).cast("date").cast("timestamp_ntz")


def validity(start: str = "interval_start", end: str = "interval_end") -> tuple[Column, Column]:
    """``(valid, reason)`` columns for a run's interval."""
    whole = is_midnight(start) & is_midnight(end)
    valid = F.coalesce(whole & (F.col(end) > F.col(start)), F.lit(False))
    reason = (
        F.when(valid, F.lit("ok"))
        .when(F.col(end) == F.col(start), F.lit("empty"))
        .when(F.col(end) < F.col(start), F.lit("reversed"))
        .otherwise(F.lit("not_whole_days"))
    )
    return valid, reason


def load_run_validation(load_runs: DataFrame) -> DataFrame:
    """Per run: valid, the whole UTC days it covers, and the reason (ok, empty, reversed, not_whole_days)."""
    valid, reason = validity()
    days = F.when(valid, F.datediff(utc_date("interval_end"), utc_date("interval_start"))).otherwise(0)
    return load_runs.select(
        "run_id",
        "run_type",
        valid.alias("valid"),
        days.cast("int").alias("days"),
        reason.alias("reason"),
    )


def load_run_preview(load_runs: DataFrame, source: DataFrame) -> DataFrame:
    """Per run: whether it is valid and how many source rows its interval matches.

    Each run is expanded to the UTC dates it touches (a reversed or empty run
    touches none). Source rows are matched to runs by an equi-join on their
    date and then filtered to the exact bounds, so every row is compared only
    with the runs that touch its date. Nothing is written.
    """
    valid, _ = validity()
    run_days = load_runs.where(F.col("interval_end") > F.col("interval_start")).select(
        "run_id",
        "interval_start",
        "interval_end",
        F.explode(
            F.sequence(
                utc_date("interval_start"),
                F.date_sub(utc_date(F.col("interval_end") - F.expr("INTERVAL 1 MICROSECOND")), 0),
            )
        ).alias("day"),
    )
    rows = source.where(F.col("created_at").isNotNull()).select(
        "created_at", utc_date("created_at").alias("day")
    )
    matched = (
        rows.join(run_days, "day")
        .where(
            (F.col("created_at") >= F.col("interval_start"))
            & (F.col("created_at") < F.col("interval_end"))
        )
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("matched_rows"))
    )
    runs = load_runs.select("run_id", valid.alias("valid"))
    # one row per queued run on both sides
    return runs.join(F.broadcast(matched), "run_id", "left").select(
        "run_id", "valid", F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows")
    )


# Reference SQL (DuckDB) over ``load_runs`` and ``requests``.
_VALID_SQL = """(interval_start = date_trunc('day', interval_start)
  AND interval_end = date_trunc('day', interval_end) AND interval_end > interval_start)"""

LOAD_RUN_VALIDATION_SQL = f"""
SELECT run_id, run_type, valid,
       (CASE WHEN valid THEN datediff('day', interval_start, interval_end) ELSE 0 END)::INTEGER AS days,
       CASE WHEN valid THEN 'ok' WHEN interval_end = interval_start THEN 'empty'
            WHEN interval_end < interval_start THEN 'reversed' ELSE 'not_whole_days' END AS reason
FROM (SELECT *, coalesce({_VALID_SQL}, false) AS valid FROM load_runs)
"""

LOAD_RUN_PREVIEW_SQL = f"""
SELECT r.run_id, coalesce({_VALID_SQL}, false) AS valid,
       (SELECT count(*) FROM requests q
        WHERE q.created_at >= r.interval_start AND q.created_at < r.interval_end)::BIGINT AS matched_rows
FROM load_runs r
"""
