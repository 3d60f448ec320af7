"""Jobs that write: archive loads, mart rebuilds, checks and gated publishing.

Every job is safe to rerun. A load replaces whole UTC days of the archive and
nothing else; a rebuild replaces each stored mart entirely; publishing
replaces each serving table entirely, and only after every check passed on
the stored copies, so the rows checked are the rows exported.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reqlake.functions.expressions import partition_date
from reqlake.operators import load_queue, marts, quality, rollups
from reqlake.operators.staging import stg_requests
from reqlake.schema import MART_NAMES
from reqlake.sources import archive
from reqlake.sources.serving import ServingStore
from reqlake.sources.tables import read_archive

REPORT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


class ChecksFailed(RuntimeError):
    """Raised when a check fails; serving tables were left unchanged."""

    def __init__(self, failed: Sequence[quality.Rule], report: list):
        failures = {int(row["rule_id"]): row["failures"] for row in report}
        names = ", ".join(f"{r.model}.{r.column_name}:{r.check_name} ({failures[r.rule_id]} failures)" for r in failed)
        super().__init__(f"{len(failed)} of {len(report)} checks failed: {names}")
        self.failed = list(failed)
        self.report = report


# --- marts ---------------------------------------------------------------------
#
# Stored layout under ``marts_root``: the latency mart and ``request_sums`` (additive
# sums per upstream and hour) are partitioned by ``mart_day``, so one day can be replaced
# without touching the rest. The other three marts are small and rolled up from
# ``request_sums`` after every change. A full rebuild reads the archive once for each
# partitioned table; a refresh of some days reads only those days' partitions.

DAY_KEY = "mart_day"
REQUEST_SUMS = "request_sums"
_BY_DAY = {"mart_latency_percentiles": "day", REQUEST_SUMS: "hour"}
_ROLLED_UP = {
    "mart_traffic_by_hour": rollups.traffic_by_hour,
    "mart_error_rate": rollups.error_rate_by_day,
    "mart_traffic_by_upstream": rollups.traffic_by_upstream,
}
_STORED_SCHEMAS = {
    "mart_traffic_by_hour": "hour timestamp_ntz, total_requests bigint, total_response_bytes bigint",
    "mart_latency_percentiles": "day timestamp_ntz, total_requests bigint, p50_duration_ms double, "
    "p95_duration_ms double, p99_duration_ms double",
    "mart_error_rate": "day timestamp_ntz, total_requests bigint, error_requests bigint, error_rate double",
    "mart_traffic_by_upstream": "upstream string, total_requests bigint, avg_duration_ms double, "
    "error_requests bigint",
    REQUEST_SUMS: "upstream string, hour timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in rollups.SUMS),
}


# Beside the marts: which archive files they were computed from, one row per day.
ARCHIVE_RECORD = "archive_record"
RECORD_SCHEMA = "day date, files string"


def mart_path(marts_root: str, name: str) -> str:
    """Where a stored mart lives under ``marts_root``."""
    return f"{marts_root.rstrip('/')}/{name}"


def _write_by_day(spark: SparkSession, name: str, df: DataFrame, marts_root: str, days=None) -> None:
    """Store a day-keyed table: all of it, or only ``days`` (empty days cleared), few files a day."""
    keyed = df.withColumn(DAY_KEY, F.col(_BY_DAY[name]).cast("date")).hint("rebalance", F.col(DAY_KEY))
    writer = keyed.write.partitionBy(DAY_KEY)
    path = mart_path(marts_root, name)
    if days is None:
        # replace every day, whatever the session's default overwrite mode
        writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(path)
        return
    observation = Observation(f"refresh_{name}")
    keyed = keyed.observe(observation, F.collect_set(F.col(DAY_KEY).cast("string")).alias("days"))
    keyed.write.partitionBy(DAY_KEY).option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).parquet(path)
    metrics = archive.observed_or_empty(observation, keyed)
    written = {dt.date.fromisoformat(d) for d in (metrics.get("days") or [])}
    for day in days:
        if day not in written:
            spark.createDataFrame([], _STORED_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{path}/{DAY_KEY}={day.isoformat()}"
            )


def _write_flat(name: str, df: DataFrame, marts_root: str) -> None:
    df.write.mode("overwrite").parquet(mart_path(marts_root, name))


def _read_stored(spark: SparkSession, marts_root: str, name: str) -> DataFrame:
    schema = _STORED_SCHEMAS[name] + (f", {DAY_KEY} date" if name in _BY_DAY else "")
    df = spark.read.schema(schema).parquet(mart_path(marts_root, name))
    return df.drop(DAY_KEY) if name in _BY_DAY else df


def _parallel(tasks) -> None:
    """Run independent Spark jobs together so the scheduler overlaps their stages."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def _store_from(spark: SparkSession, staging: DataFrame, marts_root: str, days=None) -> None:
    """Store the tables kept by day from ``staging``, all of them or only ``days``, and roll the other marts up."""
    by_day = {
        "mart_latency_percentiles": marts.mart_latency_percentiles(staging),
        REQUEST_SUMS: rollups.request_sums(staging),
    }
    _parallel(functools.partial(_write_by_day, spark, name, df, marts_root, days) for name, df in by_day.items())
    sums = _read_stored(spark, marts_root, REQUEST_SUMS)
    _parallel(functools.partial(_write_flat, name, roll_up(sums), marts_root) for name, roll_up in _ROLLED_UP.items())


def store_marts(spark: SparkSession, staging: DataFrame, marts_root: str) -> None:
    """Build every mart from ``staging`` in two passes and store it, replacing all earlier copies."""
    _store_from(spark, staging, marts_root)


def refresh_marts_for_days(spark: SparkSession, archive_root: str, marts_root: str, days) -> None:
    """Recompute the stored marts for ``days`` only, from those archive partitions.

    Latency and the sums per upstream and hour are replaced day by day (a day left without
    rows is cleared); the other marts are rolled up again from the sums. The stored
    marts then equal a full rebuild over the whole archive, at the cost of reading the
    refreshed days only.
    """
    days = sorted(set(days))
    staging = stg_requests(read_archive(spark, archive_root).where(partition_date().isin(days)))
    _store_from(spark, staging, marts_root, days)


def refresh_marts(spark: SparkSession, archive_root: str, marts_root: str) -> None:
    """Bring the stored marts up to date with the archive, whoever changed it.

    Each refresh keeps a digest of every archive day's files beside the marts. Days
    whose digest differs now, by any load since, are recomputed; without that
    record, or a stored mart, everything is rebuilt. The record is taken before the archive
    is read, so a load that runs meanwhile is picked up by the next refresh.
    """
    files = archive.day_files(spark, archive_root)
    record = mart_path(marts_root, ARCHIVE_RECORD)
    if archive.path_exists(spark, record) and stored_marts_exist(spark, marts_root):
        known = {r["day"]: r["files"] for r in spark.read.schema(RECORD_SCHEMA).parquet(record).collect()}
        changed = [day for day in files.keys() | known.keys() if files.get(day) != known.get(day)]
        if changed:
            refresh_marts_for_days(spark, archive_root, marts_root, changed)
    else:
        store_marts(spark, stg_requests(read_archive(spark, archive_root)), marts_root)
    rows = spark.createDataFrame(list(files.items()), RECORD_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(record)


def stored_mart_totals(spark: SparkSession, marts_root: str) -> DataFrame:
    """``mart``, ``row_count`` and ``total_requests`` of the four stored marts."""
    total = F.coalesce(F.sum("total_requests"), F.lit(0)).cast("long")
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total_requests")).select(
            F.lit(name).alias("mart"), "row_count", "total_requests"
        )
        for name, df in read_stored_marts(spark, marts_root).items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def stored_marts_exist(spark: SparkSession, marts_root: str) -> bool:
    from reqlake.sources.archive import path_exists

    return all(path_exists(spark, mart_path(marts_root, n)) for n in [*MART_NAMES, REQUEST_SUMS])


def mart_order(name: str) -> list:
    """Sort order of a stored mart when it is read back."""
    return {
        "mart_traffic_by_hour": [F.asc_nulls_last("hour")],
        "mart_latency_percentiles": [F.asc_nulls_last("day")],
        "mart_error_rate": [F.asc_nulls_last("day")],
        "mart_traffic_by_upstream": [F.desc("total_requests"), F.asc_nulls_last("upstream")],
    }[name]


def store_mart(spark: SparkSession, name: str, mart: DataFrame, marts_root: str) -> DataFrame:
    """Store one mart, replacing its previous copy, and return the stored rows in mart order."""
    if name in _BY_DAY:
        _write_by_day(spark, name, mart, marts_root)
    else:
        _write_flat(name, mart, marts_root)
    return _read_stored(spark, marts_root, name).orderBy(*mart_order(name))


def read_stored_marts(spark: SparkSession, marts_root: str) -> dict[str, DataFrame]:
    """The four stored marts, read back in full."""
    return {name: _read_stored(spark, marts_root, name) for name in MART_NAMES}


def stored_mart_counts(spark: SparkSession, marts_root: str) -> DataFrame:
    """``mart, row_count`` for the four stored marts, read back from storage."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, df in read_stored_marts(spark, marts_root).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_from_raw(spark: SparkSession, archive_root: str, marts_root: str) -> DataFrame:
    """Rebuild staging and the four marts from the archive alone and store them."""
    store_marts(spark, stg_requests(read_archive(spark, archive_root)), marts_root)
    return stored_mart_counts(spark, marts_root)


# --- checks and publishing ---------------------------------------------------------


def evaluate_checks(
    spark: SparkSession, archive_root: str, marts_root: str, rules: Sequence[quality.Rule]
) -> list:
    """Run every rule on staging (from the archive) and the stored marts; 1 row per rule."""
    return report_of(spark, stg_requests(read_archive(spark, archive_root)), marts_root, rules)


def report_of(spark: SparkSession, staging: DataFrame, marts_root: str, rules: Sequence[quality.Rule]) -> list:
    """The result of every rule on the given staging rows and the stored marts."""
    return quality.rule_failures({"stg_requests": staging, **read_stored_marts(spark, marts_root)}, rules).collect()


def failed_rules(rules: Sequence[quality.Rule], report: list) -> list[quality.Rule]:
    passed = {int(r["rule_id"]): bool(r["passed"]) for r in report}
    return [r for r in rules if not passed[r.rule_id]]


def export_marts(spark: SparkSession, marts_root: str, store: ServingStore) -> DataFrame:
    """Replace each serving table with its stored mart; ``table_name, rows_exported``."""
    exported = [(name, store.replace(name, df)) for name, df in read_stored_marts(spark, marts_root).items()]
    return spark.createDataFrame(exported, "table_name string, rows_exported bigint")


def publish_if_sound(
    spark: SparkSession, staging: DataFrame, marts_root: str, rules: Sequence[quality.Rule], store: ServingStore
) -> list:
    """Export the stored marts if every rule passes on them and on ``staging``, else raise ``ChecksFailed``."""
    report = report_of(spark, staging, marts_root, rules)
    failed = failed_rules(rules, report)
    if failed:
        raise ChecksFailed(failed, report)
    export_marts(spark, marts_root, store)
    return report


def gated_publish(
    spark: SparkSession,
    archive_root: str,
    marts_root: str,
    rules: Sequence[quality.Rule],
    store: ServingStore,
) -> DataFrame:
    """Publish the stored marts only when every rule passes, else raise ``ChecksFailed``."""
    report = publish_if_sound(spark, stg_requests(read_archive(spark, archive_root)), marts_root, rules, store)
    return spark.createDataFrame(
        [(len(report), 0, True)], "checks_run bigint, checks_failed bigint, published boolean"
    )


# --- archive loads ---------------------------------------------------------------


def next_day(day: dt.date) -> dt.date:
    """The following UTC day."""
    return day + dt.timedelta(days=1)


def raw_partitioned_write(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Write source rows into a new partitioned folder and read them back."""
    archive.write_partitioned(source, root)
    return read_archive(spark, root)


def reload_day(spark: SparkSession, source: DataFrame, day: dt.date, archive_root: str) -> DataFrame:
    """Replace one day of the archive from the source; the whole archive read back."""
    archive.replace_days(spark, source, archive_root, day, next_day(day))
    return read_archive(spark, archive_root)


def load_empty_day(spark: SparkSession, source: DataFrame, day: dt.date, archive_root: str) -> DataFrame:
    """Reload a day; one row per partition afterwards (``day, row_count``)."""
    archive.replace_days(spark, source, archive_root, day, next_day(day))
    return archive.partition_row_counts(spark, archive_root)


def backfill_range(
    spark: SparkSession, source: DataFrame, first_day, end_day, archive_root: str
) -> DataFrame:
    """Load every day of ``[first_day, end_day)`` in one job.

    One filtered read of the source and one dynamic overwrite replace all the
    days that have rows; the days without rows get empty partitions. Returns
    ``day, rows_loaded, rows_before`` per day of the range. A range that is
    not whole UTC days is rejected before anything is written.
    """
    days = archive.whole_days(first_day, end_day)
    before = archive.day_row_counts(spark, archive_root, days)
    archive.replace_days(spark, source, archive_root, days[0], next_day(days[-1]))
    after = archive.day_row_counts(spark, archive_root, days)
    return spark.createDataFrame(
        [(d, after[d], before[d]) for d in days], "day date, rows_loaded bigint, rows_before bigint"
    )


def daily_refresh(
    spark: SparkSession,
    source: DataFrame,
    day: dt.date,
    archive_root: str,
    marts_root: str,
    rules: Sequence[quality.Rule],
    store: ServingStore,
) -> DataFrame:
    """Load day ``day``, rebuild and store the marts, check, publish if all pass.

    Returns the check report (``model, column_name, check_name, failures,
    passed``). When a check fails, the archive and the stored marts keep the
    new rows, the serving tables keep their old rows and ``ChecksFailed`` is
    raised naming the failed checks. Rerunning for the same day changes
    nothing.
    """
    archive.replace_days(spark, source, archive_root, day, next_day(day))
    refresh_marts(spark, archive_root, marts_root)
    report = publish_if_sound(spark, stg_requests(read_archive(spark, archive_root)), marts_root, rules, store)
    rows = [(r["model"], r["column_name"], r["check_name"], r["failures"], r["passed"]) for r in report]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# --- the load queue ----------------------------------------------------------------

RUN_LOG_SCHEMA = "run_id bigint, status string, reason string, first_day date, end_day date"


def _logged_runs(spark: SparkSession, run_log: str) -> dict[int, tuple]:
    if not archive.path_exists(spark, run_log):
        return {}
    rows = spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log).collect()
    return {int(r["run_id"]): (r["status"], r["first_day"], r["end_day"]) for r in rows}


def replay_load_runs(
    spark: SparkSession,
    load_runs: DataFrame,
    source: DataFrame,
    archive_root: str,
    run_log: str,
) -> DataFrame:
    """Apply queued runs in ``queued_at`` order (ties by ``run_id``), rejecting invalid ones.

    Each run is recorded in ``run_log`` as ``applied`` or ``rejected`` once it
    is done, and runs already recorded are skipped, so a stopped replay
    resumes where it left off; a run interrupted before being recorded is
    simply applied again, which replaces the same days with the same rows.
    Returns one row per archive partition afterwards: ``day, row_count,
    reloaded``.
    """
    validated = load_queue.load_run_validation(load_runs).join(
        load_runs.select("run_id", "queued_at", "interval_start", "interval_end"), "run_id"
    )
    queue = validated.orderBy("queued_at", "run_id").collect()
    done = _logged_runs(spark, run_log)
    for run in queue:
        run_id = int(run["run_id"])
        if run_id in done:
            continue
        if run["valid"]:
            first = run["interval_start"].date()
            end = run["interval_end"].date()
            archive.replace_days(spark, source, archive_root, first, end)
            entry = (run_id, "applied", run["reason"], first, end)
        else:
            entry = (run_id, "rejected", run["reason"], None, None)
        spark.createDataFrame([entry], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(run_log)
        done[run_id] = entry[1:2] + entry[3:]
    covered = sorted(
        {
            first + dt.timedelta(days=i)
            for status, first, end in done.values()
            if status == "applied"
            for i in range((end - first).days)
        }
    )
    reloaded = spark.createDataFrame([(d, True) for d in covered], "day date, reloaded boolean")
    counts = archive.partition_row_counts(spark, archive_root)
    # one row per archive day on both sides
    return (
        counts.join(F.broadcast(reloaded), "day", "left")
        .select("day", "row_count", F.coalesce("reloaded", F.lit(False)).alias("reloaded"))
        .orderBy("day")
    )


def incremental_mart_refresh(
    spark: SparkSession,
    load_runs: DataFrame,
    source: DataFrame,
    archive_root: str,
    marts_root: str,
    run_log: str,
) -> DataFrame:
    """Apply the load queue, then recompute the stored marts for the days that it changed.

    The stored marts then equal a full rebuild. Returns their sizes and request totals.
    """
    replay_load_runs(spark, load_runs, source, archive_root, run_log)
    refresh_marts(spark, archive_root, marts_root)
    return stored_mart_totals(spark, marts_root)


def archive_days(spark: SparkSession, archive_root: str) -> list[dt.date]:
    """Days that hold rows in the archive (a list bounded by the history's length)."""
    rows = read_archive(spark, archive_root).select(partition_date().alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)
