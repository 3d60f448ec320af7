"""Read-only jobs over a folder of tables (``<tables_dir>/<name>.parquet``).

Each job takes ``(spark, tables_dir)``: ``requests`` is the source table,
``raw_requests`` the archive content (the ten raw columns plus ``year``,
``month`` and ``day``), ``check_rules`` the declared checks and ``load_runs``
the load queue. Staging and every mart are rebuilt from ``raw_requests``
as the staging and mart operators define them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlake.operators import approx, breakdowns, concurrency, endpoints, marts, quality, reconcile, sessions, surges
from reqlake.operators import load_queue as queue
from reqlake.operators.staging import dedup_requests as _dedup
from reqlake.operators.staging import stg_requests as _staging
from reqlake.sources import requests as src
from reqlake.sources.tables import TableFolder


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _staging(TableFolder(spark, tables_dir).raw_requests())


def rules(spark: SparkSession, tables_dir: str) -> list[quality.Rule]:
    return quality.load_rules(TableFolder(spark, tables_dir).check_rules())


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).requests()


def source_span(source: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """``[first midnight, midnight after the last row)`` of the source's times."""
    lo, hi = source.agg(F.min("created_at"), F.max("created_at")).first()
    if lo is None:
        today = dt.datetime.combine(dt.date.today(), dt.time(0))
        return today, today
    start = dt.datetime.combine(lo.date(), dt.time(0))
    end = dt.datetime.combine(hi.date() + dt.timedelta(days=1), dt.time(0))
    return start, end


# --- staging and marts -------------------------------------------------------


def stg_requests(spark, tables_dir):
    """Staging over the archive, also registered as the temporary view ``stg_requests``."""
    view = staging(spark, tables_dir)
    view.createOrReplaceTempView("stg_requests")
    return view


def mart_traffic_by_hour(spark, tables_dir):
    return marts.mart_traffic_by_hour(staging(spark, tables_dir))


def mart_latency_percentiles(spark, tables_dir):
    return marts.mart_latency_percentiles(staging(spark, tables_dir))


def mart_error_rate(spark, tables_dir):
    return marts.mart_error_rate(staging(spark, tables_dir))


def mart_traffic_by_upstream(spark, tables_dir):
    return marts.mart_traffic_by_upstream(staging(spark, tables_dir))


def overview_metrics(spark, tables_dir):
    stg = staging(spark, tables_dir)
    return marts.overview_metrics(marts.mart_latency_percentiles(stg), marts.mart_error_rate(stg))


def mart_consistency(spark, tables_dir):
    stg = staging(spark, tables_dir)
    return marts.mart_consistency(stg, marts.build_marts(stg))


def dedup_requests(spark, tables_dir):
    return _dedup(staging(spark, tables_dir))


def dedup_error_rate_by_day(spark, tables_dir):
    return marts.mart_error_rate(_dedup(staging(spark, tables_dir)))


def dedup_traffic_by_upstream(spark, tables_dir):
    return marts.mart_traffic_by_upstream(_dedup(staging(spark, tables_dir)))


# --- breakdowns --------------------------------------------------------------


def traffic_by_method(spark, tables_dir):
    return breakdowns.traffic_by_method(staging(spark, tables_dir))


def status_code_by_day(spark, tables_dir):
    return breakdowns.status_code_by_day(staging(spark, tables_dir))


def latency_percentiles_by_upstream_day(spark, tables_dir):
    return breakdowns.latency_percentiles_by_upstream_day(staging(spark, tables_dir))


def error_rate_by_upstream_day(spark, tables_dir):
    return breakdowns.error_rate_by_upstream_day(staging(spark, tables_dir))


def hourly_latency_percentiles(spark, tables_dir):
    return breakdowns.hourly_latency_percentiles(staging(spark, tables_dir))


def error_rate_by_hour(spark, tables_dir):
    return breakdowns.error_rate_by_hour(staging(spark, tables_dir))


def top_paths_by_day(spark, tables_dir):
    return breakdowns.top_paths_by_day(staging(spark, tables_dir))


def top_clients_by_day(spark, tables_dir):
    return breakdowns.top_clients_by_day(staging(spark, tables_dir))


def latency_percentiles_by_path(spark, tables_dir):
    return breakdowns.latency_percentiles_by_path(staging(spark, tables_dir))


def response_bytes_by_upstream_hour(spark, tables_dir):
    return breakdowns.response_bytes_by_upstream_hour(staging(spark, tables_dir))


def user_agent_by_day(spark, tables_dir):
    return breakdowns.user_agent_by_day(staging(spark, tables_dir))


def busiest_hours(spark, tables_dir):
    return breakdowns.busiest_hours(staging(spark, tables_dir))


def slow_requests_by_day(spark, tables_dir):
    return breakdowns.slow_requests_by_day(staging(spark, tables_dir))


def upstream_health_by_day(spark, tables_dir):
    return breakdowns.upstream_health_by_day(staging(spark, tables_dir))


def upstream_name_variants(spark, tables_dir):
    return breakdowns.upstream_name_variants(staging(spark, tables_dir))


# --- approximate -------------------------------------------------------------


def approx_latency_percentiles_by_day(spark, tables_dir):
    return approx.approx_latency_percentiles_by_day(staging(spark, tables_dir))


def approx_latency_percentiles_by_upstream(spark, tables_dir):
    return approx.approx_latency_percentiles_by_upstream(staging(spark, tables_dir))


def approx_distinct_clients_by_day(spark, tables_dir):
    return approx.approx_distinct_clients_by_day(staging(spark, tables_dir))


def approx_distinct_paths_by_upstream(spark, tables_dir):
    return approx.approx_distinct_paths_by_upstream(staging(spark, tables_dir))


def approx_top_paths(spark, tables_dir):
    return approx.approx_top_paths(staging(spark, tables_dir))


def approx_unique_request_ids(spark, tables_dir):
    return approx.approx_unique_request_ids(staging(spark, tables_dir))


# --- checks ------------------------------------------------------------------


def _staging_rules(spark, tables_dir, check_name=None):
    return [
        r
        for r in rules(spark, tables_dir)
        if r.model == "stg_requests" and (check_name is None or r.check_name == check_name)
    ]


def check_suite(spark, tables_dir):
    stg = staging(spark, tables_dir)
    models = {"stg_requests": stg, **marts.build_marts(stg)}
    return quality.rule_failures(models, rules(spark, tables_dir))


def check_not_null(spark, tables_dir):
    return quality.violating_rows(
        staging(spark, tables_dir), _staging_rules(spark, tables_dir, "not_null")
    )


def check_non_negative(spark, tables_dir):
    return quality.violating_rows(
        staging(spark, tables_dir), quality.default_rules("stg_requests", "non_negative")
    )


def check_unique(spark, tables_dir):
    rule = quality.default_rules("stg_requests", "unique")[0]
    return quality.duplicate_values(staging(spark, tables_dir), rule.column_name)


def check_accepted_values(spark, tables_dir):
    rule = _staging_rules(spark, tables_dir, "accepted_values")[0]
    return quality.accepted_values_violations(staging(spark, tables_dir), rule)


def row_check_failures(spark, tables_dir):
    return quality.row_check_failures(staging(spark, tables_dir), _staging_rules(spark, tables_dir))


def checks_by_day(spark, tables_dir):
    return quality.checks_by_day(staging(spark, tables_dir), _staging_rules(spark, tables_dir))


def client_path_sessions(spark, tables_dir):
    return sessions.client_path_sessions(staging(spark, tables_dir))


# --- source reads ------------------------------------------------------------


def interval_extract(spark, tables_dir, start=None, end=None, matched=None):
    """The whole source span unless an interval is given; see ``src.interval_extract``.

    Pass an ``Observation`` as ``matched`` to read the number of matched rows
    (``matched_rows``) from it once the result has been computed.
    """
    source = _source(spark, tables_dir)
    if start is None or end is None:
        start, end = source_span(source)
    rows, _ = src.interval_extract(source, start, end, matched)
    return rows


def interval_preview(spark, tables_dir, start=None, end=None):
    source = _source(spark, tables_dir)
    if start is None or end is None:
        start, end = source_span(source)
    return src.interval_preview(source, start, end)


def latest_requests(spark, tables_dir):
    return src.latest_requests(_source(spark, tables_dir))


def raw_scan(spark, tables_dir):
    return TableFolder(spark, tables_dir).raw_requests()


# --- archive versus source ---------------------------------------------------


def _pair(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return t.requests(), t.raw_requests()


def archive_reconciliation(spark, tables_dir):
    return reconcile.archive_reconciliation(*_pair(spark, tables_dir))


def late_rows(spark, tables_dir):
    return reconcile.late_rows(*_pair(spark, tables_dir))


def archive_only_rows(spark, tables_dir):
    return reconcile.archive_only_rows(*_pair(spark, tables_dir))


def days_to_reload(spark, tables_dir):
    return reconcile.days_to_reload(*_pair(spark, tables_dir))


def endpoint_weekly_changes(spark, tables_dir):
    return endpoints.endpoint_weekly_changes(staging(spark, tables_dir))


def error_surge_drivers(spark, tables_dir):
    return surges.error_surge_drivers(staging(spark, tables_dir))


def upstream_peak_concurrency(spark, tables_dir):
    return concurrency.upstream_peak_concurrency(staging(spark, tables_dir))


# --- load queue --------------------------------------------------------------


def load_run_validation(spark, tables_dir):
    return queue.load_run_validation(TableFolder(spark, tables_dir).load_runs())


def load_run_preview(spark, tables_dir):
    t = TableFolder(spark, tables_dir)
    return queue.load_run_preview(t.load_runs(), t.requests())


# --- anomalies -----------------------------------------------------------------


def latency_anomaly_detection(spark, tables_dir):
    from reqlake.operators.anomaly import latency_anomaly_detection as detect

    return detect(staging(spark, tables_dir))


def upstream_error_bursts(spark, tables_dir):
    from reqlake.operators.anomaly import upstream_error_bursts as bursts

    return bursts(staging(spark, tables_dir))
