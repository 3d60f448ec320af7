"""Physical plans: pruned scans, pushed filters, no Python in the hot path."""

import datetime as dt

from reqlake.operators import breakdowns, marts
from reqlake.operators.staging import stg_requests
from reqlake.plans import reports
from reqlake.sources import requests as src
from reqlake.sources.tables import read_archive, read_requests
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_filter_reaches_the_scan(spark):
    source = read_requests(spark, tables_dir("sf0.01") + "/requests.parquet")
    rows, _ = src.interval_extract(source, dt.date(2026, 8, 1), dt.date(2026, 8, 2))
    plan = plan_of(rows)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan
    assert "LessThan(created_at" in plan


def test_marts_read_only_the_columns_they_need(spark):
    staging = reports.staging(spark, tables_dir("sf0.01"))
    plan = plan_of(marts.mart_traffic_by_hour(staging))
    assert "ReadSchema: struct<response_size:bigint,created_at:timestamp_ntz>" in plan


def test_date_bounds_prune_archive_folders(spark, tmp_path):
    from reqlake.plans import refresh
    from tests.fixtures import SMALL_CLEAN, frame

    root = str(tmp_path / "raw")
    refresh.raw_partitioned_write(spark, frame(spark, SMALL_CLEAN), root)
    df = read_archive(spark, root, dt.date(2026, 7, 30), dt.date(2026, 7, 31))
    assert "PartitionFilters: [" in plan_of(df)
    assert sorted(r["id"] for r in df.collect()) == [6, 7, 8]
    import os

    from reqlake.sources.archive import day_folder

    day_files = [f for f in os.listdir(day_folder(root, dt.date(2026, 7, 30))) if f.endswith(".parquet")]
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == len(day_files) < len(df.inputFiles())


def test_no_python_udfs_in_any_report(spark):
    import inspect

    folder = tables_dir("sf0.001")
    jobs = [
        f
        for name, f in inspect.getmembers(reports, inspect.isfunction)
        if f.__module__ == reports.__name__
        and not name.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
        and name not in ("staging", "rules")
    ]
    assert len(jobs) > 40
    for job in jobs:
        plan = plan_of(job(spark, folder))
        for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
            assert python_node not in plan, job.__name__


def test_top_k_limits_rows_before_the_shuffle(spark):
    staging = stg_requests(read_archive(spark, tables_dir("sf0.01") + "/raw_requests.parquet"))
    plan = spark.createDataFrame([], "x int")  # keep the session warm
    del plan
    text = plan_of(breakdowns.top_paths_by_day(staging))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_slow_requests_broadcast_the_daily_p99(spark):
    text = plan_of(reports.slow_requests_by_day(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
