"""Marts, samples and check counts on small inputs with hand-computed answers."""

import datetime as dt

from reqlake.operators import marts, quality
from reqlake.operators.staging import dedup_requests, stg_requests
from reqlake.sources.requests import interval_extract, latest_requests
from tests.compare import assert_same_rows
from tests.fixtures import SMALL_CLEAN, SMALL_DIRTY, frame, ts


def test_hourly_traffic(spark):
    got = marts.mart_traffic_by_hour(stg_requests(frame(spark, SMALL_CLEAN))).collect()
    assert [tuple(r) for r in got] == [
        (ts("2026-07-29 00:00:00"), 2, 300),
        (ts("2026-07-29 01:00:00"), 2, 50),
        (ts("2026-07-29 23:00:00"), 1, 25),
        (ts("2026-07-30 00:00:00"), 2, 10),
        (ts("2026-07-30 12:00:00"), 1, 0),
        (ts("2026-08-01 08:00:00"), 1, 300),
    ]


def test_daily_latency(spark):
    got = marts.mart_latency_percentiles(stg_requests(frame(spark, SMALL_CLEAN))).collect()
    expected = [
        (ts("2026-07-29 00:00:00"), 5, 30.0, 88.0, 97.6),
        (ts("2026-07-30 00:00:00"), 3, 5.0, 14.0, 14.8),
        (ts("2026-08-01 00:00:00"), 1, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(got, [dict(zip(got[0].asDict(), e)) for e in expected], list(got[0].asDict()))
    assert [r["day"] for r in got] == sorted(r["day"] for r in got)


def test_daily_error_rate(spark):
    got = marts.mart_error_rate(stg_requests(frame(spark, SMALL_CLEAN))).collect()
    assert [tuple(r) for r in got] == [
        (ts("2026-07-29 00:00:00"), 5, 1, 0.2),
        (ts("2026-07-30 00:00:00"), 3, 1, 0.3333),
        (ts("2026-08-01 00:00:00"), 1, 1, 1.0),
    ]


def test_upstream_traffic(spark):
    got = marts.mart_traffic_by_upstream(stg_requests(frame(spark, SMALL_CLEAN))).collect()
    assert [tuple(r) for r in got] == [("api-1", 4, 17.5, 1), ("api-2", 3, 45.0, 1), ("api-3", 2, 11.0, 1)]


def test_rounding_ties_go_away_from_zero(spark):
    from pyspark.sql import functions as F

    from reqlake.functions.expressions import rounded_ratio

    rows = spark.createDataFrame([(57, 800), (1, 8), (-1, 8), (-1, 200000), (0, 3), (5, 0)], "e long, n long")
    got = [r[0] for r in rows.select(rounded_ratio("e", "n", 4)).collect()]
    assert got == [0.0713, 0.125, -0.125, 0.0, 0.0, None]
    two = [r[0] for r in rows.select(rounded_ratio(F.col("e"), F.lit(200), 2)).collect()]
    assert two == [0.29, 0.01, -0.01, -0.01, 0.0, 0.03]


def test_latest_requests_newest_first(spark):
    got = latest_requests(frame(spark, SMALL_CLEAN)).collect()
    assert [r["id"] for r in got] == [9, 8, 7, 6, 5]
    assert {r["total_rows"] for r in got} == {9}


def test_latest_requests_put_null_times_first(spark):
    got = latest_requests(frame(spark, SMALL_DIRTY)).collect()
    assert [r["id"] for r in got] == [11, 10, 9, 8, None]


def test_interval_is_half_open(spark):
    rows, observation = interval_extract(frame(spark, SMALL_CLEAN), dt.date(2026, 7, 29), dt.date(2026, 7, 30))
    assert [r["id"] for r in rows.collect()] == [1, 2, 3, 4, 5]
    assert observation.get["matched_rows"] == 5


def test_dirty_check_counts(spark):
    staging = stg_requests(frame(spark, SMALL_DIRTY))
    models = {"stg_requests": staging, **marts.build_marts(staging)}
    report = quality.rule_failures(models, quality.default_rules()).collect()
    expected = [1, 2, 1, 2, 1, 1, 1, 1, 1, 1, 1, 0, 1, 1, 1, 0, 1]
    assert [r["failures"] for r in report] == expected
    assert [r["passed"] for r in report] == [f == 0 for f in expected]


def test_clean_rows_pass_every_check(spark):
    staging = stg_requests(frame(spark, SMALL_CLEAN))
    models = {"stg_requests": staging, **marts.build_marts(staging)}
    report = quality.rule_failures(models, quality.default_rules()).collect()
    assert all(r["passed"] for r in report) and len(report) == 17


def test_empty_input_gives_empty_marts_and_passes(spark):
    staging = stg_requests(frame(spark, []))
    built = marts.build_marts(staging)
    assert all(df.count() == 0 for df in built.values())
    report = quality.rule_failures({"stg_requests": staging, **built}, quality.default_rules()).collect()
    assert all(r["failures"] == 0 for r in report)


def test_dedup_keeps_newest_and_all_null_ids(spark):
    got = dedup_requests(stg_requests(frame(spark, SMALL_DIRTY))).collect()
    by_id = {}
    for r in got:
        by_id.setdefault(r["request_id"], []).append(r)
    assert len(by_id[None]) == 2
    assert by_id[1][0]["requested_at"] == ts("2026-07-30 05:00:00")
    assert all(len(v) == 1 for k, v in by_id.items() if k is not None)
    assert len(got) == 11 + 2


def test_row_check_failures_labels(spark):
    staging = stg_requests(frame(spark, SMALL_DIRTY))
    got = quality.row_check_failures(staging, quality.default_rules("stg_requests")).collect()
    labels = {(r["request_id"], r["http_method"]): r["failed_checks"] for r in got}
    assert labels[(None, "get")] == ["duration_ms:non_negative", "http_method:accepted_values", "request_id:not_null"]
    assert labels[(1, "GET")] == ["request_id:unique"]
    assert labels[(11, None)] == ["http_method:not_null", "requested_at:not_null"]
    assert len(got) == 6


def test_replicate_emits_every_copy(spark):
    from reqlake.operators import reconcile

    rows = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", 25_003)], "k string, n long")
    got = reconcile.replicate(rows, "n").groupBy("k").count().collect()
    assert {r["k"]: r["count"] for r in got} == {"b": 1, "c": 3, "d": 25_003}


def test_buckets_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist on New York wall clocks
    rows = SMALL_CLEAN + [(30, "GET", "/a", 500, 1, 1, "api-1", "10.0.0.1", "x", ts("2024-03-10 02:30:00"))]
    staging = stg_requests(frame(spark, rows))
    before = sorted(map(tuple, marts.mart_traffic_by_hour(staging).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hourly = marts.mart_traffic_by_hour(staging).collect()
        daily = marts.mart_error_rate(staging).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, hourly), key=repr) == before
    assert (ts("2024-03-10 02:00:00"), 1, 1) in [tuple(r) for r in hourly]
    assert ts("2024-03-10 00:00:00") in [r["day"] for r in daily]


def test_extract_job_reports_the_matched_rows(spark):
    from pyspark.sql import Observation

    from reqlake.plans import reports
    from tests.conftest import tables_dir

    matched = Observation()
    rows = reports.interval_extract(spark, tables_dir("sf0.001"), matched=matched).collect()
    assert matched.get["matched_rows"] == len(rows) > 0
