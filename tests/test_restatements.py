"""Figures changed by queued loads, against marts built in SQL from both states of the archive."""

import pandas as pd
import pytest

from reqlake.operators import marts
from reqlake.plans.restatements import mart_restatements, queued_restatements
from reqlake.schema import LOAD_RUNS_SCHEMA
from tests.fixtures import SMALL_DIRTY, frame, ts
COLUMNS = ["mart", "bucket_start", "upstream", "figure", "value_before", "value_after"]
AFTER = """
CREATE TABLE reloaded AS
  WITH days AS (
    SELECT DISTINCT unnest(generate_series(interval_start, interval_end - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM load_runs
    WHERE interval_start = date_trunc('day', interval_start) AND interval_end = date_trunc('day', interval_end) AND interval_end > interval_start)
  SELECT * FROM raw_requests WHERE make_date(year::INT, month::INT, day::INT) NOT IN (SELECT d FROM days)
  UNION ALL BY NAME
  SELECT * FROM requests WHERE created_at::DATE IN (SELECT d FROM days);
CREATE OR REPLACE VIEW raw_requests AS SELECT * FROM reloaded
"""


def restated(spark, runs, source, archived):
    rows = frame(spark, archived).where("created_at IS NOT NULL")
    keyed = rows.selectExpr("*", *(f"date_format(created_at, '{form}') AS {key}" for key, form in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))))
    queue = spark.createDataFrame(runs, LOAD_RUNS_SCHEMA)
    return mart_restatements(queue, frame(spark, source), keyed)


def run(start, end):
    return (1, "backfill", ts(start), ts(end), ts("2026-08-05 00:00:00"), None)


def test_equal_days_and_invalid_runs_change_nothing(spark):
    whole = run("2026-07-29 00:00:00", "2026-08-03 00:00:00")
    assert restated(spark, [whole], SMALL_DIRTY[::-1], SMALL_DIRTY).count() == 0
    halves = [run("2026-07-29 12:00:00", "2026-07-30 00:00:00"), run("2026-07-30 00:00:00", "2026-07-29 00:00:00")]
    assert restated(spark, halves, [], SMALL_DIRTY).count() == 0
    assert restated(spark, [], [], SMALL_DIRTY).count() == 0
