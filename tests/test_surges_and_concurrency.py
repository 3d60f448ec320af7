"""Hand-checked cases of error surges and requests in flight; the rows are made up for the tests."""

import datetime as dt

from reqlake.operators.concurrency import upstream_peak_concurrency
from reqlake.operators.staging import stg_requests
from reqlake.operators.surges import error_surge_drivers
from tests.fixtures import SMALL_DIRTY, frame, ts


def requests(spark, *begun):
    return stg_requests(frame(spark, [(1, "GET", "/a", 200, ms, 1, name, "10.0.0.1", None, ts(at)) for name, ms, at in begun]))


def test_no_rows_give_no_rows(spark):
    empty = stg_requests(frame(spark, []))
    assert error_surge_drivers(empty).collect() == []
    assert upstream_peak_concurrency(empty).collect() == []


def test_a_day_without_a_change_has_no_shares(spark):
    rows = error_surge_drivers(stg_requests(frame(spark, SMALL_DIRTY)), dt.date(2026, 7, 1)).collect()
    assert rows == []


def test_requests_of_earlier_hours_and_extreme_durations(spark):
    rows = requests(
        spark,
        ("a", 7_200_000, "2026-08-01 00:30:00"),  # two hours
        (" A ", 2**62, "2026-08-01 02:00:00"),  # practically for ever
        ("a", None, "2026-08-01 03:00:00"),
        (None, -5, "2026-08-01 03:00:00"),
    )
    found = {(r.upstream, r.hour.hour): (r.total_requests, r.peak_in_flight, r.peak_at, r.avg_in_flight) for r in upstream_peak_concurrency(rows).collect()}
    assert found == {
        ("a", 0): (1, 1, ts("2026-08-01 00:30:00"), 0.5),
        ("a", 2): (1, 2, ts("2026-08-01 02:00:00"), 1.5),
        ("a", 3): (1, 1, ts("2026-08-01 03:00:00"), 1.0),
        (None, 3): (1, 0, None, 0.0),
    }
