"""Archive loads, rebuilds and publishing on the small hand-built rows."""

import datetime as dt
import os

import pytest

from reqlake.operators import quality
from reqlake.plans import refresh
from reqlake.sources import archive
from reqlake.sources.tables import read_archive
from tests.fixtures import SMALL_CLEAN, frame, ts

D29, D30, D31 = dt.date(2026, 7, 29), dt.date(2026, 7, 30), dt.date(2026, 7, 31)
A01, A02 = dt.date(2026, 8, 1), dt.date(2026, 8, 2)


def ids(spark, root):
    return sorted(r["id"] for r in read_archive(spark, root).collect())


def files_of(folder):
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_write_uses_each_rows_own_date(spark, tmp_path):
    root = str(tmp_path / "raw")
    back = refresh.raw_partitioned_write(spark, frame(spark, SMALL_CLEAN), root).collect()
    keys = {(r["id"], r["year"], r["month"], r["day"]) for r in back}
    assert (5, "2026", "07", "29") in keys and (6, "2026", "07", "30") in keys
    assert (9, "2026", "08", "01") in keys and len(back) == 9


def test_rerun_replaces_only_its_day(spark, tmp_path):
    root = str(tmp_path / "raw")
    src = frame(spark, SMALL_CLEAN)
    archive.replace_days(spark, src, root, D29, D30)
    archive.replace_days(spark, src, root, D30, D31)
    before = files_of(archive.day_folder(root, D30))
    archive.replace_days(spark, src, root, D29, D30)
    assert ids(spark, root) == [1, 2, 3, 4, 5, 6, 7, 8]
    assert files_of(archive.day_folder(root, D30)) == before


def test_empty_day_writes_a_readable_zero_row_partition(spark, tmp_path):
    root = str(tmp_path / "raw")
    archive.replace_days(spark, frame(spark, SMALL_CLEAN), root, D31, A01)
    assert archive.listed_days(spark, root) == [D31]
    assert read_archive(spark, root).count() == 0
    counts = archive.partition_row_counts(spark, root).collect()
    assert [(r["day"], r["row_count"]) for r in counts] == [(D31, 0)]


def test_emptied_day_clears_old_rows(spark, tmp_path):
    root = str(tmp_path / "raw")
    archive.replace_days(spark, frame(spark, SMALL_CLEAN), root, D29, A02)
    shrunk = [r for r in SMALL_CLEAN if r[0] not in (6, 7, 8)]
    archive.replace_days(spark, frame(spark, shrunk), root, D30, D31)
    assert ids(spark, root) == [1, 2, 3, 4, 5, 9]
    assert D30 in archive.listed_days(spark, root)


def test_late_row_appears_when_its_day_is_reloaded(spark, tmp_path):
    root = str(tmp_path / "raw")
    archive.replace_days(spark, frame(spark, SMALL_CLEAN), root, D29, D30)
    late = SMALL_CLEAN + [(12, "GET", "/e", 200, 1, 1, "api-1", "10.0.0.9", "x", ts("2026-07-29 10:00:00"))]
    archive.replace_days(spark, frame(spark, late), root, D30, D31)
    assert len(ids(spark, root)) == 8
    archive.replace_days(spark, frame(spark, late), root, D29, D30)
    assert len(ids(spark, root)) == 9


def test_backfill_equals_day_by_day_loads(spark, tmp_path):
    src = frame(spark, SMALL_CLEAN)
    one, many = str(tmp_path / "one"), str(tmp_path / "many")
    report = refresh.backfill_range(spark, src, D29, A02, one).collect()
    for day in (A01, D31, D29, D30):
        archive.replace_days(spark, src, many, day, day + dt.timedelta(days=1))
    assert ids(spark, one) == ids(spark, many) == list(range(1, 10))
    assert archive.listed_days(spark, one) == archive.listed_days(spark, many) == [D29, D30, D31, A01]
    assert [(r["day"], r["rows_loaded"], r["rows_before"]) for r in report] == [
        (D29, 5, 0), (D30, 3, 0), (D31, 0, 0), (A01, 1, 0)
    ]


@pytest.mark.parametrize(
    "first, end",
    [
        (dt.datetime(2026, 7, 29, 6), dt.datetime(2026, 7, 30, 6)),
        (D30, D29),
        (D29, D29),
    ],
)
def test_ranges_that_are_not_whole_days_write_nothing(spark, tmp_path, first, end):
    root = str(tmp_path / "raw")
    with pytest.raises(archive.IntervalError):
        refresh.backfill_range(spark, frame(spark, SMALL_CLEAN), first, end, root)
    assert not os.path.exists(root)


def test_replay_resumes_to_the_same_archive(spark, tmp_path):
    src = frame(spark, SMALL_CLEAN)
    runs = spark.createDataFrame(
        [
            (1, "scheduled", dt.datetime(2026, 7, 29), dt.datetime(2026, 7, 30), dt.datetime(2026, 7, 30, 0, 5), None),
            (2, "manual", dt.datetime(2026, 7, 30, 6), dt.datetime(2026, 7, 31, 6), dt.datetime(2026, 7, 30, 1), "shifted"),
            (3, "backfill", dt.datetime(2026, 7, 30), dt.datetime(2026, 8, 2), dt.datetime(2026, 7, 30, 2), None),
            (4, "manual", dt.datetime(2026, 8, 1), dt.datetime(2026, 7, 31), dt.datetime(2026, 7, 30, 3), "reversed"),
        ],
        "run_id long, run_type string, interval_start timestamp_ntz, interval_end timestamp_ntz, "
        "queued_at timestamp_ntz, note string",
    )
    full_root, full_log = str(tmp_path / "a"), str(tmp_path / "a_log")
    full = refresh.replay_load_runs(spark, runs, src, full_root, full_log).collect()
    assert [(r["day"], r["row_count"], r["reloaded"]) for r in full] == [
        (D29, 5, True), (D30, 3, True), (D31, 0, True), (A01, 1, True)
    ]
    log = {r["run_id"]: r["status"] for r in spark.read.parquet(full_log).collect()}
    assert log == {1: "applied", 2: "rejected", 3: "applied", 4: "rejected"}

    part_root, part_log = str(tmp_path / "b"), str(tmp_path / "b_log")
    refresh.replay_load_runs(spark, runs.where("run_id <= 2"), src, part_root, part_log)
    resumed = refresh.replay_load_runs(spark, runs, src, part_root, part_log).collect()
    assert resumed == full
    assert ids(spark, part_root) == ids(spark, full_root)


def _stored_rows(spark, marts_root):
    return {
        name: sorted(map(tuple, df.collect()), key=repr)
        for name, df in refresh.read_stored_marts(spark, marts_root).items()
    }


def test_day_refresh_equals_a_full_rebuild(spark, tmp_path):
    root = str(tmp_path / "raw")
    src = frame(spark, SMALL_CLEAN)
    archive.replace_days(spark, src, root, D29, A02)
    inc = str(tmp_path / "inc")
    refresh.rebuild_from_raw(spark, root, inc)
    # made-up changes to two days: one loses all rows, one gains a slow error
    changed = [r for r in SMALL_CLEAN if r[9].date() != D30] + [
        (40, "GET", "/z", 503, 900, 7, "api-9", "10.0.0.9", "x", ts("2026-08-01 09:30:00"))
    ]
    for day in (D30, A01):
        archive.replace_days(spark, frame(spark, changed), root, day, day + dt.timedelta(days=1))
    refresh.refresh_marts_for_days(spark, root, inc, [D30, A01])
    full = str(tmp_path / "full")
    refresh.rebuild_from_raw(spark, root, full)
    assert _stored_rows(spark, inc) == _stored_rows(spark, full)
    assert refresh.stored_mart_counts(spark, inc).collect() == refresh.stored_mart_counts(spark, full).collect()


def test_day_refresh_on_a_real_archive(spark, tmp_path):
    from reqlake.sources.tables import TableFolder
    from tests.conftest import tables_dir

    tables = TableFolder(spark, tables_dir("sf0.01"))
    root = str(tmp_path / "raw")
    archive.write_archive_copy(tables.raw_requests(), root)
    inc = str(tmp_path / "inc")
    refresh.rebuild_from_raw(spark, root, inc)
    for day in (dt.date(2026, 7, 25), dt.date(2026, 8, 15)):
        archive.replace_days(spark, tables.requests(), root, day, day + dt.timedelta(days=1))
    refresh.refresh_marts_for_days(spark, root, inc, [dt.date(2026, 7, 25), dt.date(2026, 8, 15)])
    full = str(tmp_path / "full")
    refresh.rebuild_from_raw(spark, root, full)
    assert _stored_rows(spark, inc) == _stored_rows(spark, full)


def test_backfill_of_days_without_any_rows(spark, tmp_path):
    root = str(tmp_path / "raw")
    report = refresh.backfill_range(spark, frame(spark, SMALL_CLEAN), dt.date(2026, 9, 1), dt.date(2026, 9, 4), root).collect()
    assert [(r["rows_loaded"], r["rows_before"]) for r in report] == [(0, 0)] * 3
    assert archive.listed_days(spark, root) == [dt.date(2026, 9, d) for d in (1, 2, 3)]


def test_stored_marts_equal_those_built_directly(spark, tmp_path):
    from reqlake.operators import marts
    from reqlake.operators.staging import stg_requests

    # made-up rows without a time, size, duration, status or backend
    odd = [
        (50, "GET", "/a", None, None, None, None, "10.0.0.1", "x", ts("2026-07-29 12:00:00")),
        (51, "GET", "/a", 500, None, None, None, "10.0.0.1", "x", ts("2026-07-29 12:10:00")),
        (52, "GET", "/a", 200, 5, 9, "api-1", "10.0.0.1", "x", None),
    ]
    staging = stg_requests(frame(spark, SMALL_CLEAN + odd))
    refresh.store_marts(spark, staging, str(tmp_path / "marts"))
    direct = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in marts.build_marts(staging).items()}
    assert _stored_rows(spark, str(tmp_path / "marts")) == direct
