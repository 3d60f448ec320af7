"""Import of day files whose column types differ. The files are made up for the tests."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reqlake.schema import ARCHIVE_SCHEMA, RAW_COLUMNS
from reqlake.sources import archive
from reqlake.sources.legacy import import_legacy_archive, read_legacy_archive
from tests.fixtures import SMALL_CLEAN, ts


def write_day(root, day: str, rows: list[tuple], name="data.parquet"):
    """A day as pandas stores it when it infers the types from the rows."""
    year, month, number = day.split("-")
    folder = os.path.join(root, f"year={year}", f"month={month}", f"day={number}")
    os.makedirs(folder, exist_ok=True)
    frame = pd.DataFrame(rows, columns=RAW_COLUMNS)
    if rows:
        frame["created_at"] = frame["created_at"].astype("datetime64[ns]")
    frame.to_parquet(os.path.join(folder, name), index=False)
    return os.path.join(folder, name)


NO_SIZES = [r[:5] + (None,) + r[6:] for r in SMALL_CLEAN if r[0] <= 5]
SOME_NULLS = [(2**53, "GET", "/é", None, None, 7, None, None, "", ts("2026-07-30 00:00:00.000001")), *[r for r in SMALL_CLEAN if r[0] in (6, 7)]]


@pytest.fixture
def legacy(tmp_path):
    root = str(tmp_path / "legacy")
    write_day(root, "2026-07-29", NO_SIZES)
    write_day(root, "2026-07-30", SOME_NULLS)
    write_day(root, "2026-07-30", SOME_NULLS[:1], "again.parquet")
    write_day(root, "2026-07-31", [])
    return root


def test_files_disagree_on_their_types(legacy):
    kinds = {str(pq.read_schema(os.path.join(d, f)).field("response_size").type) for d, _, names in os.walk(legacy) for f in names}
    assert kinds == {"null", "int64"}
    status = pq.read_schema(os.path.join(legacy, "year=2026/month=07/day=30/data.parquet")).field("status_code").type
    assert status == pa.float64()


def test_every_value_survives_in_one_schema(spark, legacy, tmp_path):
    before = {f: os.stat(f).st_mtime_ns for f in (os.path.join(d, n) for d, _, names in os.walk(legacy) for n in names)}
    root = str(tmp_path / "archive")
    back = import_legacy_archive(spark, legacy, root)
    assert back.schema == ARCHIVE_SCHEMA
    want = [(*r, "2026", "07", "29") for r in NO_SIZES] + [(*r, "2026", "07", "30") for r in [*SOME_NULLS, SOME_NULLS[0]]]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)
    assert archive.listed_days(spark, root) == [dt.date(2026, 7, 29), dt.date(2026, 7, 30), dt.date(2026, 7, 31)]
    assert before == {f: os.stat(f).st_mtime_ns for f in before}


def test_an_archive_of_empty_days(spark, tmp_path):
    legacy, root = str(tmp_path / "legacy"), str(tmp_path / "archive")
    write_day(legacy, "2026-07-31", [])
    assert import_legacy_archive(spark, legacy, root).collect() == []
    assert archive.listed_days(spark, root) == [dt.date(2026, 7, 31)]


def test_missing_and_unknown_columns(spark, tmp_path):
    path = write_day(str(tmp_path), "2026-07-29", SMALL_CLEAN[:1])
    table = pq.read_table(path)
    pq.write_table(table.drop_columns("user_agent").append_column("extra", pa.array([1])), path)
    (row,) = read_legacy_archive(spark, str(tmp_path)).collect()
    assert (row.id, row.user_agent, row.created_at) == (1, None, SMALL_CLEAN[0][9])


def test_a_value_that_would_change_stops_the_import(spark, tmp_path):
    path = write_day(str(tmp_path), "2026-07-29", SMALL_CLEAN[:1])
    table = pq.read_table(path)
    pq.write_table(table.set_column(4, "duration_ms", pa.array([1.5])), path)
    with pytest.raises(Exception, match="data.parquet cannot be converted exactly"):
        read_legacy_archive(spark, str(tmp_path)).collect()
