"""JDBC slice predicates cover every row exactly once, NULL keys included.

The predicates are plain SQL, so they are checked here as Spark filters over
the source table stored as Parquet.
"""

import datetime as dt

from pyspark.sql import functions as F

from reqlake.sources.jdbc import interval_slices, key_slices
from reqlake.sources.tables import read_requests
from tests.conftest import tables_dir


def test_key_slices_cover_each_row_once(spark):
    source = read_requests(spark, tables_dir("odd") + "/requests.parquet")
    lo, hi = source.agg(F.min("id"), F.max("id")).first()
    preds = key_slices("id", lo, hi + 1, 7)
    assert len(preds) == 7
    hits = sum(source.where(p).count() for p in preds)
    assert hits == source.count()
    assert source.where(preds[0]).where("id IS NULL").count() == source.where("id IS NULL").count()


def test_key_slices_do_not_lose_rows_outside_the_bounds(spark):
    source = read_requests(spark, tables_dir("odd") + "/requests.parquet")
    preds = key_slices("id", 0, 10, 4)
    assert sum(source.where(p).count() for p in preds) == source.count()


def test_interval_slices_partition_the_interval(spark):
    source = read_requests(spark, tables_dir("odd") + "/requests.parquet")
    start, end = dt.datetime(2026, 8, 11), dt.datetime(2026, 8, 12)
    preds = interval_slices(start, end, 6)
    whole = source.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))).count()
    assert sum(source.where(p).count() for p in preds) == whole > 0
