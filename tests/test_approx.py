"""Approximate aggregates stay within their stated error of the exact answer."""

import pytest
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket
from reqlake.plans import reports
from tests.conftest import tables_dir

DATASETS = ["sf0.01", "odd"]


def rank_ok(values, v, p):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (p + 0.01) * n + 1 and at_most >= (p - 0.01) * n - 1


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job, key", [
    (reports.approx_latency_percentiles_by_day, "day"),
    (reports.approx_latency_percentiles_by_upstream, "upstream"),
])
def test_approx_percentiles_within_rank_error(spark, dataset, job, key):
    folder = tables_dir(dataset)
    staging = reports.staging(spark, folder)
    keyed = staging.withColumn("day", day_bucket("requested_at")) if key == "day" else staging
    groups = {}
    for r in keyed.select(key, "duration_ms").collect():
        groups.setdefault(r[key], []).append(r["duration_ms"])
    for row in job(spark, folder).collect():
        rows = groups[row[key]]
        values = [v for v in rows if v is not None]
        assert row["total_requests"] == len(rows)
        for p, c in ((0.5, "p50_duration_ms"), (0.95, "p95_duration_ms"), (0.99, "p99_duration_ms")):
            if not values:
                assert row[c] is None
            else:
                assert rank_ok(values, row[c], p), (row[key], c, row[c])


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_distinct_counts(spark, dataset):
    folder = tables_dir(dataset)
    staging = reports.staging(spark, folder)
    exact = {
        r["day"]: (r["n"], r["d"])
        for r in staging.groupBy(day_bucket("requested_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client_ip").alias("d"))
        .collect()
    }
    for r in reports.approx_distinct_clients_by_day(spark, folder).collect():
        n, d = exact[r["day"]]
        assert r["requests"] == n
        assert abs(r["distinct_clients"] - d) <= max(0.05 * d, 2)
    exact_paths = {
        r["upstream"]: (r["n"], r["d"])
        for r in staging.groupBy("upstream")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("request_path").alias("d"))
        .collect()
    }
    for r in reports.approx_distinct_paths_by_upstream(spark, folder).collect():
        n, d = exact_paths[r["upstream"]]
        assert r["requests"] == n
        assert abs(r["distinct_paths"] - d) <= max(0.05 * d, 2)


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_unique_ids(spark, dataset):
    folder = tables_dir(dataset)
    staging = reports.staging(spark, folder)
    total, nulls, distinct = staging.agg(
        F.count(F.lit(1)), F.count_if(F.col("request_id").isNull()), F.count_distinct("request_id")
    ).first()
    got = reports.approx_unique_request_ids(spark, folder).first()
    assert (got["total_rows"], got["null_ids"]) == (total, nulls)
    assert abs(got["approx_distinct_ids"] - distinct) <= 0.02 * distinct


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitter_paths(spark, dataset):
    folder = tables_dir(dataset)
    staging = reports.staging(spark, folder)
    n = staging.count()
    exact = {
        r["request_path"]: r["c"]
        for r in staging.where("request_path IS NOT NULL").groupBy("request_path").agg(F.count(F.lit(1)).alias("c")).collect()
    }
    got = {r["request_path"]: r["approx_requests"] for r in reports.approx_top_paths(spark, folder).collect()}
    for path, c in exact.items():
        if c >= 0.01 * n:
            assert path in got
        if c < 0.005 * n:
            assert path not in got
    for path, c in got.items():
        assert abs(c - exact[path]) <= 0.005 * n
