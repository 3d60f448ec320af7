"""Anomaly flags: hourly health against a brute-force count, and the known incident."""

import datetime as dt

import numpy as np

from reqlake.operators.anomaly import hourly_upstream_health
from reqlake.plans import reports
from tests.conftest import tables_dir


def test_hourly_health_matches_brute_force(spark):
    staging = reports.staging(spark, tables_dir("odd"))
    pdf = staging.toPandas()
    pdf = pdf[pdf.requested_at.notna() & pdf.upstream.notna()]
    pdf["up"] = pdf.upstream.str.strip().str.lower()
    pdf["hour"] = pdf.requested_at.dt.floor("h")
    p95 = {u: np.percentile(g.duration_ms.dropna().astype(float), 95) for u, g in pdf.groupby("up")}
    got = {(r["upstream"], r["hour"]): r for r in hourly_upstream_health(staging).collect()}
    assert len(got) == pdf.groupby(["up", "hour"]).ngroups
    for (u, h), g in pdf.groupby(["up", "hour"]):
        r = got[(u, h.to_pydatetime())]
        assert r["total_requests"] == len(g)
        assert r["error_requests"] == int((g.status_code >= 400).sum())
        assert r["slow_requests"] == int((g.duration_ms > p95[u]).sum())
        assert abs(r["baseline_p95_ms"] - p95[u]) < 1e-6


def test_the_incident_is_flagged_and_little_else(spark):
    flags = reports.latency_anomaly_detection(spark, tables_dir("sf0.1")).collect()
    incident = {
        r["hour"]
        for r in flags
        if r["upstream"] == "orders-api-1:9000" and r["anomaly"] == "latency+errors"
    }
    assert {dt.datetime(2026, 8, 11, h) for h in range(9, 15)} <= incident
    assert len(flags) <= 10


EPOCH = dt.datetime(1970, 1, 1)


def likelihood_ratio(hits, n, all_hits, all_n):
    """G statistic of the 2x2 table of hits and misses inside and outside a period."""
    import math

    score = 0.0
    for rows, inside in ((n, hits), (all_n - n, all_hits - hits)):
        for seen, total in ((inside, all_hits), (rows - inside, all_n - all_hits)):
            if seen:
                score += 2 * seen * math.log(seen * all_n / (rows * total))
    return score


def brute_force_bursts(rows, window_min=30, slide_min=5, score=25.0, margin=0.25):
    """Sliding-window bursts computed directly from the row list."""
    from collections import defaultdict

    by_up = defaultdict(list)
    for up, t, status in rows:
        by_up[up.strip().lower()].append((t, status is not None and status >= 400))
    out = []
    for up, items in by_up.items():
        errors = sum(e for _, e in items)
        rate = errors / len(items)
        counts = defaultdict(lambda: [0, 0])
        for t, err in items:
            minute = int((t - EPOCH).total_seconds() // 60)
            first = (minute - window_min + slide_min) // slide_min * slide_min
            for start in range(first, minute + 1, slide_min):
                if start <= minute < start + window_min:
                    counts[start][0] += 1
                    counts[start][1] += err
        hot = []
        for start, (n, e) in sorted(counts.items()):
            if likelihood_ratio(e, n, errors, len(items)) > score and e / n > rate + margin:
                hot.append((start, start + window_min))
        merged = []
        for s, e in hot:
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        out += [(up, EPOCH + dt.timedelta(minutes=s), EPOCH + dt.timedelta(minutes=e)) for s, e in merged]
    return sorted(out)


def test_error_bursts_match_brute_force(spark):
    import random

    from reqlake.operators.anomaly import upstream_error_bursts
    from reqlake.operators.staging import stg_requests
    from tests.fixtures import frame

    # made-up traffic: steady 2% errors, with one 20-minute burst of failures
    rng = random.Random(7)
    base = dt.datetime(2026, 8, 11)
    raw, short = [], []
    for i in range(1500):
        t = base + dt.timedelta(seconds=rng.randrange(86400))
        status = 500 if rng.random() < 0.02 else 200
        up = rng.choice(["api-1:80", "API-1:80 ", "api-2:80"])
        raw.append((i, "GET", "/", status, 10, 1, up, "10.0.0.1", "x", t))
    for j in range(40):
        t = base + dt.timedelta(hours=9, seconds=rng.randrange(1200))
        raw.append((5000 + j, "GET", "/", 503 if j % 4 else 200, 10, 1, "api-1:80", "10.0.0.2", "x", t))
    short = [(r[6], r[9], r[3]) for r in raw]
    got = sorted(
        (r["upstream"], r["burst_start"], r["burst_end"])
        for r in upstream_error_bursts(stg_requests(frame(spark, raw))).collect()
    )
    assert got == brute_force_bursts(short)
    assert any(up == "api-1:80" for up, _, _ in got)


def quiet_backend(spark):
    """Made-up traffic: one request every two hours for 60 days, and on one day they all fail."""
    from reqlake.operators.staging import stg_requests
    from tests.fixtures import frame

    start = dt.datetime(2026, 7, 1)
    times = [start + dt.timedelta(hours=2 * i) for i in range(720)]
    outage = dt.date(2026, 7, 20)
    rows = [
        (i, "GET", "/", 503 if t.date() == outage else 200, 10, 1, "quiet:80", "10.0.0.1", "x", t)
        for i, t in enumerate(times)
    ]
    # a few failures within ten minutes, far fewer than a busy backend has in a normal hour
    rows += [
        (900 + i, "GET", "/", 503, 10, 1, "quiet:80", "10.0.0.1", "x", dt.datetime(2026, 8, 2, 5, i)) for i in range(6)
    ]
    return stg_requests(frame(spark, rows))


def test_outages_of_a_quiet_backend_are_flagged(spark):
    from reqlake.operators.anomaly import latency_anomaly_detection, upstream_error_bursts

    staging = quiet_backend(spark)
    flags = {(r["hour"], r["hours"], r["anomaly"]) for r in latency_anomaly_detection(staging).collect()}
    assert flags == {
        (dt.datetime(2026, 7, 20), 24, "errors"),
        (dt.datetime(2026, 8, 2, 5), 1, "errors"),
        (dt.datetime(2026, 8, 2), 24, "errors"),
    }
    bursts = upstream_error_bursts(staging).collect()
    assert [(r["burst_start"], r["burst_end"]) for r in bursts] == [
        (dt.datetime(2026, 8, 2, 4, 35), dt.datetime(2026, 8, 2, 5, 30))
    ]


def test_error_bursts_find_the_incident(spark):
    got = reports.upstream_error_bursts(spark, tables_dir("sf0.1")).collect()
    assert got and all(r["upstream"] == "orders-api-1:9000" for r in got)
    assert all(dt.datetime(2026, 8, 11, 9) <= r["burst_start"] < r["burst_end"] <= dt.datetime(2026, 8, 11, 16) for r in got)


def test_error_bursts_match_sql(spark):
    from reqlake.operators.anomaly import ERROR_BURSTS_SQL
    from tests.compare import assert_same_rows
    from tests.conftest import duck_for

    folder = tables_dir("sf0.1")
    got = reports.upstream_error_bursts(spark, folder)
    expected = duck_for(folder).sql(ERROR_BURSTS_SQL).df()
    assert len(expected) > 0
    assert_same_rows(got.collect(), expected, got.columns, tol=0.0)
