"""Properties on random dirty rows, checked against brute-force Python.

The rows are generated: NULLs in every column, negative and zero values,
repeated ids and whole repeated rows, times on exact hour and day edges.
"""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reqlake.functions.expressions import rounded_ratio
from reqlake.functions.percentiles import exact_percentiles
from reqlake.operators import marts
from reqlake.operators.staging import DEDUP_ORDER, dedup_requests, stg_requests
from tests.fixtures import frame

BASE = dt.datetime(2026, 7, 30)
times = st.one_of(
    st.none(),
    st.integers(0, 3 * 24 * 3600 * 1_000_000 - 1).map(lambda us: BASE + dt.timedelta(microseconds=us)),
    st.sampled_from([BASE, BASE + dt.timedelta(days=1) - dt.timedelta(microseconds=1), BASE + dt.timedelta(hours=5)]),
)
rows = st.tuples(
    st.one_of(st.none(), st.integers(1, 6)),
    st.sampled_from(["GET", "get", " GET", "POST", "TRACE", None]),
    st.sampled_from(["/a", "/b?x=1", "/é", None]),
    st.one_of(st.none(), st.sampled_from([100, 200, 302, 399, 400, 404, 499, 500])),
    st.one_of(st.none(), st.integers(-1, 60_000)),
    st.one_of(st.none(), st.integers(-1, 5_000)),
    st.sampled_from(["a:1", "A:1", "a:1 ", None]),
    st.sampled_from(["10.0.0.1", "::1", None]),
    st.sampled_from(["curl/8", "", "curl/8 ", None]),
    times,
)
tables = st.lists(rows, min_size=0, max_size=40).flatmap(
    lambda rs: st.lists(st.sampled_from(rs), max_size=5).map(lambda extra: rs + extra) if rs else st.just(rs)
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def cont_percentile(values, p):
    v = sorted(values)
    r = (len(v) - 1) * p
    lo, hi = math.floor(r), math.ceil(r)
    return float(v[lo]) + (float(v[hi]) - float(v[lo])) * (r - lo)


@SETTINGS
@given(tables)
def test_exact_percentiles_match_brute_force(spark, data):
    staging = stg_requests(frame(spark, data))
    got = {
        r["upstream"]: r
        for r in exact_percentiles(staging, ["upstream"], "duration_ms").collect()
    }
    groups = {}
    for row in data:
        groups.setdefault(row[6], []).append(row[4])
    assert set(got) == set(groups)
    for key, durations in groups.items():
        present = [d for d in durations if d is not None]
        r = got[key]
        assert r["total_requests"] == len(durations)
        for p, name in ((0.5, "p50_duration_ms"), (0.95, "p95_duration_ms"), (0.99, "p99_duration_ms")):
            if present:
                assert math.isclose(r[name], cont_percentile(present, p), rel_tol=1e-12, abs_tol=1e-9)
                assert np.isclose(r[name], np.percentile(present, p * 100))
            else:
                assert r[name] is None


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=30))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio("a", "b", 4), rounded_ratio("a", "b", 2)).collect()]
    got2 = [r[1] for r in df.select(rounded_ratio("a", "b", 4), rounded_ratio("a", "b", 2)).collect()]
    for (a, b), g4, g2 in zip(pairs, got, got2):
        if b == 0:
            assert g4 is None and g2 is None
            continue
        for digits, g in ((4, g4), (2, g2)):
            q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
            assert g == float(q) or (g == 0.0 and q == 0)


def dedup_brute_force(data):
    def order_key(row):
        staged = dict(zip(["request_id", "http_method", "request_path", "status_code", "duration_ms",
                           "response_size", "upstream", "client_ip", "user_agent", "requested_at"], row))
        return tuple((staged[c] is not None, staged[c] if staged[c] is not None else 0) for c in DEDUP_ORDER)

    best, nulls = {}, []
    for row in data:
        if row[0] is None:
            nulls.append(row)
        elif row[0] not in best or order_key(row) > order_key(best[row[0]]):
            best[row[0]] = row
    return sorted(list(best.values()) + nulls, key=repr)


@SETTINGS
@given(tables)
def test_dedup_matches_brute_force(spark, data):
    got = dedup_requests(stg_requests(frame(spark, data))).collect()
    assert sorted((tuple(r) for r in got), key=repr) == dedup_brute_force(data)


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(-10**7, 10**7),
            st.integers(-10**7, 10**7),
            st.floats(0.0, 1.0, exclude_max=True, allow_nan=False),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_interpolation_rounds_once_like_a_fused_multiply_add(spark, triples):
    from reqlake.functions.percentiles import interpolate_columns

    df = spark.createDataFrame(triples, "lo long, hi long, frac double")
    got = [r["v"] for r in interpolate_columns(df, [("lo", "hi", "frac", "v")]).collect()]
    for (lo, hi, frac), g in zip(triples, got):
        assert g == math.fma(float(lo), 1.0 - frac, float(hi) * frac)
