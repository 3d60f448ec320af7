"""Latency and error-rate anomalies per upstream, in single UTC hours and whole days.

Each upstream's normal behaviour is learned from its own whole history: its
exact p95 latency (a request above it is *slow*) and how often its requests fail
or are slow.

A period is then compared with the rest of that history by the
log-likelihood ratio of two rates (``surprise``). It holds for small counts too, so
no period is left out for having few requests: one timeout in a quiet hour scores low, a
quiet backend that fails every request for a while scores high, and what is too thin to
show in an hour can show over the day. A period must also exceed the rest by a material
margin.

Upstreams are grouped by their normalized name (surrounding white space
removed, lower-cased), since spelling variants name the same backend. Requests are
counted per upstream, hour and latency in one pass; everything later works on counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlake.functions.expressions import day_bucket, hour_bucket, is_error, safe_ratio
from reqlake.functions.percentiles import exact_percentiles
from reqlake.operators.breakdowns import normalized_upstream
from reqlake.operators.staging import with_staging

# Likelihood-ratio score above which a period is anomalous. Chance alone exceeds it in
# about one of 100,000 periods.
SCORE_THRESHOLD = 20.0
# How far above the usual rate a period's error share and slow share must be.
ERROR_RATE_MARGIN = 0.10
SLOW_SHARE_MARGIN = 0.20


def surprise(hits: str, n: str, all_hits: str, all_n: str) -> Column:
    """Twice the log-likelihood ratio of a period's hit rate differing from that of all other rows.

    ``hits`` of ``n`` rows in the period count towards ``all_hits`` of ``all_n``. Zero if
    the rates are equal, or if nothing lies outside the period.
    """

    def plogp(count: str) -> str:
        return f"(CASE WHEN {count} > 0 THEN ({count}) * ln({count}) ELSE 0D END)"

    cells = [hits, f"{n} - {hits}", f"{all_hits} - {hits}", f"{all_n} - {n} - {all_hits} + {hits}"]
    margins = [n, f"{all_n} - {n}", all_hits, f"{all_n} - {all_hits}"]
    return F.expr(f"2 * ({' + '.join(map(plogp, cells))} + {plogp(all_n)} - {' - '.join(map(plogp, margins))})")


def hourly_upstream_health(staging: DataFrame) -> DataFrame:
    """Per upstream and hour: requests, errors, slow requests and exact p95 latency,
    next to the upstream's p95 latency over its whole history."""
    counts = (
        staging.where(F.col("requested_at").isNotNull() & F.col("upstream").isNotNull())
        .groupBy(normalized_upstream().alias("upstream"), hour_bucket("requested_at").alias("hour"), "duration_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_error("status_code")).alias("errors"))
    )
    p95 = exact_percentiles(counts, ["upstream"], "duration_ms", (0.95,), ["baseline_p95_ms"], None, weight="n")
    slow = F.when(F.col("duration_ms") > F.col("baseline_p95_ms"), F.col("n")).otherwise(0)
    hourly = exact_percentiles(
        counts.join(p95, "upstream"),
        ["upstream", "hour"],
        "duration_ms",
        (0.95,),
        ["p95_duration_ms"],
        sums={"error_requests": F.sum("errors"), "slow_requests": F.sum(slow)},
        weight="n",
    )
    return hourly.join(p95, "upstream")


def latency_anomaly_detection(staging: DataFrame, threshold: float = SCORE_THRESHOLD) -> DataFrame:
    """Hours and days of an upstream with anomalously many errors or slow requests.

    Columns: ``upstream`` (normalized), ``hour`` (the period's first), ``hours``
    (1 or 24), ``total_requests``, ``error_requests``, ``slow_requests``,
    ``error_rate``, ``p95_duration_ms`` (null for days), ``baseline_error_rate``,
    ``baseline_p95_ms``, ``error_score``, ``latency_score`` and ``anomaly``
    (``latency``, ``errors`` or ``latency+errors``).
    """
    hour_and_day = F.array(
        F.struct("hour", F.lit(1).alias("hours")),
        F.struct(day_bucket("hour").alias("hour"), F.lit(24).alias("hours")),
    )
    periods = (
        hourly_upstream_health(staging)
        .withColumn("period", F.explode(hour_and_day))
        .groupBy("upstream", "period", "baseline_p95_ms")
        .agg(
            *[F.sum(c).alias(c) for c in ("total_requests", "error_requests", "slow_requests")],
            F.max(F.when(F.col("period.hours") == 1, F.col("p95_duration_ms"))).alias("p95_duration_ms"),
        )
    )
    history = Window.partitionBy("upstream", "period.hours")
    scored = periods.withColumns(
        {
            "all_requests": F.sum("total_requests").over(history),
            "all_errors": F.sum("error_requests").over(history),
            "all_slow": F.sum("slow_requests").over(history),
        }
    ).withColumns(
        {
            "error_rate": safe_ratio("error_requests", "total_requests"),
            "slow_share": safe_ratio("slow_requests", "total_requests"),
            "baseline_error_rate": safe_ratio("all_errors", "all_requests"),
            "baseline_slow_share": safe_ratio("all_slow", "all_requests"),
            "error_score": surprise("error_requests", "total_requests", "all_errors", "all_requests"),
            "latency_score": surprise("slow_requests", "total_requests", "all_slow", "all_requests"),
        }
    )
    failing = (F.col("error_score") > threshold) & (
        F.col("error_rate") > F.col("baseline_error_rate") + ERROR_RATE_MARGIN
    )
    slow = (F.col("latency_score") > threshold) & (
        F.col("slow_share") > F.col("baseline_slow_share") + SLOW_SHARE_MARGIN
    )
    anomaly = (
        F.when(slow & failing, F.lit("latency+errors"))
        .when(slow, F.lit("latency"))
        .when(failing, F.lit("errors"))
    )
    return scored.withColumn("anomaly", anomaly).where(F.col("anomaly").isNotNull()).select(
        "upstream",
        "period.hour",
        "period.hours",
        "total_requests",
        "error_requests",
        "slow_requests",
        F.round("error_rate", 4).alias("error_rate"),
        "p95_duration_ms",
        F.round("baseline_error_rate", 4).alias("baseline_error_rate"),
        "baseline_p95_ms",
        F.round("error_score", 2).alias("error_score"),
        F.round("latency_score", 2).alias("latency_score"),
        "anomaly",
    )


# Sliding windows for error bursts: length, slide, and how far above the upstream's
# usual error rate (score and absolute points) a window must be.
BURST_WINDOW = "30 minutes"
BURST_SLIDE = "5 minutes"
BURST_SCORE = 25.0
BURST_RATE_MARGIN = 0.25


def upstream_error_bursts(staging: DataFrame, window: str = BURST_WINDOW, slide: str = BURST_SLIDE) -> DataFrame:
    """Intervals in which a backend's errors burst far above its usual rate.

    Rows are counted once per ``slide`` and normalized upstream; sliding windows
    then add up these counts, so ``window`` must be a multiple of ``slide``. A window
    is hot when its error rate exceeds the upstream's rate over the whole history by
    ``BURST_RATE_MARGIN`` and differs from that of all other rows with a score (``surprise``)
    above ``BURST_SCORE``. Overlapping or adjacent hot windows of one
    upstream merge into one burst.

    Columns: ``upstream``, ``burst_start``, ``burst_end``, ``windows`` (hot
    windows merged), ``peak_error_rate``, ``peak_requests`` (requests in the
    worst window), ``usual_error_rate``.
    """
    bins = (
        staging.where(F.col("requested_at").isNotNull() & F.col("upstream").isNotNull())
        .groupBy(normalized_upstream().alias("upstream"), F.window("requested_at", slide).alias("bin"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error("status_code")).alias("errors"))
        .select("upstream", F.col("bin.start").alias("at"), "requests", "errors")
    )
    usual = bins.groupBy("upstream").agg(F.sum("requests").alias("all_requests"), F.sum("errors").alias("all_errors"))
    windows = (
        bins.groupBy("upstream", F.window("at", window, slide).alias("w"))
        .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
        .select("upstream", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "requests", "errors")
    )
    scored = windows.join(usual, "upstream").withColumns(
        {
            "error_rate": safe_ratio("errors", "requests"),
            "usual_error_rate": safe_ratio("all_errors", "all_requests"),
            "score": surprise("errors", "requests", "all_errors", "all_requests"),
        }
    )
    hot = scored.where(
        (F.col("score") > BURST_SCORE) & (F.col("error_rate") > F.col("usual_error_rate") + BURST_RATE_MARGIN)
    )
    # gaps and islands over one upstream's hot windows (a small set)
    ordered = Window.partitionBy("upstream").orderBy("start")
    running_end = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    islands = hot.withColumn(
        "_new", F.when(running_end.isNull() | (F.col("start") > running_end), 1).otherwise(0)
    ).withColumn("_burst", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    worst = F.max_by(F.struct("error_rate", "requests"), F.struct("error_rate", "requests"))
    return islands.groupBy("upstream", "_burst").agg(
        F.min("start").alias("burst_start"),
        F.max("end").alias("burst_end"),
        F.count(F.lit(1)).alias("windows"),
        worst.alias("_worst"),
        F.max("usual_error_rate").alias("usual_error_rate"),
    ).select(
        "upstream",
        "burst_start",
        "burst_end",
        "windows",
        F.round("_worst.error_rate", 4).alias("peak_error_rate"),
        F.col("_worst.requests").alias("peak_requests"),
        F.round("usual_error_rate", 4).alias("usual_error_rate"),
    )


def _cell(seen: str, rows: str, hits: str) -> str:
    return f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) * total::DOUBLE / (({rows}) * ({hits})::DOUBLE)) ELSE 0 END"


_SCORE_SQL = " + ".join(
    [
        _cell("e", "n", "errs"),
        _cell("n - e", "n", "total - errs"),
        _cell("errs - e", "total - n", "errs"),
        _cell("total - n - errs + e", "total - n", "total - errs"),
    ]
)

# Reference SQL (DuckDB) for the burst report with its default parameters,
# over the ``stg`` view.
ERROR_BURSTS_SQL = with_staging("""
SELECT upstream, min(ws) AS burst_start, max(we) AS burst_end, count(*)::BIGINT AS windows,
       round(arg_max(error_rate, (error_rate, n)), 4) AS peak_error_rate,
       arg_max(n, (error_rate, n)) AS peak_requests, round(max(rate), 4) AS usual_error_rate
FROM (SELECT *, sum(CASE WHEN prev_end IS NULL OR ws > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY upstream ORDER BY ws ROWS UNBOUNDED PRECEDING) AS burst
      FROM (SELECT *, max(we) OVER (PARTITION BY upstream ORDER BY ws
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
            FROM hot))
GROUP BY upstream, burst
""",
    r="""SELECT lower(regexp_replace(upstream, '^\\s+|\\s+$', '', 'g')) AS upstream, requested_at AS t,
                coalesce(status_code >= 400, false) AS err
         FROM stg WHERE requested_at IS NOT NULL AND upstream IS NOT NULL""",
    usual="""SELECT upstream, count(*) AS total, count(*) FILTER (WHERE err) AS errs, errs::DOUBLE / total AS rate
             FROM r GROUP BY upstream""",
    w="""SELECT upstream, ws, ws + INTERVAL 30 MINUTE AS we, count(*)::BIGINT AS n,
                (count(*) FILTER (WHERE err))::BIGINT AS e
         FROM (SELECT upstream, err, unnest(generate_series(
                   time_bucket(INTERVAL 5 MINUTE, t) - INTERVAL 25 MINUTE,
                   time_bucket(INTERVAL 5 MINUTE, t), INTERVAL 5 MINUTE)) AS ws FROM r)
         GROUP BY upstream, ws""",
    hot=f"""SELECT w.*, u.rate, e::DOUBLE / n AS error_rate FROM w JOIN usual u USING (upstream)
           WHERE e::DOUBLE / n > u.rate + 0.25 AND 2 * ({_SCORE_SQL}) > 25""",
)
