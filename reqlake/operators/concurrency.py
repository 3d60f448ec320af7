"""How many requests each backend has in flight at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlake.functions.expressions import ntz_literal
from reqlake.operators.breakdowns import normalized_upstream
from reqlake.operators.staging import with_staging

EPOCH = "1970-01-01 00:00:00"
MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds
# Longer durations, some 30,000 years, would overflow a time in microseconds.
LONGEST_MS = 10**15


def begin_of(moment: str | Column, span: int) -> Column:
    """The begin of the minute or hour that a time in microseconds lies in."""
    moment = F.col(moment) if isinstance(moment, str) else moment
    return moment - F.pmod(moment, F.lit(span))


def as_time(moment: str) -> Column:
    """A time in microseconds as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.col(moment), ntz_literal(EPOCH))


def in_flight_changes(staging: DataFrame) -> DataFrame:
    """``change`` of the requests in flight and requests ``begun``, per backend and moment (``at``).

    Each hour in which a request begins also has its first moment, so that what earlier hours leave is seen there.
    """
    begin = F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col("requested_at"))
    lasting = F.least(F.greatest(F.coalesce("duration_ms", F.lit(0)), F.lit(0)), F.lit(LONGEST_MS)) * 1000
    rows = staging.where("requested_at IS NOT NULL").select(
        normalized_upstream().alias("upstream"), begin.alias("begin"), lasting.alias("lasting")
    )
    is_flying = (F.col("lasting") > 0).cast("long")

    def event(at: Column, change: Column, begun: int) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), F.lit(begun).cast("long").alias("begun"))

    events = F.array(
        event(F.col("begin"), is_flying, 1),
        event(F.col("begin") + F.col("lasting"), -is_flying, 0),
        event(begin_of("begin", HOUR), F.lit(0).cast("long"), 0),
    )
    return (
        rows.select("upstream", F.inline(events))
        .groupBy("upstream", "at")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )


def upstream_peak_concurrency(staging: DataFrame) -> DataFrame:
    """Per backend and UTC hour in which it gets requests: most requests in flight at once, when first, and the mean.

    A request is in flight from its time until its duration later, the end excluded; without a positive
    duration never. Spellings of a backend's name are merged. Changes are first summed per minute, so that only one
    row per minute is put in order for a whole backend, and the moments of each minute are followed on their own.
    """
    changes = in_flight_changes(staging).withColumn("minute", begin_of("at", MINUTE))
    earlier = Window.partitionBy("upstream").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("upstream", "minute").agg(F.sum("change").alias("change"))
    carried = minutes.select(
        F.col("upstream").alias("backend"),
        F.col("minute").alias("of_minute"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"),
    )
    so_far = Window.partitionBy("upstream", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    moments = (
        changes.join(carried, F.col("upstream").eqNullSafe(F.col("backend")) & (F.col("minute") == F.col("of_minute")))
        .withColumn("in_flight", F.col("carried") + F.sum("change").over(so_far))
        .withColumn("hour", begin_of("at", HOUR))
    )
    highest = F.max(F.struct("in_flight", (-F.col("at")).alias("before")))
    time_left = F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("at")))
    hours = moments.groupBy("upstream", "hour").agg(
        F.sum("begun").alias("total_requests"),
        highest.alias("highest"),
        (F.min_by("carried", "at") * HOUR + time_left).alias("time_in_flight"),
    )
    peak = F.col("highest.in_flight")
    return (
        hours.where("total_requests > 0")
        .withColumn("peak", -F.col("highest.before"))
        .select(
            as_time("hour").alias("hour"),
            "upstream",
            "total_requests",
            peak.alias("peak_in_flight"),
            F.when(peak > 0, as_time("peak")).alias("peak_at"),
            (F.col("time_in_flight") / F.lit(float(HOUR))).alias("avg_in_flight"),
        )
    )


# The same from every pair of a request and an hour or moment that it covers.
UPSTREAM_PEAK_CONCURRENCY_SQL = with_staging(
    """
SELECT h.hour, h.upstream, h.total_requests, coalesce(p.n, 0) AS peak_in_flight, p.moment AS peak_at, coalesce(a.seconds, 0) / 3600 AS avg_in_flight
FROM hours h
LEFT JOIN (SELECT hour, upstream, max(n) AS n, arg_min(moment, (-n, moment)) AS moment FROM counted GROUP BY ALL) p
  ON p.hour = h.hour AND p.upstream IS NOT DISTINCT FROM h.upstream
LEFT JOIN (SELECT h.hour, h.upstream,
                  sum(date_diff('microsecond', greatest(h.hour, f.t), least(h.hour + INTERVAL 1 HOUR, f.t_end))) / 1e6 AS seconds
           FROM hours h JOIN flying f ON f.upstream IS NOT DISTINCT FROM h.upstream AND f.t < h.hour + INTERVAL 1 HOUR AND f.t_end > h.hour
           GROUP BY ALL) a
  ON a.hour = h.hour AND a.upstream IS NOT DISTINCT FROM h.upstream
""",
    timed="""SELECT lower(regexp_replace(upstream, '^\\s+|\\s+$', '', 'g')) AS upstream, requested_at AS t, duration_ms AS ms
             FROM stg WHERE requested_at IS NOT NULL""",
    flying="SELECT upstream, t, t + to_milliseconds(ms) AS t_end FROM timed WHERE ms > 0",
    hours="SELECT date_trunc('hour', t) AS hour, upstream, count(*) AS total_requests FROM timed GROUP BY ALL",
    moments="""SELECT DISTINCT date_trunc('hour', t) AS hour, upstream, t AS moment FROM flying UNION SELECT hour, upstream, hour FROM hours""",
    counted="""SELECT m.hour, m.upstream, m.moment, count(*) AS n
               FROM moments m JOIN flying f ON f.upstream IS NOT DISTINCT FROM m.upstream AND f.t <= m.moment AND f.t_end > m.moment GROUP BY ALL""",
)
