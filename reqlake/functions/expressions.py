"""Scalar column expressions shared by every query.

All time expressions work on ``timestamp_ntz`` (UTC wall clock) and never go
through the session time zone, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reqlake.schema import ERROR_STATUS_MIN


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def interval_filter(ts: str | Column, start, end) -> Column:
    """Half-open ``start <= ts < end``; a NULL time never matches."""
    t = col(ts)
    return (t >= ntz_literal(start)) & (t < ntz_literal(end))


def is_error(status: str | Column) -> Column:
    """An error is a status of 400 or more; NULL statuses are not errors."""
    return F.coalesce(col(status) >= F.lit(ERROR_STATUS_MIN), F.lit(False))


def day_bucket(ts: str | Column) -> Column:
    """Floor to UTC midnight, as ``timestamp_ntz``; NULL stays NULL."""
    return col(ts).cast("date").cast("timestamp_ntz")


def hour_bucket(ts: str | Column) -> Column:
    """Floor to the start of the UTC hour, as ``timestamp_ntz``."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a ``timestamp_ntz``."""
    return col(ts).cast("date")


def partition_keys(ts: str | Column) -> list[Column]:
    """Zero-padded ``year``, ``month`` and ``day`` strings of a time."""
    t = col(ts)
    return [
        F.lpad(F.year(t).cast("string"), 4, "0").alias("year"),
        F.lpad(F.month(t).cast("string"), 2, "0").alias("month"),
        F.lpad(F.dayofmonth(t).cast("string"), 2, "0").alias("day"),
    ]


def partition_date(year="year", month="month", day="day") -> Column:
    """The date named by archive partition keys; prunes folders when filtered."""
    return F.make_date(col(year).cast("int"), col(month).cast("int"), col(day).cast("int"))


def _int_div(a: Column, b: Column) -> Column:
    """Integral division of two longs (SQL ``div``)."""
    return F.call_function("div", a, b)


def rounded_ratio(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, halves away from zero.

    Computed in exact integer arithmetic on the two integer inputs, so a tie
    such as 57/800 = 0.07125 always rounds to 0.0713, whatever the binary
    value of the quotient. NULL when the denominator is zero or NULL.
    """
    scale = 10**digits
    n = F.abs(col(numerator).cast("long"))
    d = F.nullif(F.abs(col(denominator).cast("long")), F.lit(0))
    whole = _int_div(n, d)
    rest = n - whole * d
    # floor((2*scale*n + d) / (2*d)) split so that no term overflows a long
    units = whole * F.lit(scale) + _int_div(rest * F.lit(2 * scale) + d, d * F.lit(2))
    sign = F.signum(col(numerator)) * F.signum(col(denominator))
    signed = (units.cast("double") * sign) / F.lit(float(scale))
    return F.when(units == 0, F.lit(0.0)).otherwise(signed)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Float division that yields NULL for a zero denominator."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
