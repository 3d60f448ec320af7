"""Exact continuous percentiles that stay distributed under heavy key skew.

``percentile_cont(p)`` is the value at zero-based rank ``p * (n - 1)`` of the
sorted non-NULL values, interpolated linearly between the two neighbouring
values. A group is never gathered into one buffer: rows are first counted per
``(group, value)`` pair, which hashes a hot group's values across all tasks and
shrinks each group to its distinct values. A window then accumulates those
counts in value order, and the two values around each rank are picked by
their cumulative position. Memory per group is bounded by its number of
distinct values (integer milliseconds), never by its number of rows, and
every step is a built-in JVM operator that can spill.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CNT = "__pct_cnt"
_CUM = "__pct_cum"
_N = "__pct_n"
_TOTAL = "__pct_total"


_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles


def interpolate_columns(df: DataFrame, specs: list[tuple[str, str, str, str]]) -> DataFrame:
    """Add ``out = lo * (1 - frac) + hi * frac`` for each ``(lo, hi, frac, out)``.

    The sum is rounded once, as a fused multiply-add: the exact product is
    split off with Dekker's method and the sum with Knuth's, so the result
    is the one common SQL engines give for continuous percentiles, to the
    last bit. Each of the six steps is one projection of SQL expressions.
    """
    steps: list[list[str]] = [[] for _ in range(6)]
    temps: list[str] = []
    for lo, hi, frac, out in specs:
        v = {n: f"`__{out}_{n}`" for n in ("x", "y", "z", "p", "cx", "cy", "xh", "yh", "s", "xl", "yl", "b", "e", "t")}
        temps += [name.strip("`") for name in v.values()]
        steps[0] += [
            f"CAST(`{lo}` AS DOUBLE) AS {v['x']}",
            f"1.0D - `{frac}` AS {v['y']}",
            f"CAST(`{hi}` AS DOUBLE) * `{frac}` AS {v['z']}",
        ]
        steps[1] += [
            f"{v['x']} * {v['y']} AS {v['p']}",
            f"{_SPLIT}D * {v['x']} AS {v['cx']}",
            f"{_SPLIT}D * {v['y']} AS {v['cy']}",
        ]
        steps[2] += [
            f"{v['cx']} - ({v['cx']} - {v['x']}) AS {v['xh']}",
            f"{v['cy']} - ({v['cy']} - {v['y']}) AS {v['yh']}",
            f"{v['p']} + {v['z']} AS {v['s']}",
        ]
        steps[3] += [
            f"{v['x']} - {v['xh']} AS {v['xl']}",
            f"{v['y']} - {v['yh']} AS {v['yl']}",
            f"{v['s']} - {v['p']} AS {v['b']}",
        ]
        steps[4] += [
            f"(({v['xh']} * {v['yh']} - {v['p']}) + {v['xh']} * {v['yl']} + {v['xl']} * {v['yh']})"
            f" + {v['xl']} * {v['yl']} AS {v['e']}",
            f"({v['p']} - ({v['s']} - {v['b']})) + ({v['z']} - {v['b']}) AS {v['t']}",
        ]
        steps[5] += [f"{v['s']} + ({v['t']} + {v['e']}) AS `{out}`"]
    for step in steps:
        df = df.selectExpr("*", *step)
    return df.drop(*temps)


def percentile_names(value: str, probs: Sequence[float]) -> list[str]:
    return [f"p{round(p * 100):02d}_{value}" for p in probs]


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float] = (0.5, 0.95, 0.99),
    names: Sequence[str] | None = None,
    count_name: str | None = "total_requests",
    sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Per-group row count and exact percentiles of ``value``.

    ``keys`` may hold NULLs; a NULL key is one group. NULL values count in
    ``count_name`` but not in the percentiles; a group without non-NULL values
    gets NULL percentiles. ``sums`` maps output names to additive row-level
    aggregates (``count_if``, ``sum``) that ride along in the same passes, so
    no second scan or join is needed for them. ``weight`` names a column of
    row multiplicities when the input is already counted per value.
    """
    keys = list(keys)
    names = list(names) if names is not None else percentile_names(value, probs)
    sums = dict(sums or {})
    rows = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    counted = df.groupBy(*keys, value).agg(
        rows.alias(_CNT), *[agg.alias(name) for name, agg in sums.items()]
    )

    part = Window.partitionBy(*keys)
    ordered = part.orderBy(F.col(value).asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    present = F.col(value).isNotNull()
    ranked = counted.select(
        *keys,
        value,
        _CNT,
        *sums.keys(),
        F.sum(_CNT).over(ordered).alias(_CUM),
        F.sum(F.when(present, F.col(_CNT)).otherwise(F.lit(0))).over(part).alias(_N),
    )

    # zero-based rank p*(n-1) of each percentile and its two neighbouring positions
    v = f"`{value}`"
    positions = []
    for i, p in enumerate(probs):
        positions += [
            f"CAST({_N} - 1 AS DOUBLE) * {float(p)!r}D AS __r{i}",
            f"FLOOR(CAST({_N} - 1 AS DOUBLE) * {float(p)!r}D) AS __f{i}",
            f"CEIL(CAST({_N} - 1 AS DOUBLE) * {float(p)!r}D) AS __c{i}",
        ]
    positioned = ranked.selectExpr("*", *positions)

    def pick(position: str) -> str:
        # the value of the row that holds zero-based sorted position ``position``
        return (
            f"max(CASE WHEN {v} IS NOT NULL AND {_CUM} - {_CNT} <= {position} "
            f"AND {position} < {_CUM} THEN {v} END)"
        )

    aggs: list[Column] = [F.max(_N).alias(_N), F.sum(_CNT).alias(_TOTAL)]
    aggs += [F.sum(name).alias(name) for name in sums]
    for i in range(len(probs)):
        aggs.append(F.expr(pick(f"__f{i}")).alias(f"__lo{i}"))
        aggs.append(F.expr(pick(f"__c{i}")).alias(f"__hi{i}"))
        aggs.append(F.expr(f"max(__r{i} - __f{i})").alias(f"__frac{i}"))
    grouped = positioned.groupBy(*keys).agg(*aggs)

    grouped = interpolate_columns(
        grouped, [(f"__lo{i}", f"__hi{i}", f"__frac{i}", f"__v{i}") for i in range(len(names))]
    )

    out: list[Column] = [F.col(k) for k in keys]
    if count_name:
        out.append(F.col(_TOTAL).alias(count_name))
    out += [F.col(name) for name in sums]
    for i, name in enumerate(names):
        out.append(F.expr(f"CASE WHEN {_N} > 0 THEN __v{i} END").alias(name))
    return grouped.select(*out)
