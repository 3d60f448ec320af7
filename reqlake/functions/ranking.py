"""Top-k per group.

``row_number`` over a group with a ``rank <= k`` filter lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
``k`` rows per group and a hot group never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The global top ``k`` rows with their 1-based rank.

    ``limit`` after ``orderBy`` plans as ``TakeOrderedAndProject``: every task
    keeps its own best ``k`` and only those reach the final merge. The rank is
    then numbered over the ``k`` survivors alone.
    """
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_cols)))
