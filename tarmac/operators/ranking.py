"""Top-k lists: global, per group, and nested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed partial top-k (each task keeps k rows); the rank is then
    numbered over those k rows only.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """Per group, the first ``k`` rows in ``order_by``, ranked 1, 2, ... with no gaps.

    ``row_number() <= k`` lets Catalyst insert a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("bigint")).where(F.col(rank) <= k)


def nest_ranked(board: DataFrame, group_by: Sequence[str], members: Sequence[str], rank: str = "rank", name: str = "top") -> DataFrame:
    """One row per group with the sorted list of its ``(rank, members...)`` structs.

    The input is already cut to k rows per group, so each list is bounded by k.
    """
    entry = F.struct(F.col(rank).alias(rank), *[F.col(m) for m in members])
    return board.groupBy(*group_by).agg(F.sort_array(F.collect_list(entry)).alias(name))


def unnest_ranked(nested: DataFrame, group_by: Sequence[str], name: str = "top") -> DataFrame:
    """The flat leaderboard back from its nested form."""
    return nested.select(*group_by, F.inline(name))
