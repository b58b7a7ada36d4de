"""Exact positions and running totals over a whole sorted table, without a single-task window.

A window with no ``partitionBy`` moves every row to one task. ``running_totals`` instead deals the rows into
ranges of the sort order, numbers and sums them inside each range, and adds the totals of the earlier ranges.
The range of every row is stored with it in a checkpoint before it is used twice, so the result does not
depend on how often Spark evaluates the plan. Only one row per range and group travels to the offset step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_root

RANGE = "_range"
TIE = "_tie"


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Sequence[str] = (),
    group_by: Sequence[str] = (),
    position: str | None = "pos",
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Adds, in the order ``order_by`` within each ``group_by`` group, a 1-based ``position`` and an
    inclusive running sum ``prefix + c`` of every column in ``sums``.

    Ties in ``order_by`` are numbered in an arbitrary but consistent order; give a unique order for a
    deterministic position. Group keys must not be null.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_by]
    ranged = (
        df.withColumn(TIE, F.monotonically_increasing_id())
        .repartitionByRange(n, *groups, *order_by, F.col(TIE))
        .withColumn(RANGE, F.spark_partition_id())
        .checkpoint()
    )
    totals = ranged.groupBy(RANGE, *group_by).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{c}") for c in sums]
    )
    earlier = (Window.partitionBy(*group_by) if group_by else Window).orderBy(RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        RANGE,
        *group_by,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_t_{c}").over(earlier).alias(f"_off_{c}") for c in sums],
    )
    within = Window.partitionBy(RANGE, *group_by).orderBy(*order_by, TIE)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.select(
        "*",
        F.row_number().over(within).cast("long").alias("_pos"),
        *[F.sum(c).over(so_far).alias(f"_cum_{c}") for c in sums],
    ).join(offsets, [RANGE, *group_by])
    total = lambda c: F.when(
        F.col(f"_cum_{c}").isNotNull() | F.col(f"_off_{c}").isNotNull(),
        F.coalesce(f"_cum_{c}", F.lit(0)) + F.coalesce(f"_off_{c}", F.lit(0)),
    )
    return numbered.select(
        *df.columns,
        *([(F.col("_pos") + F.col("_off_n")).alias(position)] if position else []),
        *[total(c).cast(df.schema[c].dataType).alias(prefix + c) for c in sums],
    )


def rank_all(df: DataFrame, order_by: Sequence[Column], rank: str = "rank", group_by: Sequence[str] = ()) -> DataFrame:
    """A dense 1-based ``rank`` over the whole table (or each group) in a unique ``order_by``."""
    return running_totals(df, order_by, group_by=group_by, position=rank)
