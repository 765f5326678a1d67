"""Exact positions and tiles within groups, without putting a group in one task.

A window ``PARTITION BY group ORDER BY ...`` sends every row of a group to
one task; a segment can hold a third of all customers. Here the rows are
instead range-sorted on (group, order, tie-breaker) across all tasks, each
task counts the rows of every group it holds, and a running sum over those
counts (at most tasks + groups - 1 rows) gives every task the offset at
which each of its groups starts. A row's position is that offset plus its
place within the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def positions_within(df: DataFrame, group: str, order: list[Column], keep=None) -> DataFrame:
    """``df`` with ``position`` (1-based, by ``order`` within ``group``) and ``group_rows``.

    ``order`` must end in a column that is unique within the group, so that
    positions do not depend on how ties happen to be split over tasks.
    ``keep`` stores the sorted, numbered rows once (both the counts and the
    final join read them); without it they are sorted twice.
    """
    sorted_rows = df.orderBy(F.col(group), *order)
    tagged = sorted_rows.select(
        "*",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    if keep is not None:
        tagged = keep(tagged)
    blocks = tagged.groupBy("_task", group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    by_task = Window.partitionBy(group).orderBy("_task")
    offsets = blocks.select(
        "_task",
        F.col(group).alias("_group"),
        "_first_id",
        F.coalesce(
            F.sum("_rows").over(by_task.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(group)).alias("group_rows"),
    )
    same_block = (tagged["_task"] == offsets["_task"]) & tagged[group].eqNullSafe(offsets["_group"])
    located = tagged.join(offsets, same_block).drop(offsets["_task"]).drop("_group")
    position = F.col("_before") + (F.col("_row_id") - F.col("_first_id")) + 1
    return located.withColumn("position", position.cast("long")).drop("_task", "_row_id", "_first_id", "_before")


def tile(position: Column, rows: Column, tiles: int) -> Column:
    """Tile (1..``tiles``) of a 1-based position among ``rows``, as SQL ``ntile`` numbers it.

    Tiles differ in size by at most one row and the larger tiles come first.
    """
    p = position - 1
    small = _div(rows, F.lit(tiles))
    extra = rows - small * tiles
    big_rows = extra * (small + 1)
    in_big = _div(p, small + 1) + 1
    in_small = extra + _div(p - big_rows, F.greatest(small, F.lit(1))) + 1
    return F.when(p < big_rows, in_big).otherwise(in_small).cast("int")


def _div(a: Column, b: Column) -> Column:
    """Integer quotient of non-negative longs, exact (no rounding through doubles)."""
    return ((a - a % b) / b).cast("long")
