"""Ranking with ties, and row positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sanitas.operators.ranges import stored_ranges


def top_with_ties(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose competition rank within ``group_cols`` is at most ``k``.

    The rank is 1 plus the number of rows of the group strictly ahead, so
    equal rows share a rank and ties at the boundary are all kept.  Spark
    applies the limit on every task before it moves rows to their group, so a
    large group sends only its best rows.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, rank.cast("int")).where(F.col(rank_col) <= k)


def positions(
    df: DataFrame,
    group_col: str,
    order_col: str,
    descending: bool = False,
    block: int = 1 << 16,
    position_col: str = "position",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order_col`` (unique within the group).

    The ordering range is cut into blocks of ``block`` consecutive values.  A
    small table of row counts per (group, block) gives each block's offset
    by a running sum, and rows are numbered within their block only, so no
    task ever holds more than one block of one group, however big the group.
    Everything is one lazy plan: no action runs before the caller's.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("bigint")
    tagged = df.withColumn("_blk", blk)
    counts = tagged.groupBy(group_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    order = F.desc("_blk") if descending else F.asc("_blk")
    before = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy(group_col).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = counts.select(group_col, "_blk", before.alias("_before"))
    inner = Window.partitionBy(group_col, "_blk").orderBy(F.desc(order_col) if descending else F.asc(order_col))
    numbered = tagged.withColumn("_in_block", F.row_number().over(inner))
    # The rows are already partitioned and sorted by (group, block) for the
    # window, so this join moves only the small offsets table.
    return numbered.join(offsets, [group_col, "_blk"]).withColumn(
        position_col, (F.col("_before") + F.col("_in_block")).cast("bigint")
    ).drop("_blk", "_before", "_in_block")


def range_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    num_partitions: int | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ascending ``order_cols`` (a total order).

    Unlike :func:`positions` this needs no dense ordering values.  Rows are
    range-partitioned on ``group + order``, so a hot group is cut into several
    evenly sized partitions; rows are numbered within (partition, group), and
    each (partition, group) adds the row counts of the same group in earlier
    partitions.  That count table holds at most one row per partition for any
    one group, however big the group.
    """
    ranged = stored_ranges(df, [*group_cols, *order_cols], num_partitions)
    local = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols))
    )
    counts = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = local.join(offsets, ["_pid", *group_cols])
    return joined.withColumn(position_col, (F.col("_before") + F.col("_rn")).cast("bigint")).drop(
        "_pid", "_rn", "_before"
    )
