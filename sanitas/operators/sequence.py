"""Previous-row lookups that stay balanced when one group is huge.

``lag`` over ``Window.partitionBy(group)`` puts every row of a group in one
task.  Here the rows are range-partitioned on ``group + order`` instead, so a
hot group is cut into several evenly sized partitions.  ``lag`` then runs per
(partition, group); only the first row of each partition can have its
predecessor in an earlier partition, and that predecessor is the last row of
the nearest non-empty earlier partition, found from a table holding one row
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.operators.ranges import stored_ranges


def previous_in_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    carry_cols: list[str],
    num_partitions: int | None = None,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` for each carry column: its value on the preceding row of the group.

    Rows are ordered by ``order_cols`` ascending within ``group_cols``; the
    order must be total (include a unique tie-breaker).  First rows of a
    group get nulls.
    """
    keys = [*group_cols, *order_cols]
    ranged = stored_ranges(df, keys, num_partitions)

    w = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)
    local = ranged.select(
        *df.columns,
        "_pid",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carry_cols],
    )

    # One row per non-empty partition: its last row, then the previous partition's last row.
    packed = F.struct(
        *[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry_cols)],
    )
    last = ranged.groupBy("_pid").agg(F.max(packed).alias("_last"))
    bounds = last.select(
        "_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before")
    ).where(F.col("_before").isNotNull())
    joined = local.join(F.broadcast(bounds), "_pid", "left")

    same_group = F.lit(True)
    for i, g in enumerate(group_cols):
        same_group = same_group & F.col(f"_before.k{i}").eqNullSafe(F.col(g))
    continues = (F.col("_rn") == 1) & F.col("_before").isNotNull() & same_group
    return joined.select(
        *df.columns,
        *[
            F.when(continues, F.col(f"_before.c{i}")).otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}")
            for i, c in enumerate(carry_cols)
        ],
    )
