"""Range partitioning whose partition numbers stay fixed.

A sampled range partitioning can come out differently each time a plan branch
computes it.  Operators that combine a partition's rows with facts about other
partitions therefore read both from one stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import checkpoint_root


def stored_ranges(df: DataFrame, keys: list, num_partitions: int | None = None, pid_col: str = "_pid") -> DataFrame:
    """``df`` range-partitioned by ``keys``, with its partition number, stored in the shared folder.

    Partition numbers ascend with the keys.  Add a unique column to the keys
    to let a frequent key span several partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).withColumn(pid_col, F.spark_partition_id()).checkpoint()
