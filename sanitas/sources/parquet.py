"""Parquet sinks and scans for whole, partitioned and partially replaced tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.specs import TableSpec


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


# Rows per write task; about 128 MB of typical register rows.
ROWS_PER_WRITE_TASK = 2_000_000


def write_tasks(spark: SparkSession, rows: int | None) -> int:
    """Number of write tasks for ``rows`` rows: enough to use every core, more for big tables."""
    base = spark.sparkContext.defaultParallelism
    if rows is None:
        return max(base, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(base, -(-rows // ROWS_PER_WRITE_TASK))


def _balanced_by(df: DataFrame, partition_column: str, tie_breakers: list[str], tasks: int | None) -> DataFrame:
    # Range-partitioning on (date, id) keeps tasks evenly sized even when one
    # date holds many rows: a busy date spans several tasks, and each task
    # writes files for only a few adjacent dates.  The task count is explicit
    # so that adaptive execution does not fold a small table into one task,
    # which would then create every date directory serially.
    n = tasks or write_tasks(df.sparkSession, None)
    return df.repartitionByRange(n, F.col(partition_column), *[F.col(c) for c in tie_breakers])


def overwrite_partitioned(
    df: DataFrame, path: str, partition_column: str, tie_breakers: list[str], tasks: int | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Replace the whole table at ``path``, one directory per value of ``partition_column``."""
    (
        _balanced_by(df, partition_column, tie_breakers, tasks)
        .write.mode("overwrite")
        .options(**(options or {}))
        .partitionBy(partition_column)
        .parquet(path)
    )


def overwrite_dynamic_partitions(
    df: DataFrame, path: str, partition_column: str, tie_breakers: list[str], tasks: int | None = None
) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; keep all others."""
    (
        _balanced_by(df, partition_column, tie_breakers, tasks)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def read_loaded(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a loaded table with its declared schema, columns in declared order.

    Passing the schema lets an empty table be read, and the reselect puts a
    partition column back in its declared place.
    """
    return spark.read.schema(spec.ddl).parquet(path).select(*spec.column_names)
