"""Reading stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept as ``NAME.parquet`` in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
