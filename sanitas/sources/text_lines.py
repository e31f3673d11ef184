"""Numbering the physical lines of large text files, in file order, across many splits.

A text scan exposes no line index.  Each split (a byte range of one file) is
read by one task in order, and ``monotonically_increasing_id`` numbers rows
consecutively within a task.  So per split the row count and the first id
give everything needed: a running sum of the counts of earlier splits of the
same file (a small table, one row per split) is that split's line offset,
and a line's number is ``offset + id - first_id + 1``.  Both uses of the
scan plan the same splits, so they see the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def scan_with_ids(lines: DataFrame, name_col: str = "feed_file", name=None) -> DataFrame:
    """Tag each row of a text scan with its file, split start and scan id.

    The file is named by ``name`` (a column expression), by default the file's own name.
    """
    return lines.select(
        F.col("_metadata.file_path").alias("_path"),
        (F.col("_metadata.file_name") if name is None else name).alias(name_col),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def number_scanned_lines(scan: DataFrame, name_col: str = "feed_file") -> DataFrame:
    """``(name, line_no, line)`` from a scan tagged by :func:`scan_with_ids`."""
    splits = scan.groupBy("_path", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        splits.select("_path", "_start", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    return scan.join(offsets, ["_path", "_start"]).select(
        name_col,
        (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_numbered_lines(spark: SparkSession, path: str, name_col: str = "feed_file") -> DataFrame:
    """Read every text file under ``path``; one row per line split at line feeds only.

    The line feed is removed; any carriage return before it stays in the line.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return number_scanned_lines(scan_with_ids(lines, name_col), name_col)
