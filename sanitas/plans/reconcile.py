"""Checks that a register load kept its source extracts intact.

The source is a folder of headed CSV files per table; the loaded side is the
Parquet table written by the register load.  Each check is one or two
aggregate passes per table, and the results are stacked into one frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sanitas.functions.lab_fields import csv_field
from sanitas.plans.register import SPECS, load_register, read_register_table
from sanitas.sources.csv_files import read_csv_inferred, read_csv_text
from sanitas.sources.typed import missing_columns


def load_register_from_csv(spark: SparkSession, csv_dir: str, output_dir: str, wrapped: bool = False) -> DataFrame:
    """Run the register load from ``csv_dir/<table>/`` headed CSV extracts.

    ``wrapped`` files have every line in a pair of double quotes.
    """
    extracts = {name: read_csv_text(spark, f"{csv_dir}/{name}", wrapped=wrapped) for name in SPECS}
    return load_register(spark, extracts, output_dir)


def _non_empty_lines(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("_file"), F.col("value")).where(
        F.regexp_replace("value", "\r$", "") != ""
    )


def row_counts(spark: SparkSession, csv_dir: str, loaded_dir: str) -> DataFrame:
    """Per table: source records (non-empty lines less one header per file) against loaded rows."""
    parts = []
    for name in SPECS:
        src = _non_empty_lines(spark, f"{csv_dir}/{name}").agg(
            (F.count(F.lit(1)) - F.count_distinct("_file")).alias("n_source")
        )
        loaded = read_register_table(spark, loaded_dir, name).agg(F.count(F.lit(1)).alias("n_loaded"))
        parts.append(
            src.join(loaded, how="inner").select(
                F.lit(name).alias("table_name"), "n_source", "n_loaded", (F.col("n_source") == F.col("n_loaded")).alias("ok")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _distinct_long(df: DataFrame, cols, value_of) -> DataFrame:
    agg = df.agg(*[F.count_distinct(value_of(c)).alias(f"d{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', d{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, n)")


def distinct_counts(spark: SparkSession, csv_dir: str, loaded_dir: str) -> DataFrame:
    """Per column: distinct non-empty source texts against distinct non-null loaded values."""
    parts = []
    for name, spec in SPECS.items():
        cols = spec.column_names
        src = read_csv_text(spark, f"{csv_dir}/{name}")
        s = _distinct_long(src, cols, lambda c: F.when(F.col(c) != "", F.col(c))).withColumnRenamed("n", "n_source")
        loaded = read_register_table(spark, loaded_dir, name)
        l_ = _distinct_long(loaded, cols, F.col).withColumnRenamed("n", "n_loaded")
        parts.append(
            s.join(l_, "column_name").select(
                F.lit(name).alias("table_name"), "column_name", F.col("n_source").cast("bigint"),
                F.col("n_loaded").cast("bigint"), (F.col("n_source") == F.col("n_loaded")).alias("ok"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _as_text(df: DataFrame, cols) -> DataFrame:
    out = []
    for f in df.select(*cols).schema.fields:
        if isinstance(f.dataType, T.DateType):
            out.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        else:
            out.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*out)


def csv_lines(df: DataFrame, cols) -> DataFrame:
    """One CSV line per row in ``cols`` order: null and empty as nothing, quoting as needed."""
    text = _as_text(df, cols)
    return text.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in cols]).alias("line"))


def round_trip(spark: SparkSession, csv_dir: str, loaded_dir: str) -> DataFrame:
    """Per table: checksums of source records and of the re-exported loaded rows, and differing lines.

    A checksum is the sum of the first 15 hex digits of each line's MD5, so
    order does not matter.  Both sides are read once and counted by line
    together, which gives the checksums and the differences.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    parts = []
    for name, spec in SPECS.items():
        cols = spec.column_names
        source = csv_lines(read_csv_text(spark, f"{csv_dir}/{name}"), cols).withColumn("side", F.lit(1))
        loaded = csv_lines(read_register_table(spark, loaded_dir, name), cols).withColumn("side", F.lit(-1))
        lines = source.unionByName(loaded).groupBy("line").agg(
            F.count_if(F.col("side") == 1).alias("in_source"), F.count_if(F.col("side") == -1).alias("in_export")
        )
        digest = F.conv(F.substring(F.md5("line"), 1, 15), 16, 10).cast("decimal(20,0)")
        sums = [
            F.coalesce(F.sum((digest * F.col(n)).cast("decimal(38,0)")), zero).cast("decimal(38,0)").cast("string").alias(out)
            for n, out in (("in_source", "source_sum"), ("in_export", "export_sum"))
        ]
        differing = F.coalesce(F.sum(F.abs(F.col("in_source") - F.col("in_export"))), F.lit(0)).cast("bigint")
        parts.append(
            lines.agg(*sums, differing.alias("n_diff")).select(
                F.lit(name).alias("table_name"), "source_sum", "export_sum",
                (F.col("source_sum") == F.col("export_sum")).alias("ok"), "n_diff",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def inferred_type_loss(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Per column: declared against inferred type, and how many values inference would alter.

    A value is altered when converting its text to the inferred type and back
    does not give the same text, such as a postcode ``0812`` becoming ``812``.
    """
    parts = []
    for name, spec in SPECS.items():
        inferred = read_csv_inferred(spark, f"{csv_dir}/{name}").schema
        text = read_csv_text(spark, f"{csv_dir}/{name}")
        cols = [c for c in spec.column_names if c in inferred.names]
        aggs = []
        for i, c in enumerate(cols):
            dtype = inferred[c].dataType
            raw = F.when(F.col(c) != "", F.col(c))
            back = raw.try_cast(dtype)
            back_text = F.date_format(back, "yyyy-MM-dd") if isinstance(dtype, T.DateType) else back.cast("string")
            altered = raw.isNotNull() & (back_text.isNull() | (back_text != raw))
            aggs += [
                F.count(raw).alias(f"n{i}"),
                F.count_if(altered).alias(f"a{i}"),
                F.min(F.when(altered, raw)).alias(f"e{i}"),
            ]
        row = text.agg(*aggs)
        stack = ", ".join(
            f"'{c}', '{spec.type_of(c)}', '{inferred[c].dataType.simpleString()}', n{i}, a{i}, e{i}"
            for i, c in enumerate(cols)
        )
        parts.append(
            row.selectExpr(
                f"stack({len(cols)}, {stack}) as (column_name, declared_type, inferred_type, n_values, n_altered, example)"
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", "declared_type", "inferred_type",
        F.col("n_values").cast("bigint"), F.col("n_altered").cast("bigint"), "example",
    )


def typed_load_rejects(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Every field that would make the typed load fail: missing columns and values that do not fit."""
    parts = []
    for name, spec in SPECS.items():
        text = read_csv_text(spark, f"{csv_dir}/{name}")
        key = spec.column_names[0]
        for c in missing_columns(text, spec):
            parts.append(spark.createDataFrame(
                [(name, None, c, spec.type_of(c), None, "missing_column")],
                "table_name string, record_key string, column_name string, declared_type string, value string, reason string",
            ))
        present = [(c, t) for c, t in spec.columns if c in text.columns]
        bad = F.array(*[
            F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
                   F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("declared_type"), F.col(c).alias("value")))
            for c, t in present
        ])
        rows = text.select(
            (F.col(key) if key in text.columns else F.lit(None).cast("string")).alias("record_key"),
            F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"),
        )
        parts.append(rows.select(
            F.lit(name).alias("table_name"), "record_key", "b.column_name", "b.declared_type", "b.value",
            F.lit("bad_value").alias("reason"),
        ))
    return reduce(DataFrame.unionByName, parts)
