"""Headed CSV extracts: reading as text, with inference, or with declared types; writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.sources.typed import TypeCheckError, type_violations, typed_select
from sanitas.specs import TableSpec

# Reader options that keep every field exactly as written: no trimming, an
# unquoted empty field is null and a quoted empty field is an empty string.
_TEXT_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_csv_text(spark: SparkSession, path: str, wrapped: bool = False) -> DataFrame:
    """Every column as text, bound by the header's names.

    With ``wrapped``, every line (header included) comes in one more pair of
    double quotes.  That pair and a CR behind it are taken off, and the lines
    are parsed against the header of the files; quotes inside a quoted field
    are doubled.  All files under ``path`` must share one header.
    """
    if not wrapped:
        return spark.read.options(**_TEXT_OPTIONS).csv(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    ending = F.when(F.endswith("value", F.lit('"\r')), 3).when(F.endswith("value", F.lit('"')), 2)
    inner = F.col("value").substr(F.lit(2), F.length("value") - ending)
    wraps = F.startswith("value", F.lit('"')) & (F.length("value") >= ending)
    repaired = lines.select(F.when(wraps, inner).otherwise(F.col("value")).alias("text")).where(F.col("text") != "")
    first = repaired.first()
    if first is None:
        raise TypeCheckError(f"{path}: no header line")
    header = first["text"]
    names = header.split(",")
    schema = ", ".join(f"`{n}` string" for n in names)
    parse = {k: v for k, v in _TEXT_OPTIONS.items() if k not in ("header", "inferSchema")} | {"escape": '"'}
    rows = repaired.where(F.col("text") != F.lit(header)).select(F.from_csv("text", schema, parse).alias("r"))
    return rows.select(*[F.col("r")[n].alias(n) for n in names])


def read_csv_inferred(spark: SparkSession, path: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Plain type inference, recognising ISO dates, as a schema-less load would do."""
    return (
        spark.read.options(**_TEXT_OPTIONS)
        .option("inferSchema", "true")
        .option("preferDate", "true")
        .option("dateFormat", date_format)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, spec: TableSpec, wrapped: bool = False) -> DataFrame:
    """Read with declared names and types; raise if a column is missing or a value does not fit."""
    text = read_csv_text(spark, path, wrapped)
    bad = text.agg(type_violations(text, spec)).first()[0]
    if bad:
        raise TypeCheckError(f"{spec.name}: {bad} values do not fit their declared types")
    return typed_select(text, spec)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV part files: ISO dates, null as nothing, text unchanged (spaces kept)."""
    (
        df.write.mode("overwrite")
        .option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
