"""Column profiles: counts, extremes and approximate distinct counts.

Every profile is one aggregate pass per table (partial aggregates on the map
side), reshaped to long form with ``stack``.

Distinct counts use HyperLogLog sketches from Apache DataSketches
(``hll_sketch_agg``).  A sketch stays a compact list of hashed values while
it is small and only turns into a register array once it is large, so the
partial aggregates that map tasks shuffle stay small even when there are
thousands of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch size (log2 of registers) for column profiles: 2^14 registers give
# about 0.8% relative error, so a 5% bound is about six standard errors.
PROFILE_LG_K = 14
# Columns whose estimate falls below this are recounted exactly, so small
# cardinalities come out exact rather than estimated.
EXACT_BELOW = 1_500


def _as_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def column_summary(df: DataFrame, include_dates: bool = False) -> DataFrame:
    """``(column_name, count, min, max)`` per column, extremes rendered as text.

    Date columns are left out unless ``include_dates``; then their extremes are
    ISO ``yyyy-MM-dd``.  Strings compare by code point, integers numerically.
    """
    fields = [f for f in df.schema.fields if include_dates or not isinstance(f.dataType, T.DateType)]
    aggs = []
    for i, f in enumerate(fields):
        aggs += [
            F.count(F.col(f.name)).alias(f"c{i}"),
            F.min(f.name).alias(f"mn{i}"),
            F.max(f.name).alias(f"mx{i}"),
        ]
    agg = df.agg(*aggs)
    agg = agg.select(
        *[F.col(f"c{i}") for i in range(len(fields))],
        *[_as_text(f"mn{i}", f.dataType).alias(f"mn{i}") for i, f in enumerate(fields)],
        *[_as_text(f"mx{i}", f.dataType).alias(f"mx{i}") for i, f in enumerate(fields)],
    )
    stack = ", ".join(f"'{f.name}', c{i}, mn{i}, mx{i}" for i, f in enumerate(fields))
    return agg.selectExpr(f"stack({len(fields)}, {stack}) as (column_name, count, min, max)").select(
        "column_name", F.col("count").cast("bigint"), "min", "max"
    )


def _sketchable(col: str, dtype: T.DataType | None):
    # Sketches take integers, strings and binary; a date is sketched as its
    # day number and any other type as its text, both one-to-one.
    if dtype is None or isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col))
    return F.col(col).cast("string")


def approx_distinct(col: str, lg_k: int, dtype: T.DataType | None = None):
    """Estimated distinct non-null values of ``col``, as a whole number."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(col, dtype), lg_k))).cast("bigint")


def approx_distinct_counts(df: DataFrame, lg_k: int = PROFILE_LG_K, exact_below: int = EXACT_BELOW) -> list[tuple]:
    """``[(column_name, n_rows, approx_distinct)]`` for every column of ``df``.

    One pass estimates all columns with HyperLogLog sketches; a second pass, only over
    the columns estimated below ``exact_below``, counts those exactly.  Both
    passes aggregate on the map side, and the exact pass only ever holds
    low-cardinality values.
    """
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[approx_distinct(c, lg_k, df.schema[c].dataType).alias(f"a{i}") for i, c in enumerate(cols)],
    ).first()
    estimates = {c: row[f"a{i}"] for i, c in enumerate(cols)}
    small = [c for c in cols if estimates[c] < exact_below]
    if small:
        exact = df.agg(*[F.count_distinct(c).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            estimates[c] = exact[f"e{i}"]
    return [(c, row["_n"], estimates[c]) for c in cols]


def approx_distinct_profile_frame(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        rows += [(name, c, n, d) for c, n, d in approx_distinct_counts(df)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, n_rows bigint, approx_distinct bigint"
    )
