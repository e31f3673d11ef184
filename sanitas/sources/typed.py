"""Binding stored or text columns to declared names and types.

Values are converted with ``try_cast``; a value that is present but does not
fit its type becomes a *violation* rather than an error thrown midway
through a job, so all violations can be counted or listed before anything is
written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.specs import TableSpec


class TypeCheckError(ValueError):
    """Raised when input does not fit its declared columns and types."""


def missing_columns(df: DataFrame, spec: TableSpec) -> list[str]:
    have = set(df.columns)
    return [c for c in spec.column_names if c not in have]


def typed_select(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name, converted to their declared types."""
    missing = missing_columns(df, spec)
    if missing:
        raise TypeCheckError(f"{spec.name}: missing declared columns {missing}")
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in spec.columns])


def violation_flags(df: DataFrame, spec: TableSpec) -> list[tuple[str, Column]]:
    """Per declared column, a flag that is true where a present value fails to convert."""
    return [(c, F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()) for c, t in spec.columns]


def type_violations(df: DataFrame, spec: TableSpec) -> Column:
    """An aggregate counting values that are present but do not fit their declared type."""
    missing = missing_columns(df, spec)
    if missing:
        raise TypeCheckError(f"{spec.name}: missing declared columns {missing}")
    flags = [flag.cast("int") for _, flag in violation_flags(df, spec)]
    return F.coalesce(F.sum(reduce(lambda a, b: a + b, flags)), F.lit(0))


def typed_rows(df: DataFrame, spec: TableSpec, violations: str) -> DataFrame:
    """``typed_select`` with one more column, which counts each row's values that do not fit."""
    missing = missing_columns(df, spec)
    if missing:
        raise TypeCheckError(f"{spec.name}: missing declared columns {missing}")
    flags = [flag.cast("int") for _, flag in violation_flags(df, spec)]
    values = [F.col(c).try_cast(t).alias(c) for c, t in spec.columns]
    return df.select(*values, reduce(lambda a, b: a + b, flags).alias(violations))
