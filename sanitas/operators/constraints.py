"""Integrity checks that report violations instead of enforcing them.

Each check returns a one-row aggregate, so a whole list of constraints runs as
a single Spark job when the rows are stacked with ``unionByName``.  The checks
first reduce the checked table to its key values with their row counts: a hot
key (one value held by a large share of rows) is collapsed by the map-side
partial aggregate before any shuffle or join sees it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["table_name", "constraint_name", "n_violations"]


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_set(cols) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def null_counts(df: DataFrame, cols) -> DataFrame:
    """``(column, n_violations)``: rows holding null, for every column, in one pass."""
    cols = list(cols)
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, n_violations bigint")
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column, n_violations)")


def key_violations(df: DataFrame, key_cols) -> DataFrame:
    """One row: how many rows have a null key part or share their key with another row."""
    key_cols = list(key_cols)
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
    bad = _any_null(key_cols) | (F.col("n") > 1)
    return counted.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("n_violations"))


def duplicate_keys(df: DataFrame, key_cols) -> DataFrame:
    """Key values with a null part or more than one row, with their row counts."""
    key_cols = list(key_cols)
    counted = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(_any_null(key_cols) | (F.col("n_rows") > 1))


def orphan_keys(child: DataFrame, cols, parent: DataFrame, parent_cols) -> DataFrame:
    """Distinct child key values (all parts non-null) with no parent, and their row counts."""
    cols, parent_cols = list(cols), list(parent_cols)
    keys = (
        child.where(_all_set(cols))
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    return keys.join(parents, on=cols, how="left_anti")


def reference_violations(child: DataFrame, cols, parent: DataFrame, parent_cols) -> DataFrame:
    """One row: child rows whose non-null key has no parent row."""
    orphans = orphan_keys(child, cols, parent, parent_cols)
    return orphans.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_violations"))


@dataclass(frozen=True)
class Constraint:
    """One declared rule: ``kind`` is ``nn``, ``pk`` or ``fk``."""

    kind: str
    table: str
    columns: tuple[str, ...]
    name: str
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()


def _key_counts(df: DataFrame, key_cols, null_cols) -> DataFrame:
    """Rows per key value, with per-column null counts carried along."""
    return df.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z_{c}") for c in null_cols],
    )


def run_constraints(tables: dict[str, DataFrame], constraints: list[Constraint]) -> DataFrame:
    """Evaluate every constraint and stack ``(table_name, constraint_name, n_violations)``.

    A table with a primary key is grouped on that key once; its key check,
    its not-null checks and every reference check whose columns lie inside
    the key are all read off that one grouped table, and a parent's key
    values come from the parent's grouped table.  Spark reuses each grouping
    shuffle wherever it appears in the stacked plan, so every table is
    scanned and shuffled about once however many rules it has.
    """
    by_table: dict[str, list[Constraint]] = {}
    for c in constraints:
        by_table.setdefault(c.table, []).append(c)
    pks = {t: next((c for c in cs if c.kind == "pk"), None) for t, cs in by_table.items()}
    counted: dict[str, DataFrame] = {}
    for t, pk in pks.items():
        if pk is not None:
            nulls = [c.columns[0] for c in by_table[t] if c.kind == "nn"]
            counted[t] = _key_counts(tables[t], pk.columns, nulls)

    def parent_keys(parent: str, parent_cols, as_cols) -> DataFrame:
        pk = pks.get(parent)
        if pk is not None and list(pk.columns) == list(parent_cols):
            src = counted[parent]
        else:
            src = tables[parent]
        return src.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, as_cols)]).distinct()

    parts: list[DataFrame] = []
    for t, cs in by_table.items():
        pk = pks[t]
        nn = [c for c in cs if c.kind == "nn"]
        if pk is not None:
            g = counted[t]
            bad_key = _any_null(pk.columns) | (F.col("_n") > 1)
            aggs = [F.coalesce(F.sum(F.when(bad_key, F.col("_n"))), F.lit(0)).alias("_pk")]
            aggs += [F.coalesce(F.sum(f"_z_{c.columns[0]}"), F.lit(0)).alias(f"_nn{i}") for i, c in enumerate(nn)]
            row = g.agg(*aggs)
            rules = [(pk.name, "_pk")] + [(c.name, f"_nn{i}") for i, c in enumerate(nn)]
        else:
            row = tables[t].agg(*[F.count_if(F.col(c.columns[0]).isNull()).alias(f"_nn{i}") for i, c in enumerate(nn)])
            rules = [(c.name, f"_nn{i}") for i, c in enumerate(nn)]
        if rules:
            stack = ", ".join(f"'{name}', {col}" for name, col in rules)
            parts.append(row.selectExpr(f"stack({len(rules)}, {stack}) as (constraint_name, n_violations)").select(
                F.lit(t).alias("table_name"), "constraint_name", F.col("n_violations").cast("bigint")))
    # Reference checks: the key counts of every child referring to the same
    # parent columns are stacked and checked against the parent in one
    # anti-join, so each parent's keys are shuffled once.
    by_parent: dict[tuple, list[Constraint]] = {}
    for c in constraints:
        if c.kind == "fk":
            by_parent.setdefault((c.parent, tuple(c.parent_columns)), []).append(c)
    for (parent, parent_cols), refs in by_parent.items():
        keys = [f"_k{i}" for i in range(len(parent_cols))]
        stacked = []
        for c in refs:
            cols = list(c.columns)
            pk = pks.get(c.table)
            if pk is not None and set(cols) <= set(pk.columns):
                counted_keys = counted[c.table].where(_all_set(cols)).groupBy(*cols).agg(F.sum("_n").alias("n_rows"))
            else:
                counted_keys = (tables[c.table].where(_all_set(cols)).groupBy(*cols)
                                .agg(F.count(F.lit(1)).alias("n_rows")))
            stacked.append(counted_keys.select(
                F.lit(c.name).alias("constraint_name"), *[F.col(a).alias(k) for a, k in zip(cols, keys)],
                F.col("n_rows").cast("bigint").alias("n_rows"),
            ))
        orphans = reduce(DataFrame.unionByName, stacked).join(parent_keys(parent, parent_cols, keys), keys, "left_anti")
        found = orphans.groupBy("constraint_name").agg(F.sum("n_rows").alias("_v"))
        names = tables[parent].sparkSession.createDataFrame(
            [(c.table, c.name) for c in refs], "table_name string, constraint_name string")
        parts.append(names.join(found, "constraint_name", "left").select(
            "table_name", "constraint_name", F.coalesce("_v", F.lit(0)).cast("bigint").alias("n_violations")))
    return reduce(DataFrame.unionByName, parts)
