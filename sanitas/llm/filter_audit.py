"""How filters that run after each other depend on their order.

Every document either passes or fails each of a few filters.  Counting the
documents of each combination gives a small tensor with one axis of size two
for each filter, whatever the number of documents.  Any question about a step
of any order is then a contraction of that tensor: along each axis it takes
those that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def step_selectors(filters: str) -> pd.DataFrame:
    """One row for each step of each order of ``filters``, with what it takes along every axis.

    ``removed`` and ``kept`` are arrays of one pair for each filter.
    """
    rows = []
    for order in permutations(filters):
        for step, name in enumerate(order):
            earlier = [PASS if f in order[:step] else ALL for f in filters]
            at = filters.index(name)
            rows.append({
                "filter_order": "".join(order), "step": step + 1, "filter": at,
                "removed": [*earlier[:at], FAIL, *earlier[at + 1 :]],
                "kept": [*earlier[:at], PASS, *earlier[at + 1 :]],
            })
    return pd.DataFrame(rows)


def contract(tensors: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """``tensors`` of shape (parts, 2, ..., 2, measures) summed as each selector tells: (parts, selectors, measures)."""
    axes = "abcdefghijklm"[: selectors.shape[1]]
    picked = ",".join(f"s{axis}" for axis in axes)
    return np.einsum(f"p{axes}z,{picked}->psz", tensors, *np.moveaxis(selectors, 1, 0), optimize=True)


def audit_orders(tensors: np.ndarray, filters: str, steps: pd.DataFrame) -> dict[str, np.ndarray]:
    """Figures of shape (parts, steps) from tensors whose first measure counts documents.

    ``lost`` has a last axis with the other measures of what is removed.
    """
    n = len(filters)
    removed = contract(tensors, np.array(steps["removed"].to_list()))
    failing = contract(tensors, np.array([[FAIL if f == g else ALL for g in range(n)] for f in range(n)]))[..., 0]
    only = contract(tensors, np.array([[FAIL if f == g else PASS for g in range(n)] for f in range(n)]))[..., 0]
    at = steps["filter"].to_numpy()
    over_orders = np.stack([removed[:, at == f, 0].sum(axis=1) for f in range(n)], axis=1)
    return {
        "kept": contract(tensors, np.array(steps["kept"].to_list()))[..., 0],
        "removed": removed[..., 0],
        "redundant": failing[:, at] - removed[..., 0],
        "unique_fails": only[:, at],
        "shapley": over_orders[:, at],
        "lost": removed[..., 1:],
    }


def audit_filters(counted: DataFrame, filters: str, measures: dict[str, str], part_col: str = "part") -> DataFrame:
    """What every step of every order of ``filters`` keeps and removes, for each part.

    ``counted`` holds any number of rows for a part, each with ``fails`` (bit i
    is set if filter i fails), ``n`` documents, and counts of some of these
    documents, named by the keys of ``measures``.  The filters have one letter
    each.

    There is a row for each part, ``filter_order`` and ``step``.  ``kept``
    counts documents left after the step, ``removed`` those it removes,
    ``redundant`` those failing its filter that an earlier step removed, and
    ``unique_fails`` those that fail no other filter.  ``shapley`` sums
    ``removed`` of its filter over all orders.  ``measures`` names the columns
    for its counts among the removed.  An empty table gives an empty result.
    """
    steps, names = step_selectors(filters), list(measures)
    shape = (2,) * len(filters)
    figures = ["kept", "removed", "redundant", "unique_fails", *measures.values(), "shapley"]

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 100):
                parts = batch.iloc[first : first + 100]
                tensors = np.zeros((len(parts), 2 ** len(filters), 1 + len(names)), dtype="int64")
                for i, cells in enumerate(parts["cells"]):
                    for cell in cells:
                        tensors[i, cell["fails"]] = [cell["n"], *(cell[name] for name in names)]
                # The lowest bit is the last axis of a reshaped array, so the axes are turned round.
                tensors = tensors.reshape(len(parts), *shape, -1)
                tensors = tensors.transpose(0, *range(len(filters), 0, -1), len(filters) + 1)
                found = audit_orders(tensors, filters, steps)
                found |= {column: found["lost"][..., i] for i, column in enumerate(measures.values())}
                yield pd.DataFrame({
                    "part": np.repeat(parts["part"].to_numpy(), len(steps)),
                    "filter_order": np.tile(steps["filter_order"], len(parts)),
                    "step": np.tile(steps["step"], len(parts)),
                    **{figure: found[figure].ravel() for figure in figures},
                })

    sums = [F.sum(c).cast("long").alias(c) for c in ("n", *names)]
    cells = counted.groupBy(F.col(part_col).alias("part"), F.col("fails").cast("int").alias("fails")).agg(*sums)
    # At most one cell for each combination of filters.
    tensors = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "n", *names)).alias("cells"))
    columns = ", ".join(f"{figure} long" for figure in figures)
    out = tensors.mapInPandas(audited, f"part string, filter_order string, step int, {columns}")
    return out.withColumnRenamed("part", part_col)


def count_texts(rows: DataFrame, copy_bit: int, measures: list[str]) -> DataFrame:
    """Counts for ``audit_filters``, with the filter ``copy_bit`` failing later copies of a text.

    ``rows`` has ``doc_id``, ``part``, ``digest`` of the text, ``fails`` of the
    other filters, which depend on the text alone, and 0 or 1 for each measure.
    A row is a later copy if any row of the table has the same text and a
    smaller id; one with a null id neither is one nor makes others one.

    Copies are added up before they are compared, so a text that very many
    documents share is no burden: what is left of it is one row for each part.
    """
    sums = [F.sum(c).alias(c) for c in ("n", *measures)]
    # Rows that share id and text stand or fall together.
    alike = rows.withColumn("n", F.lit(1)).groupBy("doc_id", "part", "digest", "fails").agg(*sums)
    has_id = F.col("doc_id").isNotNull()
    first = F.min(F.when(has_id, F.struct("doc_id", "n", *measures))).alias("first")
    unknown = [F.sum(F.when(has_id, 0).otherwise(F.col(c))).alias(f"unknown_{c}") for c in ("n", *measures)]
    texts = alike.groupBy("digest", "part", "fails").agg(*sums, *unknown, first)
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    texts = texts.withColumn("original", F.when(is_first, F.col("first")))

    def kept(c: str):
        return F.col(f"unknown_{c}") + F.coalesce(F.col(f"original.{c}"), F.lit(0))

    originals = F.struct("fails", *[kept(c).alias(c) for c in ("n", *measures)])
    copies = F.struct(
        F.col("fails").bitwiseOR(1 << copy_bit).alias("fails"), *[(F.col(c) - kept(c)).alias(c) for c in ("n", *measures)]
    )
    return texts.select("part", F.inline(F.array(originals, copies)))
