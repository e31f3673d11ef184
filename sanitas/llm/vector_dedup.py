"""Near-duplicate embeddings by an exact metric range join.

Vectors of one label are dealt to the cells of their nearest pivots.  By the
triangle inequality, two vectors within the linking distance that lie in
different cells are both near the boundary between them, so a vector is also
copied to every cell whose boundary is within that distance.  Each cell then
finds all links of its own members without looking at any other cell.  Large
cells are compared in blocks, so no task holds a whole one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.vectors import matrix, unit, usable
from sanitas.operators.components import component_members
from sanitas.session import checkpoint_root

# Members aimed at for one cell, the most pivots ever drawn (they are sent to
# every task), and the most rows on either side of one comparison.
CELL_ROWS = 2_000
MAX_PIVOTS = 8_192
BLOCK_ROWS = 2_048


def _nearby_cells(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's own cell, and a mask of the cells whose boundary is within ``radius``."""
    squares = 2 - 2 * rows @ pivots.T
    home = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    nearest = squares[np.arange(len(rows)), home]
    near = squares - nearest[:, None] <= 2 * apart * radius + 1e-9
    near[np.arange(len(rows)), home] = True
    return home, near


def _linked_groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """``(node, smallest node)`` of the groups that the links of one block hold together."""
    out = []
    todo = linked.any(axis=1)
    free = np.ones(len(right), dtype=bool)
    for start in range(len(left)):
        if not todo[start]:
            continue
        todo[start] = False
        members, front = [left[start]], np.array([start])
        while len(front):
            reached = np.flatnonzero(linked[front].any(axis=0) & free)
            free[reached] = False
            members.extend(right[reached])
            front = np.flatnonzero(linked[:, reached].any(axis=1) & todo) if len(reached) else reached
            todo[front] = False
            members.extend(left[front])
        root = min(members)
        out.extend((node, root) for node in set(members) if node != root)
    return out


def near_vectors(
    vectors: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link when their labels are equal and not null and the cosine of their
    vectors, of equal length, is at least ``min_cosine`` (above zero).
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the row that has it.  A row whose vector is null, zero or not finite, or
    whose label is null, has no links and forms its own component.  Repeated
    rows link with each other; a null id gives a null ``kept``.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    radius = float(np.sqrt(2 - 2 * min_cosine))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).withColumn("links", usable("vector") & F.col("label").isNotNull())

    # Equal vectors are compared once and count as often as they occur.
    nodes = (
        rows.where("links")
        .groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("kind", F.concat_ws("/", F.size("vector"), F.col("label").cast("string")))
    )
    pivots: dict[str, np.ndarray] = {}
    wanted = F.xxhash64("node")
    total = nodes.count()
    sample = nodes.select("kind", "vector").orderBy(wanted).limit(min(MAX_PIVOTS, -(-total // CELL_ROWS) + 1))
    for kind, group in sample.toPandas().groupby("kind"):
        pivots[kind] = unit(matrix(group["vector"]))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, group in batch.groupby("kind"):
                scaled = unit(matrix(group["vector"]))
                if kind in pivots:
                    home, near = _nearby_cells(scaled, pivots[kind], radius)
                else:
                    home, near = np.zeros(len(group), dtype=int), np.ones((len(group), 1), dtype=bool)
                row, cell = np.nonzero(near)
                out = group.iloc[row][["kind", "node", "copies"]].assign(cell=cell, member=home[row] == cell)
                yield out.assign(vector=list(scaled[row]))

    cells = nodes.select("kind", "node", "copies", "vector").mapInPandas(
        to_cells, "kind string, node long, copies long, cell int, member boolean, vector array<double>"
    )
    cells = cells.checkpoint()
    sizes = cells.groupBy("kind", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = cells.join(sizes, ["kind", "cell"]).withColumn("own", own)
    members = dealt.where("member").withColumn("a", F.col("own")).withColumn("b", F.explode(blocks))
    others = dealt.withColumn("member", F.lit(False)).withColumn("b", F.col("own")).withColumn("a", F.explode(blocks))
    pairs = members.unionByName(others.select(members.columns))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["member"]], block[~block["member"]]
        if left.empty or right.empty:
            return pd.DataFrame({"node": [], "found": [], "root": []})
        linked = matrix(left["vector"]) @ matrix(right["vector"]).T >= min_cosine
        found = linked @ right["copies"].to_numpy("float64")
        groups = _linked_groups(linked, left["node"].to_numpy(), right["node"].to_numpy())
        return pd.concat([
            pd.DataFrame({"node": left["node"], "found": found.astype("int64")}),
            pd.DataFrame(groups, columns=["node", "root"]).assign(found=0),
        ])

    links = (
        pairs.groupBy("kind", "cell", "a", "b").applyInPandas(compare, "node long, found long, root long").checkpoint()
    )
    # Every vector also found itself and its own copies.
    counted = links.groupBy("node").agg((F.sum("found") - 1).alias("n_links"))
    joined = component_members(links.where("root is not null").select(F.col("node").alias("src"), F.col("root").alias("dst")))
    grouped = (
        nodes.join(joined.withColumnRenamed("id", "node"), "node", "left")
        .join(counted, "node")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = grouped.join(least, "component").select("label", "vector", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    linked_rows = rows.where("links").join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    single = rows.where(~F.col("links")).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked_rows.unionByName(single).select(
        F.col("id").alias(id_col), "n_links", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
