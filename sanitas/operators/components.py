"""Connected components of records linked through shared attribute values.

Records sharing a value are linked to that value's smallest record id, not to
each other, so a value held by n records yields n links instead of n^2 pairs.
Components are then found by alternating two steps that rewire links towards
smaller ids (large-star and small-star) until nothing changes.  The number of
rounds grows with the logarithm of the longest chain, whatever the order of
its ids.  Every round is stored in the shared checkpoint folder, so
lineage stays short and a lost executor only recomputes one round.

A value or id that a large share of records holds is reduced on every task
first.  The reduced table is stored before it is joined back, because Spark
splits a very frequent key only where both sides of a join are read and
shuffled for it, not where one is still being aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import run_folder


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = run_folder(df.sparkSession, "least")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_links(records: DataFrame, id_col: str, value_cols: list[str]) -> DataFrame:
    """``(src, dst)`` links from each record to the smallest record sharing a value."""
    parts = None
    for c in value_cols:
        pairs = records.where(F.col(c).isNotNull()).select(
            F.col(id_col).alias("id"), F.concat(F.lit(f"{c}\u0000"), F.col(c).cast("string")).alias("value")
        )
        parts = pairs if parts is None else parts.unionByName(pairs)
    pairs = _stored(parts.distinct())
    centre = _stored(pairs.groupBy("value").agg(F.min("id").alias("centre")))
    return (
        pairs.join(centre, "value")
        .where(F.col("id") != F.col("centre"))
        .select(F.col("id").alias("src"), F.col("centre").alias("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest id the node knows."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = _stored(both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("least")))
    return (
        both.where(F.col("dst") > F.col("src"))
        .join(least, "src")
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = _stored(edges.groupBy("src").agg(F.min("dst").alias("least")))
    moved = (
        edges.join(least, "src")
        .where(F.col("dst") != F.col("least"))
        .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    )
    return moved.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def component_members(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every linked id except the smallest of each component.

    ``links`` has ``src`` and ``dst`` (undirected, in any order, repeats
    allowed); a null end links nothing.
    """
    edges = (
        links.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
    )
    edges = _stored(edges)
    before = _signature(edges)
    while before[0]:
        edges = _stored(_small_star(_stored(_large_star(edges))))
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id of each vertex's component.

    ``vertices`` has one column ``id``; ``links`` has ``src`` and ``dst``.
    """
    return vertices.join(component_members(links), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
