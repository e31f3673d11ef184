"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on a set of random directions, and each direction
keeps its rows sorted.  A query looks at a window around its own value in each
of these arrays.  Rows inside enough windows are candidates, whose inner
product with the query is then computed.  A query without enough good
candidates widens its windows, which equals hashing again with wider buckets,
until in the end every row is a candidate.

Rows and queries are cut into blocks that meet pair by pair, so memory is
bounded at any size; a query's neighbours from all blocks are merged last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanitas.llm.vectors import matrix, usable

ROW_BLOCK = 8_192
QUERY_BLOCK = 1_024
# A row at the search radius falls into a window of this many radii on either
# side with a probability of 0.87; the share of windows it must fall into lies
# just below that.
WINDOW = 1.5
SHARE = 0.8
# How much a search radius grows, and how many candidates beyond k end a search.
GROWTH = 1.25
ENOUGH = 100


class SortedProjections:
    """One block of rows, indexed by sorted single projections."""

    def __init__(self, rows: np.ndarray, longest: float, seed: int = 7):
        # One more dimension turns the largest inner product into the smallest distance.
        scaled = rows / longest
        gap = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        self.rows, self.points = rows, np.column_stack([scaled, gap])
        dims = self.points.shape[1]
        turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
        self.directions = turned * np.sqrt(dims)
        values = self.points @ self.directions
        order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, order, axis=0).T.copy()
        # Every row's place in each sorted array, in the smallest type that holds it.
        places = np.empty(order.shape, np.min_scalar_type(len(rows)))
        np.put_along_axis(places, order, np.arange(len(rows), dtype=places.dtype)[:, None], axis=0)
        self.places = places.T.copy()

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For every query the rows whose collisions reach the threshold."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        points = np.column_stack([queries / lengths, np.zeros(len(queries))])
        # The first radius reaches the k-th neighbour of most of a few sampled queries.
        sample = points[:: max(1, len(points) // 64)]
        near = np.partition(sample @ self.points.T, -min(k, len(self.points)), axis=1)[:, -min(k, len(self.points))]
        start = max(1e-6, float(np.quantile(np.sqrt(np.maximum(0, 2 - 2 * near)), 0.9)))
        return self._search(points, k, start)

    def _search(self, points: np.ndarray, k: int, radius: float) -> list[np.ndarray]:
        values, total = points @ self.directions, len(self.rows)
        allowed = int((1 - SHARE) * len(self.sorted))
        out, open_queries = [np.empty(0, dtype=int)] * len(points), np.arange(len(points))
        while len(open_queries):
            asked, wider = values[open_queries].T, []
            start = np.array([s.searchsorted(v - WINDOW * radius) for s, v in zip(self.sorted, asked)])
            stop = np.array([s.searchsorted(v + WINDOW * radius, side="right") for s, v in zip(self.sorted, asked)])
            first, width = start.astype(self.places.dtype), (stop - start).astype(self.places.dtype)
            for i, query in enumerate(open_queries):
                # A place before the window wraps around to a large number, so one comparison finds all rows outside.
                outside = self.places - first[:, i, None] >= width[:, i, None]
                missed = np.add.reduce(outside.view("uint8"), axis=0, dtype=np.min_scalar_type(len(outside)))
                found = np.flatnonzero(missed <= allowed)
                near = len(found) >= k and (2 - 2 * self.points[found] @ points[query] <= radius**2).sum() >= k
                if near or len(found) >= min(k + ENOUGH, total):
                    out[query] = found
                else:
                    wider.append(query)
            open_queries, radius = np.array(wider, dtype=int), radius * GROWTH
        return out


def nearest(
    vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's ``k`` rows of largest inner product found.

    ``is_query`` is a condition on ``vectors`` that picks the queries; every
    row but the query's own can be found.  Ties go to the smaller id.  Rows
    without an id, and vectors that are null, zero or not finite, take no
    part; of rows that share an id the one with the greatest vector does.
    Vectors of different lengths never meet.  Other columns are ignored, and a
    table without queries gives an empty result.
    """
    rows = (
        vectors.where(F.col(id_col).isNotNull() & usable(vector_col))
        .groupBy(F.col(id_col).alias("id"))
        .agg(
            F.max(F.col(vector_col).cast("array<double>")).alias("vector"),
            F.max(F.coalesce(is_query, F.lit(False))).alias("is_query"),
        )
        .withColumn("dims", F.size("vector"))
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, queries, longest = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(length)).first()
    row_blocks, query_blocks = max(1, -(-total // ROW_BLOCK)), max(1, -(-queries // QUERY_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    stored = rows.select("id", "vector", "dims", block(row_blocks).alias("a"), every(query_blocks).alias("b"))
    asked = rows.where("is_query").select("id", "vector", "dims", every(row_blocks).alias("a"), block(query_blocks).alias("b"))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            ids, query_ids, queries = stored["id"].to_numpy(), asked["id"].to_numpy(), matrix(asked["vector"])
            index = SortedProjections(matrix(stored["vector"]), longest * (1 + 1e-12))
            # A query may find itself, so one more is looked for.
            for query_id, query, found in zip(query_ids, queries, index.candidates(queries, k + 1)):
                found = found[ids[found] != query_id]
                scores = (index.rows[found] * query).sum(axis=1)
                if len(found) > k:
                    near = scores >= np.partition(scores, -k)[-k]
                    found, scores = found[near], scores[near]
                best = np.lexsort((ids[found], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[found][best], scores[best]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(["query_id", "id", "score"], columns)))

    keys = ["dims", "a", "b"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
