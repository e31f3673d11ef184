import numpy as np
import pytest
from pyspark.sql import functions as F

from sanitas.llm import nearest as ann
from sanitas.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, node string"
NAN, INF = float("nan"), float("inf")


def made_up(n, dims, seed=3):
    """Random directions, with groups of near and exact copies, and odd rows at the end."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims)).astype("float32")
    for i in range(0, n // 2):
        x[i] = x[i % 7] + rng.normal(size=dims).astype("float32") * (0.0, 0.1, 0.3)[i % 3]
    rows = [(i, v.tolist(), None if i % 41 == 0 else i % 2, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * dims, [NAN] * dims, [INF] + [1.0] * (dims - 1), [None] + [1.0] * (dims - 1)]
    return rows + [(n + i, v, 0, "x") for i, v in enumerate(odd)]


def good(v):
    return v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v)


@pytest.mark.parametrize("cell_rows,block_rows", [(2000, 2048), (40, 30)])
def test_links_equal_brute_force(spark, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rows = made_up(400, 8)
    links = {r[0]: set() for r in rows}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[2] == b[2] is not None and good(a[1]) and good(b[1]):
                u, v = np.array(a[1], dtype="float32").astype(float), np.array(b[1], dtype="float32").astype(float)
                if u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.93:
                    links[a[0]].add(b[0])
                    links[b[0]].add(a[0])
    least = {i: i for i in links}
    while any(least[j] < least[i] for i in links for j in links[i]):
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert {tuple(r) for r in got} == {(i, len(links[i]), least[i], least[i] == i) for i in links}
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], 5, ""), (1, [1.0, 0.0], 5, ""), (None, [2.0, 0.0], 5, ""), (2, [0.0, 1.0], 5, "")]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93).collect()
    assert sorted(map(tuple, got), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (None, 2, 1, None)]
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_dedup.near_vectors(empty, 0.93).count() == 0
    assert ann.nearest(empty, F.col("vec_id") % 2 == 0, 3).count() == 0


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_against_brute_force(spark, monkeypatch, scaled):
    monkeypatch.setattr(ann, "ROW_BLOCK", 1500)
    rows = made_up(4000, 32)
    if scaled:
        rows = [(i, [x * (1 + i % 3) for x in v] if good(v) else v, label, s) for i, v, label, s in rows]
    ids = np.array([r[0] for r in rows if good(r[1])])
    x = np.array([r[1] for r in rows if good(r[1])], dtype="float32").astype(float)
    got = {}
    for r in ann.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in ids if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        found.sort()
        scores = (x * x[ids == q][0]).sum(axis=1)
        best = [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        hits += len(set(best) & {f[1] for f in found})
        assert [f[0] for f in found] == list(range(1, 21))
        assert all(abs(scores[ids == f[1]][0] - f[2]) < 1e-9 for f in found)
    assert hits / (20 * len(got)) >= 0.9


def test_few_rows_give_all_candidates(spark):
    rows = [(0, [1.0, 0.0], 0, ""), (1, [0.5, 0.5], 0, ""), (2, [0.5, -0.5], 0, ""), (None, [1.0, 1.0], 0, ""), (0, [1.0, 0.0], 0, "")]
    got = ann.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 20).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]


@pytest.mark.parametrize("n", [40, 255, 256, 700])
def test_candidates_are_the_rows_inside_enough_windows(n):
    x = np.array([r[1] for r in made_up(n, 8)[:n]])
    index = ann.SortedProjections(x, np.linalg.norm(x, axis=1).max())
    queries = x[::9] / np.linalg.norm(x[::9], axis=1, keepdims=True)
    points = np.column_stack([queries, np.zeros(len(queries))])
    for point, found in zip(points, index._search(points, 5, 0.3)):
        apart, radius = np.abs((index.points - point) @ index.directions), 0.3
        while True:
            want = np.flatnonzero((apart > ann.WINDOW * radius).sum(axis=1) <= int((1 - ann.SHARE) * apart.shape[1]))
            near = (2 - 2 * index.points[want] @ point <= radius**2).sum()
            if near >= 5 or len(want) >= min(5 + ann.ENOUGH, n):
                break
            radius *= ann.GROWTH
        assert found.tolist() == want.tolist()
