import tracemalloc

import numpy as np
import pyarrow as pa

from monthwise.llm import embedding_graph as g

VECTOR = "vec_id bigint, embedding array<float>, label int"


def by_hand(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, True)
    group = np.arange(len(near))
    for _ in range(len(near)):
        moved = np.array([group[row].min() for row in near])
        if (moved == group).all():
            break
        group = moved
    return near.sum(axis=1) - 1, group


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(g, "CLUSTER_ROWS", 150)
    monkeypatch.setattr(g, "BLOCK", 250)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 32))
    near = base[rng.integers(0, 40, 400)] + rng.normal(size=(400, 32)) * 0.15
    vectors = np.concatenate([base, near, base[:5], np.repeat(base[7:8], 90, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = {r.vec_id: r for r in g.near_duplicates(spark.createDataFrame(rows, VECTOR)).collect()}
    links, group = by_hand(vectors.astype(np.float64))
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum()
    assert np.mean([found[i].component_id == group[i] for i in range(len(vectors))]) > 0.98
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_large_groups_of_distinct_vectors_keep_their_links(spark):
    rng = np.random.default_rng(3)
    vectors = (np.repeat(rng.normal(size=(5, 32)), 90, axis=0) + rng.normal(size=(450, 32)) * 0.05).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in g.near_duplicates(spark.createDataFrame(rows, VECTOR)).collect()}
    links, group = by_hand(vectors.astype(np.float64))
    assert [found[i] for i in range(450)] == list(zip(links.tolist(), group.tolist(), strict=True))


def test_exhaustive_search_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(g, "LEAST_RECALL", 2)
    monkeypatch.setattr(g, "BLOCK", 60)
    rng = np.random.default_rng(4)
    vectors = (np.repeat(rng.normal(size=(20, 16)), 10, axis=0) + rng.normal(size=(200, 16)) * 0.2).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in g.near_duplicates(spark.createDataFrame(rows, VECTOR)).collect()}
    links, group = by_hand(vectors.astype(np.float64))
    assert [found[i] for i in range(200)] == list(zip(links.tolist(), group.tolist(), strict=True))


def test_pairs_in_several_clusters_are_kept():
    columns = {"node": [3, 5], "n": [1, 4], "v": [[1.0, 0.0], [1.0, 0.1]], "clusters": [[0, 1], [0, 1]], "cluster": [1, 1]}
    columns |= {"blocks": [1, 1], "block": [0, 0], "cell": ["1.0.0"] * 2, "near": [[5], [3]]}
    found = pa.Table.from_batches(g._searched(0.95, g.BEAM)(iter([pa.RecordBatch.from_pydict(columns)]))).to_pylist()
    assert (5, 3) in {(r["node"], r["other"]) for r in found}


def test_memory_of_a_cell_follows_its_links():
    n = 1500
    vectors = np.random.default_rng(5).normal(size=(n, 16)).astype(np.float32)
    vectors[1::2] = vectors[::2] * 1.01 + 0.001
    columns = {"node": range(n), "n": [1] * n, "v": vectors.tolist(), "clusters": [[0, i + 1, i // 4 + n] for i in range(n)], "cluster": [0] * n}
    columns |= {"blocks": [1] * n, "block": [0] * n, "cell": ["0.0.0"] * n, "near": [[*range(1, n)], *([0, i ^ 1] if i > 1 else [0] for i in range(1, n))]}
    cell = pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()})
    tracemalloc.start()
    found = pa.Table.from_batches(g._searched(0.95, g.BEAM)(iter([cell]))).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    again = {r["node"]: r["again"] for r in found if r["node"] == r["other"]}
    assert all(i ^ 1 in again[i] for i in range(n))
    assert peak < 30 << 20, peak


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [0.0, 0.0], 0), (4, None, 0), (5, [nan, 1.0], 0), (6, [inf, 1.0], 0), (7, [None, 1.0], 0), (8, [], 0), (9, [0.0, 1.0], None), (None, [1.0, 0.0], 0), (1, [1.0, 0.0], 0)]
    table = spark.createDataFrame(rows, VECTOR)
    found = sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in g.near_duplicates(table).collect())
    assert found == [(0, 0, 0, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *[(i, 0, i, True) for i in range(3, 10)]]
    assert g.near_duplicates(table.limit(0)).count() == 0
