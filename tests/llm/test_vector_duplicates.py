"""Near-duplicate embeddings against a full comparison."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tillroll.llm import vectors
from tillroll.llm.components import connected_components
from tillroll.llm.vectors import audited_links, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_and_components(spark):
    random = np.random.default_rng(6)
    made = random.normal(size=(500, 16)).astype(np.float32)
    made[100:200] = made[3] + 0.12 * random.normal(size=(100, 16))
    made[200:230] = made[5]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(made)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(
        [*rows, *[(900 + i, v, None) for i, v in enumerate(odd)]], SCHEMA)).collect()}
    unit = made.astype(float) / np.linalg.norm(made.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    name = np.arange(500)
    while (new := np.where(linked, name, 500).min(axis=1)).tolist() != name.tolist():
        name = new
    assert [found[i].component_id for i in range(500)] == name.tolist()
    assert [found[i].n_links for i in range(500)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[900 + i][1:] == (0, 900 + i, True) for i in range(len(odd)))
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_large_group_does_not_hide_missing_links_of_pairs():
    exact = np.eye(21)[[0] * 100 + [i for i in range(1, 21) for _ in range(2)]]

    class Graph:
        """Finds the partner in a pair only with beams of 64 or more."""

        def search(self, queries, beam):
            near = queries @ exact.T
            if beam < 64:
                near[:, 101::2] = 0
            ids = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            return ids, np.take_along_axis(near, ids, axis=1)

    query = np.concatenate([part for part, _ in audited_links(Graph(), exact, exact, np.ones(len(exact), dtype=bool))])
    assert np.bincount(query).tolist() == [100] * 100 + [2] * 40


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 200)}


def test_a_large_group_of_near_copies_needs_little_memory():
    random = np.random.default_rng(8)
    group = random.normal(size=16) + 0.02 * random.normal(size=(2500, 16))
    table = pa.table({"shard": [{"size": 16, "number": 0}] * len(group), "rep": np.arange(len(group)),
                      "copies": np.ones(len(group), dtype=np.int64), "embedding": pa.array(list(group))})
    index = vectors._index(table)
    tracemalloc.start()
    found = vectors._query(table, index)
    assert tracemalloc.get_traced_memory()[1] < 60e6
    tracemalloc.stop()
    counts = np.bincount(found["id"].to_numpy(), found["n_links"].to_numpy(), len(group))
    assert (counts == len(group) - 1).all()


def test_an_index_travels_in_small_rows():
    random = np.random.default_rng(9)
    table = pa.table({"shard": [{"size": 64, "number": 0}] * 6000, "rep": np.arange(6000),
                      "copies": np.ones(6000, dtype=np.int64),
                      "embedding": pa.array(list(random.normal(size=(6000, 64)).astype(np.float32)))})
    index = vectors._index(table)
    assert index.num_rows > 1 and index.nbytes < 400 * len(table)
    assert max(len(piece.as_py()) for column in index.select([-1]).columns for piece in column) <= 1 << 20
