"""Embedding links and nearest neighbours against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from keyloom.llm import lattice, neighbours

random = np.random.default_rng(4)
BASE = random.normal(size=(60, 32))
VECTORS = [*BASE, *(BASE[:20] + 0.15 * random.normal(size=(20, 32))), *BASE[:5]]
ROWS = [(i, [float(x) for x in v], i % 20 % 3) for i, v in enumerate(VECTORS)]
ROWS += [(100, None, 0), (101, [0.0] * 32, 0), (102, [float("nan")] * 32, 0), (103, [None] * 32, 0),
         (104, ROWS[0][1], None), (105, [float("inf")] * 32, 1)]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(ROWS, "vec_id long, embedding array<double>, label int")


def test_links_equal_brute_force(vectors):
    got = {r.vec_id: r for r in lattice.linked_vectors(vectors).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in ROWS if i < 100}
    links = {i: {j for j in usable if i != j and ROWS[i][2] == ROWS[j][2] and usable[i] @ usable[j] >= 0.93}
             for i in usable}
    assert sum(map(len, links.values())) > 20
    for i, _, _ in ROWS:
        reached, waiting = {i}, [i]
        while waiting:
            for j in links.get(waiting.pop(), set()) - reached:
                reached.add(j)
                waiting.append(j)
        assert (got[i].n_links, got[i].component_id) == (len(links.get(i, ())), min(reached))
        assert got[i].kept == (min(reached) == i)
    assert lattice.linked_vectors(vectors.limit(0)).count() == 0


def test_links_at_the_threshold_are_found(spark):
    draw = np.random.default_rng(8)
    n, size = 1500, 64
    one = draw.normal(size=(n, size))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = draw.normal(size=(n, size))
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    # Each vector has one partner, just above the least cosine.
    cosine = lattice.MIN_COSINE + 1e-6
    other = cosine * one + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*one, *other])]
    found = lattice.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    linked = found.where("n_links = 1 and component_id = vec_id % 1500").count()
    assert linked >= 0.99 * 2 * n


def test_vectors_are_read_as_a_matrix_in_place():
    vectors = pa.array([[0.0, 0.0], [1.0, 2.0], [3.0, 4.0]])
    rows = lattice.matrix(vectors.slice(1))
    assert rows.tolist() == [[1.0, 2.0], [3.0, 4.0]]
    # No number is copied, so a batch of many pairs costs no Python object for each.
    assert np.shares_memory(rows, vectors.values.to_numpy())
    with pytest.raises(ValueError, match="differ in length"):
        lattice.matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))


def test_neighbours_reach_brute_force(vectors):
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 7 = 0"), k=5, block_rows=30).collect()
    usable = {i: np.array(v) for i, v, _ in ROWS if i < 100 or i == 104}
    hits = total = 0
    for query in (i for i in usable if i % 7 == 0):
        near = sorted((np.sqrt(((v - usable[query]) ** 2).sum()), i) for i, v in usable.items() if i != query)[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - np.linalg.norm(usable[query] - usable[r.vec_id])) < 1e-12 for r in own)
        hits += len({i for _, i in near} & {r.vec_id for r in own})
        total += 5
    assert hits >= 0.95 * total
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_no_task_holds_all_queries(vectors):
    found = neighbours.nearest_neighbours(vectors, vectors, k=3, block_rows=30)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "query_block" in plan
    # Each of the 86 usable queries has its three neighbours once, whatever block it is in.
    assert found.count() == 3 * 86
