"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from mercato.operators import similar


def grouped(count, groups, size=16, seed=0):
    """Vectors around a few directions, as a catalog's embeddings gather by kind of product."""
    draw = np.random.default_rng(seed)
    return draw.normal(size=(groups, size))[draw.integers(0, groups, count)] + 0.3 * draw.normal(size=(count, size))


def all_pairs(vectors, most):
    """{key: {other: similarity}} and each key's similarity to its last true neighbour."""
    units = {k: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for k, v in vectors.items()}
    similarity, last = {}, {}
    for k, v in units.items():
        own = {o: float(v @ w) for o, w in units.items() if o != k and len(w) == len(v)}
        similarity[k], last[k] = own, sorted(own.values(), reverse=True)[:most][-1:]
    return similarity, last


def test_neighbours_of_groups_are_found_in_few_cells(spark, monkeypatch):
    reached = {}
    measure = similar._reach
    monkeypatch.setattr(similar, "_reach", lambda *a: reached.update(measure(*a)) or reached)
    vectors = {k: v.tolist() for k, v in enumerate(grouped(2500, 60))}
    table = spark.createDataFrame(list(vectors.items()), "sku long, v array<float>")
    found = similar.similar_items(table, "sku", "v", 10, block_rows=64, cell_rows=50).collect()
    similarity, last = all_pairs(vectors, 10)
    assert reached[16] <= 25  # of 50 cells
    assert len(found) == 25_000
    true = [similarity[r.sku][r.other_id] >= last[r.sku][0] - 1e-5 for r in found]
    assert np.mean(true) >= 0.95
    assert all(r.similarity == pytest.approx(similarity[r.sku][r.other_id], abs=1e-12) for r in found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    equal = {k: [1.0, 2.0, 2.0] for k in range(20, 45)}
    vectors = {1: [1.0, 0.0, 0.0], 2: [2.0, 0.1, 0.0], 3: [0.0, 1.0, 0.0], 4: [1.0, 1.0], 5: [1.0, -1.0], 6: [3.0],
               7: [1e-30, 1e-30, 0.0], 8: [1e30, 1e30, 0.0]} | equal
    left_out = [(50, None), (51, []), (52, [0.0, 0.0, 0.0]), (53, [nan, 1.0, 1.0]), (54, [1.0, None, 1.0]), (55, [inf, 1.0, 1.0]),
                (None, [1.0, 0.0, 0.0])]
    rows = [(k, v, "clash") for k, v in [*vectors.items(), *left_out, (1, vectors[1])]]
    found = defaultdict(list)
    for r in similar.similar_items(spark.createDataFrame(rows, "id long, vector array<float>, node string"), "id", "vector", 10).collect():
        found[r.id].append((r.position, r.other_id, r.similarity))
    similarity, _ = all_pairs(vectors, 10)
    for key, others in similarity.items():
        rows = sorted(found.pop(key, []))
        best = sorted(others, key=lambda o: (-round(others[o], 9), o))[:10]
        assert [p for p, _, _ in rows] == list(range(1, len(best) + 1))
        assert [o for _, o, _ in rows] == best
    assert not found


def test_no_vectors(spark):
    assert similar.similar_items(spark.createDataFrame([], "id long, v array<float>"), "id", "v").collect() == []


def test_blocks_reach_python_one_at_a_time(spark, monkeypatch):
    def only_single(search):
        def checked(*given):
            run = search(*given)

            def single(batches):
                for batch in batches:
                    assert batch.num_rows == 1
                    yield batch

            return lambda batches: run(single(batches))

        return checked

    for name in ("_search_all", "_search_blocks"):
        monkeypatch.setattr(similar, name, only_single(getattr(similar, name)))
    rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    table = spark.createDataFrame(list(enumerate(grouped(600, 20).tolist())), "sku long, v array<float>")
    assert similar.similar_items(table, "sku", "v", 10, block_rows=16, cell_rows=100).count() == 6000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == rows
