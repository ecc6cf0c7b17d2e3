"""Links between near vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import near_vectors
from tidewater.llm.near_vectors import link_near_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id int"


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    usable = {i: np.array(v, float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: {j for j, w in usable.items() if i != j and len(v) == len(w) and v @ w >= 0.95 * np.sqrt(v @ v) * np.sqrt(w @ w)} for i, v in usable.items()}
    found = {}
    for i, *_ in rows:
        reached, ahead = {i}, [i]
        while ahead:
            ahead = [k for j in ahead for k in near.get(j, ()) if k not in reached and not reached.add(k)]
        found[i] = (len(near.get(i, ())), min(reached))
    return found


def crowds(length: int, seed: int) -> list[tuple]:
    """Made-up groups of vectors, from copies to groups wider than the limit."""
    rng = np.random.default_rng(seed)
    rows = []
    for spread in (0, 0.01, 0.05, 0.1, 0.2, 0.3, 0.4):
        for size in (1, 3, 40):
            middle = rng.standard_normal(length)
            rows += [(len(rows) * 7 % 1009, None if k == 20 else (middle + spread * rng.standard_normal(length)).astype(np.float32).tolist(), 0)
                     for k, _ in enumerate(range(size), len(rows))]
    return rows


@pytest.mark.parametrize("length,broadcast", [(64, 20_000), (64, 0), (20, 20_000)])
def test_links_equal_all_inner_products(spark, monkeypatch, length, broadcast):
    monkeypatch.setattr(near_vectors, "BROADCAST_VECTORS", broadcast)
    rows = crowds(length, seed=length)
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(rows)


def test_odd_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None, 0), (2, [], 0), (3, [0.0, 0.0], 0), (4, [1.0, None], 0), (5, [nan, 1.0], 0), (6, [inf, 1.0], 0), (7, [1.0, 0.0], 0),
           (8, [1.0, 0.0, 0.0], 0), (9, [1e-30, 0.0], 0), (9, [1e-30, 0.0], 0), (None, [1.0, 0.0], 0)]
    table = spark.createDataFrame(odd, SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near_vectors(table).collect()}
    assert found == {i: (0, i, True) for i in (1, 2, 3, 4, 5, 6, 8)} | {7: (1, 7, True), 9: (1, 7, False)}
    assert link_near_vectors(table.filter(F.lit(False))).count() == 0
