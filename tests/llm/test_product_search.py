"""Inner product search against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.llm import product_search
from tidemark.llm.product_search import best_products, top_products
from tidemark.llm.vectors import whole_numbers

TABLE = "vec_id long, vector array<bigint>"


def brute_force(query_ids, queries, ids, vectors, k):
    out = []
    for number, (own, query) in enumerate(zip(query_ids, queries, strict=True)):
        scored = sorted((-int(v @ query), int(i)) for i, v in zip(ids, vectors, strict=True) if i != own)
        out += [(number, i, -score) for score, i in scored[:k]]
    return out


@pytest.mark.parametrize("spread", ["even", "skewed", "tied", "huge"])
@pytest.mark.parametrize("rows", [1, 4, 700])
def test_equals_brute_force(monkeypatch, spread, rows):
    monkeypatch.setattr(product_search, "LIST_ROWS", 150)
    monkeypatch.setattr(product_search, "READERS", 7)
    monkeypatch.setattr(product_search, "SCORED", 40)
    rng = np.random.default_rng(rows)
    vectors = {
        "even": rng.integers(-50, 50, (rows, 12)),
        "skewed": (rng.standard_normal((rows, 12)) * 3.0 ** np.arange(12)).astype(np.int64),
        "tied": rng.integers(0, 2, (rows, 3)),
        "huge": rng.integers(-(2**29), 2**29, (rows, 8)),
    }[spread]
    ids = rng.permutation(rows * 3)[:rows]
    queries = np.vstack([vectors[:20], np.zeros((1, vectors.shape[1]), dtype=np.int64)])
    query_ids = np.append(ids[:20], -1)
    got = list(zip(*(c.tolist() for c in best_products(query_ids, queries, ids, vectors, 5)), strict=True))
    assert got == brute_force(query_ids, queries, ids, vectors, 5)


def test_many_cells_give_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], TABLE)
    monkeypatch.setattr(product_search, "MOST_IN_TASK", 40)
    got = {(r.query_id, r.vec_id, r.score, r["rank"]) for r in top_products(table.where("vec_id % 3 = 0"), table).collect()}
    numbers = np.arange(0, 300, 3)
    want = brute_force(numbers, vectors[numbers], np.arange(300), vectors, 5)
    assert got == {(3 * q, i, score, place % 5 + 1) for place, (q, i, score) in enumerate(want)}


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [7.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = whole_numbers(table, "vec_id", "embedding", 256)
    assert {r.vec_id: r.vector for r in whole.collect()} == {0: [256, 512], 1: [128, -1], 6: [1792], 7: []}
    found = top_products(whole, whole).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 1, 128 * 256 - 512), (1, 1, 0, 128 * 256 - 512)]
    assert top_products(whole.limit(0), whole).count() == 0 and top_products(whole.limit(0), whole.limit(0)).count() == 0
    twice = whole.where("vec_id < 2").unionAll(whole.where("vec_id < 2"))
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in top_products(twice, twice).collect()) == [(0, 1, 1), (0, 2, 1), (1, 1, 0), (1, 2, 0)]
