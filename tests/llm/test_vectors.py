"""Vector searches against brute force: exact for inner products, by recall for neighbours."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from robocount.llm import vector_blocks
from robocount.llm.near_vectors import near_vectors
from robocount.llm.top_inner_products import top_inner_products

ODD = [(None, [1.0, 2.0]), (901, None), (902, [None, 1.0]), (903, [float("nan"), 1.0]), (904, [float("inf"), 1.0])]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 20)


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, id string")


def brute_force(vectors, step, best, score):
    out = set()
    for q in (i for i in vectors if i % step == 0):
        ranked = sorted((score(vectors[q], v), i) for i, v in vectors.items() if i != q)[:best]
        out |= {(q, rank, i, s) for rank, (s, i) in enumerate(ranked, 1)}
    return out


def test_inner_products_are_exact(spark, small_blocks):
    random = np.random.default_rng(5)
    vectors = {i: (random.integers(-3, 4, 6) / 8).tolist() for i in range(500)}
    vectors |= {500: [0.0] * 6, 501: [], 502: [100.5, -3.25], 503: [300_000.0, 1.0], 504: [1e9, -1e9]}
    found = top_inner_products(table(spark, [*vectors.items(), *ODD, (3, vectors[3])]), F.col("id") % 20 == 0, 20)

    def score(a, b):
        return -sum(int(np.floor(64 * x)) * int(np.floor(64 * y)) for x, y in zip(a, b, strict=False))

    assert {(r.query_id, r.rank, r.vec_id, -r.score) for r in found.collect()} == brute_force(vectors, 20, 20, score)


def test_scores_beyond_64_bits_rank_first(spark):
    rows = [(20, [1e9, 1e9]), (1, [1e12, 1e12]), (2, [-1e12, 0.0]), (3, [1e30, 1e30]), (4, [1.0, 1.0])]
    found = top_inner_products(table(spark, rows), F.col("id") % 20 == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**63 - 1), (3, 2**63 - 1), (4, 2 * 64 * 64 * 10**9), (2, -(2**63))]


@pytest.mark.parametrize("search", [top_inner_products, near_vectors])
def test_few_or_no_rows(spark, search):
    assert search(table(spark, ODD), F.col("id") % 20 == 0, 5).count() == 0
    assert search(table(spark, ODD).limit(0), F.col("id") % 20 == 0, 5).count() == 0
    few = search(table(spark, [(20, [1.0, 2.0]), (1, [1.0, 0.5]), (2, [1.0, 0.5])]), F.col("id") % 20 == 0, 5).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in sorted(few)] == [(20, 1, 1), (20, 2, 2)]


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_neighbours_reach_a_recall_of_nine_tenths(spark, data_dir, tables):
    embeddings = spark.read.parquet(f"{data_dir}/{tables}/embeddings.parquet")
    found = near_vectors(embeddings, F.col("id") % 10 == 0, 10).collect()
    vectors = {r.vec_id: np.array(r.embedding, float) for r in embeddings.collect()}
    ids, values = np.array(list(vectors)), np.stack(list(vectors.values()))
    hits = 0
    for query in sorted({r.query_id for r in found}):
        distance = np.sqrt(((values - vectors[query]) ** 2).sum(axis=1))
        nearest = [int(i) for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert len(rows) == 10
        assert all(abs(r.score - distance[ids == r.vec_id][0]) < 1e-12 for r in rows)
        hits += len({r.vec_id for r in rows} & set(nearest))
    assert hits >= 0.9 * len(found)
