"""Source mixing: targets against a plain water-filling, draws against their rates, odd rows."""

from __future__ import annotations

import collections
import math

from pyspark.sql import Row

from robocount.llm import mixing


def plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    free, left, target = set(order), float(sum(sizes.values())), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in full} or {s: weight[s] * share for s in free}
        left, free = left - sum(most * sizes[s] for s in full), free - full if full else set()
    return target


def test_targets_and_rates(spark):
    sizes = {"a": 10, "B": 4000, "é": 7, "\U0001f600": 900, "ﬀ": 3, None: 60, "z": 0, "b": 500}
    rows = [Row(doc_id=i, source=s, size=n // 10 + (i % 10 < n % 10), target="x") for s, n in sizes.items() for i in range(10)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id int, source string, size long, target string"), (1, 2, 3), 3).collect()
    expected = plain_targets(sizes, (1, 2, 3), 3)
    assert len(plan) == len(rows)
    for row in plan:
        assert row.source_size == sizes[row.source] and math.isclose(row.target, expected[row.source], abs_tol=1e-6)
        rate = row.target / row.source_size if row.source_size else 1
        assert row.copies in (math.floor(rate), math.ceil(rate))


def test_taken_sizes_come_near_their_targets(spark):
    rows = [(i, f"s{i % 3}", 1 + i % 50) for i in range(30_000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "doc_id int, source string, size int"), (1, 2, 3)).collect()
    taken = collections.Counter()
    for row in plan:
        taken[row.source] += row.size * row.copies
    assert all(abs(taken[r.source] / r.target - 1) < 0.03 for r in plan)
    again = mixing.plan_mix(spark.createDataFrame(rows[::-1], "doc_id int, source string, size int"), (1, 2, 3)).collect()
    assert sorted(plan) == sorted(again)


def test_documents_are_repeated_whole(spark):
    rows = [Row(doc_id=1, text="a b", source="x", copies="mine", row=1), Row(doc_id=None, text=None, source=None, copies=None, row=2),
            Row(doc_id=2, text="c " * 50_000, source="y", copies="", row=3), Row(doc_id=1, text="a b", source="x", copies="mine", row=1)]
    documents = spark.createDataFrame(rows)
    mixed = mixing.mix_documents(documents, (1, 1))
    assert mixed.columns == documents.columns
    counts = collections.Counter(mixed.collect())
    assert set(counts) <= set(rows) and counts[rows[0]] == 6 and counts[rows[1]] == 1
    assert mixing.mix_documents(documents.limit(0), (1, 1)).count() == 0
