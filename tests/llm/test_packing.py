"""Packing: bins against their rules, and every word of every text in exactly one sequence."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from robocount.llm import packing, queries


def test_best_fit_keeps_its_rules():
    pick = random.Random(5)
    for _ in range(50):
        count, capacity = pick.randint(0, 120), pick.randint(1, 60)
        sizes = [pick.randint(0, capacity) for _ in range(count)]
        sources, clusters = ([pick.randint(0, most) for _ in range(count)] for most in (9, 60))
        bins = packing.best_fit(sizes, sources, clusters, capacity)
        room, seen = collections.defaultdict(lambda: capacity), collections.defaultdict(set)
        for i in sorted(range(count), key=lambda i: -sizes[i]):
            fits = [room[b] for b in seen if room[b] >= sizes[i] and not {("s", sources[i]), ("c", clusters[i])} & seen[b]]
            assert room[bins[i]] == min(fits, default=capacity)  # the tightest compatible bin, or a new one
            room[bins[i]] -= sizes[i]
            assert room[bins[i]] >= 0 and not {("s", sources[i]), ("c", clusters[i])} & seen[bins[i]]
            seen[bins[i]] |= {("s", sources[i]), ("c", clusters[i])}


def test_every_word_is_packed_once(spark):
    pick = random.Random(2)
    rows = [(i, " ".join(f"w{i}.{k}é" for k in range(pick.choice([0, 3, 40, 90, 130, 20_000 if i == 7 else 50]))), pick.choice(["a", "b", "c", None])) for i in range(200)]
    rows += [(500, None, "a"), (None, "x  y\n", "b"), (None, "x  y\n", "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("words", F.lit("clash"))
    out = packing.pack_documents(documents, capacity=100).collect()
    source = {key: source for key, _, source in rows}
    pieces = collections.defaultdict(list)
    for r in out:
        assert r.words == sum(p.words for p in r.pieces) == len(r.text.split()) <= 100
        rests = [source[p.doc_id] for p in r.pieces if p.words < 100]
        assert len(rests) == len(set(rests))
        at = 0
        for p in r.pieces:
            pieces[p.doc_id].append((p.first, r.text.split()[at : at + p.words]))
            at += p.words
    for key, text, _ in rows[:-2]:
        assert [w for _, part in sorted(pieces[key]) for w in part] == (text or "").split()
    assert pieces[None] == [(0, ["x", "y"])] * 2
    assert len({r.sequence_id for r in out}) == len(out)
    assert packing.pack_documents(documents.limit(0)).count() == 0


def test_near_copies_are_packed_apart(spark, tmp_path):
    texts = [" ".join(f"w{i}.{k}" for k in range(60)) for i in range(6)]
    rows = [(2 * i + k, text + " end" * k, f"source {2 * i + k}") for i, text in enumerate(texts) for k in range(2)]
    rows += [(None, texts[0] + " more", "source x"), (None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packed = [r.text.split() for r in queries.packed_sequences(spark, str(tmp_path)).collect()]
    assert sum(map(len, packed)) == sum(len((text or "").split()) for _, text, _ in rows)
    assert all(words.count(f"w{i}.0") <= 1 for words in packed for i in range(6))
