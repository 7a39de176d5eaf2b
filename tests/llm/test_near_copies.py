"""Near copies against brute force over all pairs, with large families, common passages and odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from robocount.llm import near_copies
from robocount.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, root = [shingles(text) for _, text in rows], list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= 75 * (len(one) + len(sets[j]) - both):
                root[top(i)] = top(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        smallest[top(i)] = min(key, smallest.get(top(i), key))
    return sorted((key, len(sets[i]), smallest[top(i)]) for i, (key, _) in enumerate(rows))


def result(spark, rows):
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").withColumn("class", F.lit("clash")))
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(near_copies, "GROUP_SHINGLES", 600)
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    passage = [word() for _ in range(30)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one\x0btwo"), (5, "one two é"), (6, "é")]
    for _ in range(25):
        base = [word() for _ in range(pick.randint(6, 90))] + passage * pick.randint(0, 1)
        for _ in range(pick.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    pick.shuffle(rows)
    assert result(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    long = " ".join(str(i % 977 * i) for i in range(60_000))
    rows = [(7, long), (3, long + " end"), (7, long), (None, long), (None, None), (9, "a")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id for r in found), key=str) == [3, 3, 3, 3, 9, None]
    assert near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_near_copies_without_a_key(spark):
    text = [str(i * i) for i in range(200)]
    rows = [(None, " ".join(text)), (5, " ".join([*text, "end"])), (4, " ".join(["start", *text])), (None, "alone here"), (None, "alone here")]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.component_id for r in found), key=str) == [4, 4, 4, None, None]


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:], strict=False), (500, 501), (501, 501)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(tuple(r) for r in found) == [*((i, 0) for i in range(1, 200)), (501, 500)]
