"""Periodic runs against a search of every period."""

from __future__ import annotations

import hashlib
import random

from robocount.llm import periodic_runs


def all_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = period
        while start < len(words):
            end = start
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.add((start - period, end - start + period, period))
            start = end + 1
    shorter = lambda run: any(s <= run[0] and s + n >= run[0] + run[1] and p < run[2] for s, n, p in found)
    return sorted((run for run in found if not shorter(run)), key=lambda run: (run[0], run[2]))


def made_text(pick):
    kinds, words = pick.choice([1, 2, 3, 5, 50]), []
    for _ in range(pick.randint(0, 6)):
        unit = [pick.randrange(kinds) for _ in range(pick.randint(1, 9))]
        words += [unit[i % len(unit)] for i in range(pick.randint(0, 60))] if pick.random() < 0.6 else unit
    return "".join(f"é{word}" + pick.choice([" ", "\n", " \t", "\r\n"]) for word in words)


def test_equals_a_search_of_every_period(spark):
    pick = random.Random(1)
    rows = [(i, made_text(pick), 0) for i in range(1500)] + [(None, "a " * 9, 0)] * 2 + [(-1, None, 0), (-2, "", 0)]
    rows += [(-3, " ".join(str(i % 700) for i in range(9000)), 0), (-4, " ".join(str(pick.randrange(90)) for _ in range(20_000)), 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, words int").repartition(3)
    found = periodic_runs.find_runs(table)
    out = found.collect()
    assert len(out) == len(rows)
    by_id = {row.doc_id: row for row in out}
    for key, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words) if key != -4 else []
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert (by_id[key].words, [tuple(run) for run in by_id[key].runs], by_id[key].collapsed) == (len(words), runs, " ".join(kept))
    assert periodic_runs.find_runs(table.limit(0)).count() == 0


def test_summary(spark):
    table = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (2, "no run")], "doc_id long, text string")
    one, two = periodic_runs.summarise_runs(periodic_runs.find_runs(table)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 8, 2, 4000, digest("1,8,2\n9,8,1\n"), digest("x a b c"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("no run"))
