"""Line de-duplication: planted passages go from all texts but the first, and nothing else does."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from robocount.llm import repeated_lines


def words(pick, count):
    return ["".join(pick.choices("abcdefghijklmnop", k=5)) + pick.choice(["", "", "é"]) for _ in range(count)]


def test_windows_share_their_fingerprints():
    random_ = np.random.default_rng(1)
    size = repeated_lines.RUN + repeated_lines.WINDOW - 1
    for _ in range(200):
        shared = random_.integers(0, 1 << 62, size).astype(np.uint64)
        texts = [np.concatenate([random_.integers(0, 1 << 62, n).astype(np.uint64), shared, shared[:2] + np.uint64(1)]) for n in (5, 8)]
        found = [dict(zip(*(a.tolist() for a in repeated_lines.fingerprints(t)[:2]), strict=True)) for t in texts]
        inside = [{(mark, place - n) for mark, place in f.items() if 0 <= place - n <= size - repeated_lines.RUN} for f, n in zip(found, (5, 8), strict=True)]
        assert inside[0] & inside[1]


def test_texts_are_fingerprinted_together_as_one_by_one():
    random_ = np.random.default_rng(2)
    texts = [random_.integers(0, 3 if n % 2 else 1 << 62, n).astype(np.uint64) for n in (0, 29, 30, 200, 0, 61, 7, 90, 0)]
    rows = np.cumsum([0, *map(len, texts)])
    marks, places, windows = repeated_lines.fingerprints(np.concatenate(texts), rows)
    alone = [repeated_lines.fingerprints(text) for text in texts]
    assert marks.tolist() == np.concatenate([one[0] for one in alone]).tolist()
    assert places.tolist() == np.concatenate([one[1] + start for one, start in zip(alone, rows, strict=False)]).tolist()
    assert windows.tolist() == np.concatenate([one[2] for one in alone]).tolist()


def test_planted_passages_are_deleted(spark):
    pick = random.Random(6)
    passages = [words(pick, pick.randint(60, 200)) for _ in range(10)]
    rows, planted = [], []
    for i in range(300):
        head, tail = words(pick, pick.randint(0, 60)), words(pick, pick.randint(5, 60))
        passage = passages[i % 10] if i % 3 else words(pick, 40)
        rows.append((i, f"{' '.join(head)}\n{' '.join([*passage, *tail])}"))
        planted.append((head, passage, tail))
    out = {r.doc_id: r for r in repeated_lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first = {}
    for i, (head, passage, tail) in enumerate(planted):
        text = "".join(c for at, c in enumerate(rows[i][1]) if not any(s.first <= at < s.past for s in out[i].removed))
        assert text == out[i].text
        repeated = i % 3 and first.setdefault(i % 10, i) != i
        left = len(set(out[i].text.split()) & set(passage))
        assert left <= 40 if repeated else out[i].text == rows[i][1]
        assert {*head, *tail} - set(out[i].text.split()) == set()


def test_odd_rows(spark):
    pick = random.Random(8)
    long, run = " ".join(words(pick, 50_000)), " ".join(words(pick, 80))
    rows = [(1, None), (2, ""), (None, long), (3, long), (3, long), (4, long), (5, f"{run}\n\n{run}"), (6, "short line\nshort line")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed", F.lit("old")).withColumn("kept", F.lit(1))
    out = repeated_lines.delete_repeated_lines(documents)
    assert out.columns == ["doc_id", "text", "kept", "removed"]
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    expected = [(1, None), (2, ""), (None, long), (3, long), (3, long), (4, ""), (5, f"{run}\n\n"), (6, rows[-1][1])]
    assert [g for g in got if g[0] != 5] == sorted((e for e in expected if e[0] != 5), key=str)
    (folded,) = (text for key, text in got if key == 5)
    assert folded.startswith(f"{run}\n\n") and len(folded) < len(run) + 200
    assert repeated_lines.delete_repeated_lines(documents.limit(0)).count() == 0


def test_short_and_monotonous_passages_are_deleted_whole(spark):
    pick = random.Random(9)
    passages = [words(pick, pick.choice([30, 51, 60])) for _ in range(400)]
    rows = [(i, " ".join([*words(pick, 20), *passages[i % 400], *words(pick, 20)])) for i in range(800)]
    few = [" ".join(pick.choices(["ab", "cd"], k=200)), " ".join(["ab"] * 200)]
    rows += [(1000 + i, few[i % 2]) for i in range(4)]
    out = {r.doc_id: r.text for r in repeated_lines.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == rows[i][1] for i in range(400))
    assert all(out[i].split() == [*rows[i][1].split()[:20], *rows[i][1].split()[-20:]] for i in range(400, 800))
    assert out[1000] == few[0] and out[1001].split() == ["ab"] * repeated_lines.LEAST_WORDS
    assert out[1002] == out[1003] == ""


def test_every_repeated_run_is_deleted_whichever_text_holds_it(spark):
    pick, least = random.Random(10), repeated_lines.LEAST_WORDS
    passages = [words(pick, 120) for _ in range(12)]
    texts = []
    for _ in range(400):
        text = []
        for passage in pick.sample(passages, 4):
            start = pick.randrange(100)
            text += words(pick, 3) + passage[start : start + pick.randint(10, 60)]
        texts.append(text)
    seen, expected = set(), []
    for text in texts:
        runs = [tuple(text[at : at + least]) for at in range(len(text) - least + 1)]
        gone = {at + step for at, run in enumerate(runs) if run in seen for step in range(least)}
        expected.append([word for at, word in enumerate(text) if at not in gone])
        seen.update(runs)
    documents = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r.text.split() for r in repeated_lines.delete_repeated_lines(documents).collect()}
    assert [i for i, left in enumerate(expected) if out[i] != left] == []
