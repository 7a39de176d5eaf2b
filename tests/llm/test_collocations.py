"""Collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import collections
import random
import re

from robocount.llm import collocations


def mined(rows, least, best):
    """What the operator should return, sorted."""
    count, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {phrase: a for phrase, a in count.items() if len(phrase) > 2 and a >= least}
    longest = collections.Counter()
    for (lang, *words), a in found.items():
        for part in (words[:2], words[1:]) if len(words) == 3 else ():
            longest[lang, *part] = max(longest[lang, *part], a)
    ranked = collections.defaultdict(list)
    for (lang, *words), a in found.items():
        if len(words) == 3 or 100 * longest[lang, *words] < 50 * a:
            cuts = [(count[lang, *words[:k]], count[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, phrases in ranked.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:best], 1)
    )


def test_equals_a_plain_count(spark):
    pick = random.Random(4)
    words = ["a", "B", "the", "é", "ß", "x1", "\x00", "\x1f", "ÀÉ", " ", "of"]
    between = [" ", "  ", "\t", ". ", ",", "\n", " ", "\r\n", " ", " "]
    rows = []
    for _ in range(600):
        text = "".join(pick.choice(words) + pick.choice(between) for _ in range(pick.randint(0, 60)))
        rows.append((pick.choice(["en", "fr", None, "und", ""]), pick.choice([None, "", text, text + "a", text]), 1))
    rows += [("en", "one very long text " * 5000, 2)]
    table = spark.createDataFrame(rows, "lang string, text string, count int").repartition(5)
    for least, best in ((10, 2000), (3, 7)):
        found = collocations.mine_collocations(table, least=least, best=best)
        assert sorted(map(tuple, found.collect())) == mined([row[:2] for row in rows], least, best)
    assert collocations.mine_collocations(table.limit(0)).count() == 0


def test_counts_are_exact_beyond_64_bits(spark):
    table = spark.createDataFrame([(3_000_000_000_001, 3_000_000_000_007, 3_000_000_000_011)], "a long, l long, r long")
    row = table.select(collocations._score("l", "r", 1).alias("of")).first()
    assert row.of.score == 10**6 * 3_000_000_000_001**2 // (3_000_000_000_007 * 3_000_000_000_011)


def test_phrases_survive_a_full_bitmap():
    import numpy as np
    import pyarrow as pa

    langs, texts = pa.array(["en", "en"], pa.large_string()), pa.array(["a b c", "a b"], pa.large_string())
    full = np.full(collocations.BITS // 8, 255, np.uint8)
    assert collocations.count_phrases(langs, texts, 2, full).to_pydict() == {"lang": ["en"] * 2, "phrase": ["a b", "b c"], "count": [2, 1]}
    assert collocations.count_phrases(langs, texts, 2, np.zeros_like(full)).num_rows == 0


def test_windows_copy_little_of_a_large_batch():
    import pyarrow as pa

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(["en"] * rows), pa.array([f"{row:06d} " * 50 for row in range(rows)])], ["lang", "text"])

    batches = [batch(30_000), *[batch(7)] * 3, batch(0)]
    given, before, sizes, found = sum(b.num_rows for b in batches), pa.total_allocated_bytes(), [], []
    for langs, texts in collocations.windows(iter(batches)):
        assert pa.total_allocated_bytes() - before < 4 * collocations.WINDOW_BYTES
        sizes.append(texts.nbytes)
        found += texts.to_pylist()
    assert found == [text for b in batches for text in b.column(1).to_pylist()] and len(found) == given
    assert max(sizes) < 1.1 * collocations.WINDOW_BYTES and len(sizes) < 2 + given * 350 / collocations.WINDOW_BYTES
