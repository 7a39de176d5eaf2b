"""Personal data against a plain scan of the strict patterns, and the trees on made-up counts.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from robocount.llm import personal_data
from robocount.llm.personal_data import SELECTED, STRICT


def luhn(digits):
    total = 0
    for place, digit in enumerate(int(d) for d in reversed(digits)):
        digit *= 1 + place % 2
        total += digit - 9 * (digit > 9)
    return total % 10 == 0


def plain(text):
    spans = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    parts = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
    spans += [("ip", m) for m in parts if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", m))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    spans += [("phone", m) for m in phones if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(kind, m.start(), m.end()) for kind, m in spans]


def strict(row):
    return [tuple(s) for s in row.personal if s.kind != SELECTED]


def test_strict_kinds_match_a_plain_scan(spark):
    pick = random.Random(4)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "_", "é", "\U0001f600", "1", "23", "255", "256", "0004", "10.0.0.1", "+", "+1 (552) 555-3899",
             "4111 1111 1111 1111", "4111111111111112", "  ", "%", "(", ")", "\n", "5500-0000-0000-0004", "x@y"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(4000)]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert strict(row) == plain(texts[row.doc_id]), texts[row.doc_id]


def test_odd_and_very_long_texts(spark):
    texts = [None, "", "1 2" * 20_000, "a" * 10_000, "x@" + "y." * 20_000 + "z", "(" * 50_000, "+1" + "-" * 50_000, "1." * 10_000]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "a@b.c", ""), (None, "a@b.c", "")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, strict string"))
    assert found.columns == ["doc_id", "personal"]
    got = [(r.doc_id, strict(r)) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(r[0], plain(r[1] or "")) for r in rows], key=str)
    assert personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string, strict string").limit(0)).count() == 0


def test_trees_learn_a_combination():
    cells = [(0b00, 0, 50), (0b01, 1, 60), (0b10, 2, 40), (0b11, 300, 1), (0b111, 80, 0)]
    trees = personal_data.grow_trees(cells)
    cut = personal_data.threshold(cells, trees)
    assert {cell for cell, _, _ in cells if sum(t.value(cell) for t in trees) >= cut} == {0b11, 0b111}
    assert personal_data.threshold([(0, 0, 9)], trees) == float("inf")
    assert personal_data.grow_trees([]) == []


def test_likely_numbers_are_added(spark):
    texts = [f"call +1 (552) 555-{1000 + i} now" for i in range(400)] + [f"part 12-{i:04}-77 x" for i in range(400)]
    rows = list(enumerate([*texts, "call (552) 555-1234 now"]))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    added = {r.doc_id: [(s.first, s.past) for s in r.personal if s.kind == SELECTED] for r in found}
    assert added[800] == [(5, 19)] and not any(added[i] for i in range(800))


def test_a_tenth_of_the_numbers_lacks_its_plus(spark):
    """They are found without a word that announces them; part numbers and dates are left alone."""
    phones = [f"reach me {'+1 ' if i % 10 else ''}(552) 555-{1000 + i} today" for i in range(600)]
    others = [f"part 12-{i:04}-77 x" for i in range(300)] + [f"on 2024-03-{i % 28 + 1:02} we" for i in range(300)]
    cards = [f"paid by 411111111111{i:04} then" for i in range(600)]  # one in ten has the right check digit
    rows = list(enumerate([*phones, *others, *cards]))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    added = {r.doc_id for r in found if any(s.kind == SELECTED for s in r.personal)}
    assert added == set(range(0, 600, 10))


def test_every_kind_has_a_pattern_and_a_check():
    assert list(STRICT) == ["email", "ip", "card", "phone"]
