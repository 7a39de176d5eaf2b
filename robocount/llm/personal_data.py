"""Personal data: fixed patterns, and boosted trees over further candidates.

Strict patterns with their checks find e-mail addresses, IP addresses, payment cards and phone numbers.
A looser generator proposes every number-like span, overlapping them or not. For some of these there is
evidence: a strict match, or a word such as "call" before them. Gradient-boosted trees, which see neither,
learn from the corpus in which formats and surroundings such spans are written. Where their score passes a
calibrated threshold, candidates without evidence of their own are added too.

Everything runs as DataFrame expressions. The patterns use possessive repeats, so neither a very long
run of digits nor of labels costs stack space or more than linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from robocount.llm.tables import saved


def _luhn_holds(digits: Column) -> Column:
    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(place % 2 == 1, doubled).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]++", "")


def _card_holds(found: Column) -> Column:
    digits = _digits(found)
    return F.when(F.length(digits).between(13, 19), _luhn_holds(digits)).otherwise(False)


def _address_holds(found: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda part: F.regexp_replace(part, "^0++(?=[0-9])", ""))
    return F.forall(parts, lambda part: F.when(F.length(part) <= 3, part.cast("int") <= 255).otherwise(False))


#: Kind: its pattern, and the check of a match. A match starts where the run of its characters does,
#: or where the last match ended.
STRICT: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_holds),
    "card": (r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++", _card_holds),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda found: F.length(_digits(found)).between(9, 15)),
}

#: Number-like spans of 8 characters or more, proposed to the trees, and the name of those they select.
CANDIDATE, SELECTED = r"(?<![0-9(])[0-9(][0-9\x20().-]{6,}[0-9](?![0-9])", "likely"

#: Words that announce a number, and how many characters before it they are looked for.
CUES, CUE_REACH = r"(?i)\b(?:tel|phone|telefon|mobile|fax|call|card|visa|account|konto|compte|cuenta|contact)", 24

#: Yes/no features of a candidate (text, the characters before it, the character after it). The
#: trees see their combinations, at most 2 ** len(FEATURES).
FEATURES: list[Callable[[Column, Column, Column], Column]] = [
    lambda found, before, after: found.contains("("),
    lambda found, before, after: found.contains("-"),
    lambda found, before, after: found.contains("."),
    lambda found, before, after: found.contains(" "),
    lambda found, before, after: found.rlike(r"^[0-9]++$"),
    lambda found, before, after: found.rlike(r"[\x20().-]{3}"),
    lambda found, before, after: F.length(_digits(found)) >= 10,
    lambda found, before, after: F.length(_digits(found)) >= 12,
    lambda found, before, after: F.length(_digits(found)) >= 16,
    lambda found, before, after: before.rlike(r"[A-Za-z=\"'_/]$"),
    lambda found, before, after: after.rlike(r"^[A-Za-z\"'_/]"),
    lambda found, before, after: _card_holds(found),
]

#: Matches of a text that are placed together.
GROUP = 200

#: Trees and their step size.
TREES, STEP = 24, 0.3
#: One in so many texts is held back from the trees for the threshold.
HELD_BACK = 4


@dataclass
class Tree:
    """Two questions to a candidate's features, and the value for each pair of answers."""

    first: int
    second: int
    values: tuple[float, float, float, float]

    def value(self, cell: int) -> float:
        return self.values[(cell >> self.first & 1) * 2 + (cell >> self.second & 1)]


def located(text: Column, pattern: str) -> Column:
    """All matches as (found, first, past): their text and place in code points, end exclusive.

    Places are running sums of the lengths of matches and of the gaps between them. Each addition to
    an array copies it, so matches are placed in groups of GROUP, which are then put together.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.expr("cast(array() as array<struct<found:string,first:int,past:int>>)")

    def place(done: Column, pair: Column) -> Column:
        first = done["at"] + pair["gap"]
        past = first + F.length(pair["found"])
        one = F.struct(pair["found"].alias("found"), first.alias("first"), past.alias("past"))
        return F.struct(past.alias("at"), F.concat(done["spans"], F.array(one)).alias("spans"))

    def place_group(done: Column, group: Column) -> Column:
        start = F.struct(done["at"].alias("at"), empty.alias("spans"))
        spans = F.aggregate(group, start, place, lambda placed: placed["spans"])
        at = F.aggregate(group, done["at"], lambda at, pair: at + pair["gap"] + F.length(pair["found"]))
        return F.struct(at.alias("at"), F.concat(done["spans"], spans).alias("spans"))

    pairs = F.zip_with(found, gaps, lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    pairs = F.filter(pairs, lambda pair: pair["found"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def place_all(pairs: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(GROUP)), lambda first: F.slice(pairs, first, GROUP))
        return F.aggregate(groups, start, place_group, lambda done: done["spans"])

    # The array of one element names the pairs, so that they are found once and not for every group.
    return F.when(text.rlike(pattern), F.transform(F.array(pairs), place_all)[0]).otherwise(empty)


def grow_trees(cells: list[tuple[int, int, int]]) -> list[Tree]:
    """Boosted trees for rows of (features, how many such spans have evidence, how many have none)."""
    trees, score = [], dict.fromkeys((cell for cell, _, _ in cells), 0.0)
    for _ in range(TREES if cells else 0):
        slopes = []
        for cell, yes, no in cells:
            chance = 1 / (1 + math.exp(-score[cell]))
            slopes.append((cell, yes - (yes + no) * chance, (yes + no) * chance * (1 - chance)))
        best = None
        for first in range(len(FEATURES)):
            for second in range(first, len(FEATURES)):
                slope, bend = [0.0] * 4, [1.0] * 4
                for cell, s, b in slopes:
                    leaf = (cell >> first & 1) * 2 + (cell >> second & 1)
                    slope[leaf] += s
                    bend[leaf] += b
                gain = sum(s * s / b for s, b in zip(slope, bend, strict=True))
                if best is None or gain > best[0]:
                    best = gain, Tree(first, second, tuple(STEP * s / b for s, b in zip(slope, bend, strict=True)))
        trees.append(best[1])
        for cell in score:
            score[cell] += best[1].value(cell)
    return trees


def threshold(cells: list[tuple[int, int, int]], trees: list[Tree]) -> float:
    """The score that best parts spans with evidence from those without, or infinity if none does.

    Below it, most spans of a format have no evidence.
    """
    cut, best, balance = math.inf, 0, 0
    ranked = sorted(((sum(t.value(cell) for t in trees), yes, no) for cell, yes, no in cells), reverse=True)
    for place, (score, yes, no) in enumerate(ranked):
        balance += yes - no
        last_of_score = place + 1 == len(ranked) or ranked[place + 1][0] < score
        if last_of_score and balance > best:
            cut, best = score, balance
    return cut


def _span(kind: str, one: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), one["first"].cast("long").alias("first"), one["past"].cast("long").alias("past"))


def _checked(kind: str, holds: Callable[[Column], Column]) -> Column:
    """The matches in the column `kind` that pass its check, as spans."""
    return F.transform(F.filter(kind, lambda one: holds(one["found"])), lambda one: _span(kind, one))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and `personal`: (kind, first, past) by kind and then place, in code points.

    Kinds are those of STRICT and, last, SELECTED for candidates that overlap none of them. Rows come
    back one for one, with repeated and null keys as they are; a null or empty text has an empty array.
    Other columns are ignored, whatever their names.
    """
    given = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key).alias("key"), given.alias("text"))
    found = [located(F.col("text"), pattern).alias(kind) for kind, (pattern, _) in STRICT.items()]
    rows = rows.select("key", "text", *found, located(F.col("text"), CANDIDATE).alias("loose"))
    strict = F.concat(*(_checked(kind, holds) for kind, (_, holds) in STRICT.items()))

    def described(one: Column) -> Column:
        start = F.greatest(one["first"] - CUE_REACH, F.lit(0))
        before, after = F.substr("text", start + 1, one["first"] - start), F.substr("text", one["past"] + 1, F.lit(1))
        bits = [F.when(f(one["found"], before, after), 1 << i).otherwise(0) for i, f in enumerate(FEATURES)]
        passed = F.exists("strict", lambda s: (s["first"] < one["past"]) & (s["past"] > one["first"]))
        cell = sum(bits[1:], bits[0])
        return F.struct(one["first"].alias("first"), one["past"].alias("past"), cell.alias("cell"), passed.alias("passed"), before.rlike(CUES).alias("cued"))

    held = F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0
    rows = rows.select("key", "text", "loose", strict.alias("strict"))
    rows = rows.select("key", "strict", F.transform("loose", described).alias("loose"), held.alias("held"))
    rows = saved(rows, "personal")
    each = rows.select("held", F.inline("loose"))
    evidence = F.col("passed") | F.col("cued")
    counts = each.groupBy("held", "cell").agg(F.count_if(evidence).alias("yes"), F.count_if(~evidence).alias("no"))
    counts = sorted(counts.collect())
    trees = grow_trees([(r.cell, r.yes, r.no) for r in counts if not r.held])
    cut = threshold([(r.cell, r.yes, r.no) for r in counts if r.held], trees)
    chosen = [r.cell for r in counts if sum(t.value(r.cell) for t in trees) >= cut]
    more = F.filter("loose", lambda one: one["cell"].isin(chosen) & ~one["passed"])
    more = F.transform(more, lambda one: _span(SELECTED, one))
    return rows.select(F.col("key").alias(key), F.concat("strict", more).alias("personal"))
