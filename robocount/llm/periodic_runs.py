"""Periodic runs of words, such as a phrase that a broken page or a stuck model repeats over and over.

A run is a stretch of words that equals itself shifted by its period and that no neighbouring word extends.
The suffix automaton of the words has a state for every set of suffixes that end at the same places. As the
text is read word by word, the states on the path from the newest prefix to the root get the newest end as
their colour, as the access operation of a link-cut tree does it: whole segments of one colour are replaced
at a time. A segment's old colour is where its suffixes ended last. If that is no further back than its
longest suffix is long, the two places overlap or touch, which makes a square; squares grow into runs.

Only stretches in which every three words come again soon are searched, for no run lies elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from robocount.llm.words import WORD_STEP, hash_words, pieces, text_buffer

#: A run has at least this many words, and this many periods. The screen relies on both.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: A run: its first word, its number of words, its period.
Run = tuple[int, int, int]


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link and longest length, and the state of every prefix."""
    steps, link, size, ends = [{}], [-1], [0], []
    last = 0
    for length, word in enumerate(words, 1):
        new, state = len(size), last
        steps.append({})
        size.append(length)
        link.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            target = steps[state][word]
            if size[target] > size[state] + 1:  # only its shorter strings end here too, so they part
                shorter = len(size)
                steps.append(steps[target].copy())
                size.append(size[state] + 1)
                link.append(link[target])
                link[target] = shorter
                while state >= 0 and steps[state].get(word) == target:
                    steps[state][word] = shorter
                    state = link[state]
                target = shorter
            link[new] = target
        ends.append(new)
        last = new
    return link, size, ends


def _path_heads(link: list[int], size: list[int]) -> list[int]:
    """The top state of each state's heavy path; any path to the root crosses few of these."""
    order = np.argsort(size, kind="stable").tolist()
    below, heavy = [1] * len(size), [0] * len(size)
    for state in reversed(order[1:]):
        above = link[state]
        below[above] += below[state]
        if not heavy[above] or below[state] > below[heavy[above]]:
            heavy[above] = state
    head = list(range(len(size)))
    for state in order[1:]:
        if link[state] and heavy[link[state]] == state:
            head[state] = head[link[state]]
    return head


def squares(words: list[int]) -> Iterator[tuple[int, int, int]]:
    """(last word, distance, length): the string of `length` words that ends at `last` also ends `distance` before.

    Only those with a distance of at most their length, the longest for each distance and last word.
    """
    link, size, ends = _automaton(words)
    head = _path_heads(link, size)
    colours: list[list[tuple[int, int]]] = [[] for _ in size]  # by path: (longest length, last end), shortest on top
    for last, state in enumerate(ends):
        while state > 0:
            top, length = head[state], size[state]
            segments, longest = colours[top], 0
            while segments and segments[-1][0] <= length:
                longest, end = segments.pop()
                if last - end <= longest:
                    yield last, last - end, longest
            if segments and longest < length and last - segments[-1][1] <= length:
                yield last, last - segments[-1][1], length
            segments.append((length, last))
            state = link[top]


def runs_within(words: list[int], first: int, past: int) -> set[Run]:
    """The runs of `words` that have a square between the words `first` and `past`."""
    found, known = set(), {}
    for last, period, length in squares(words[first:past]):
        last += first
        if known.get(period, 0) > last:
            continue
        start, end = last - length - period + 1, last + 1
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        known[period] = end
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.add((start, end - start, period))
    return found


def candidate_stretches(words: np.ndarray, rows: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold every run; `rows` says where each text starts in the word hashes.

    In a run of period q, all triples of words but those of the first q words occurred q words earlier. For
    each power of two D, stretches of such triples are sought that are long enough for a period of D / 2 to D.
    """
    count = len(words) - 2
    if count < 1:
        return []
    step = np.uint64(WORD_STEP)
    triples = (words[:-2] * step + words[1:-1]) * step + words[2:]
    order = np.argsort(triples, kind="stable")
    same = triples[order[1:]] == triples[order[:-1]]
    back = np.full(count, count, np.int64)  # how far back the triple was last seen
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    at = np.flatnonzero((back < count) & (row[:-2] == row[2:]))
    at = at[at - back[at] >= rows[row[at]]]
    found, distance = [], 1
    while len(at) and distance <= len(words) // LEAST_PERIODS * 2:
        near = at[back[at] <= distance]
        cuts = np.flatnonzero(np.diff(near) != 1) + 1
        starts, ends = np.append(0, cuts), np.append(cuts, len(near))
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a >= max(3, 3 * distance // 2 + 1):
                start = int(near[a])
                found.append((max(start - distance, int(rows[row[start]])), int(near[b - 1]) + 3))
        distance *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row a document: the key, its number of `words`, its `runs`, and `collapsed`, the text without repeats.

    A run has `start`, `length` and `period`, in words; runs are ordered by start, then period. A word is a
    run of anything but space, tab, LF, VT, FF and CR. Runs have six words and four periods at least. The
    collapsed text keeps the first period of every run and the words outside, joined by one space.

    A null text is empty; an empty one has no runs. Null keys and repeated rows are treated like any others,
    an empty table gives no rows, and other columns are ignored. A task holds a few hundred bytes for each
    word of the longest stretch in one text that may hold a run.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"`{key}` {kind}, words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            counts, runs, collapsed = [], [], []
            for first, past in pieces(offsets):
                hashes, starts = hash_words(data, offsets[first : past + 1], False)
                stretches = candidate_stretches(hashes, starts)
                bounds = starts.tolist()
                for row in range(first, past):
                    words = data[offsets[row] : offsets[row + 1]].tobytes().split()
                    begin, end, found = bounds[row - first], bounds[row - first + 1], set()
                    if stretches and stretches[0][0] < end:
                        numbers: dict[bytes, int] = {}
                        coded = [numbers.setdefault(word, len(numbers)) for word in words]
                        while stretches and stretches[0][0] < end:
                            a, b = stretches.pop(0)
                            found |= runs_within(coded, a - begin, b - begin)
                    ordered = sorted(found, key=lambda run: (run[0], run[2]))
                    kept = words
                    if ordered:
                        keep = np.ones(len(words), bool)
                        for start, length, period in ordered:
                            keep[start + period : start + length] = False
                        kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                    counts.append(len(words))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in ordered])
                    collapsed.append(b" ".join(kept).decode())
            long = pa.int64()
            of_run = pa.list_(pa.struct([("start", long), ("length", long), ("period", long)]))
            columns = [batch.column(0), pa.array(counts, long), pa.array(runs, of_run), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "words", "runs", "collapsed"])

    return rows.mapInArrow(search, schema)


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of `find_runs`: the number of runs, the longest one, and digests of all runs and of the text.

    Of equally long runs the first counts, then the one of the smaller period. `exponent_milli` is how often
    the longest run repeats its period, in thousandths. A document without runs has nulls there.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), F.lit(0))
    return found.withColumn("longest", longest).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"longest.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
