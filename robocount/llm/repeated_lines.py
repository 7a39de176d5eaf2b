"""Line de-duplication by winnowing: passages that an earlier text holds already are deleted.

Texts often have few line breaks, and passages are copied into the middle of lines. So texts are compared
as sequences of words, wherever their lines end. Hashes are taken of every RUN words in a row, and every
window of WINDOW such hashes gives its smallest as a fingerprint. So two texts that share LEAST_WORDS words
in a row share a fingerprint, whatever the words are. A fingerprint carries a short hash of each window that
it was taken for. So each later place is joined with the first one that has the same window around it, not
just the same fingerprint. The match is extended word by word both ways, and long enough runs are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from robocount.llm.tables import saved
from robocount.llm.words import find_words, hash_runs, hash_words, pieces, text_buffer

#: Words in a row that have to stand in an earlier text to be deleted.
LEAST_WORDS = 30
#: Words that are hashed together, and how many such hashes a run of LEAST_WORDS words has.
RUN = 16
WINDOW = LEAST_WORDS - RUN + 1
#: Words that a match is extended by each way. A longer run has a fingerprint in every window to be
#: extended from.
REACH = LEAST_WORDS
#: Matches that are extended together.
TOGETHER = 10_000
#: Fingerprints that a task holds before it passes them on.
BLOCK = 500_000
#: First texts up to this number are found by a broadcast of their keys, more by a shuffle.
BROADCAST_KEYS = 500_000


def _last_smallest(values: np.ndarray) -> np.ndarray:
    """For each WINDOW values in a row, where the smallest is; of equal ones, the last.

    Neighbouring stretches are merged, so that each step about doubles their length.
    """
    least, places, length = values, np.arange(len(values)), 1
    while length < WINDOW:
        step = min(length, WINDOW - length)
        later = least[step:] <= least[:-step]
        least, places = np.where(later, least[step:], least[:-step]), np.where(later, places[step:], places[:-step])
        length += step
    return places


def fingerprints(hashes: np.ndarray, rows: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of word hashes, the words at which their runs start, and their windows.

    The hashes are those of one text, or of several in a row: then text i has those from rows[i] to
    rows[i + 1], and no window goes beyond a text. The windows are a row for each fingerprint: a hash of the
    LEAST_WORDS words that start so many words before it, or 0 where it isn't the smallest there. Of equal
    hashes in a window the last is taken. Texts of fewer than LEAST_WORDS words have no fingerprints.
    """
    rows = np.array([0, len(hashes)]) if rows is None else rows
    ends = np.repeat(rows[1:], np.diff(rows))
    starts = np.flatnonzero(np.arange(len(hashes)) + LEAST_WORDS <= ends)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros((0, WINDOW), np.uint16)
    every = np.arange(len(hashes) - RUN + 1)
    runs = hash_runs(hashes, every, every + RUN)
    chosen = _last_smallest(runs)[starts]
    new = np.concatenate([[True], chosen[1:] != chosen[:-1]])
    places = chosen[new]
    windows = np.zeros((len(places), WINDOW), np.uint16)
    windows[np.cumsum(new) - 1, chosen - starts] = hash_runs(hashes, starts, starts + LEAST_WORDS) >> np.uint64(48) | np.uint64(1)
    return runs[places], places, windows


def _first_alike(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry, the first one of the same group and value; the groups' numbers ascend.

    Most entries are like the first of their group, and only the others are sorted.
    """
    at = np.arange(len(groups))
    first = np.maximum.accumulate(np.where(np.concatenate([[True], groups[1:] != groups[:-1]])[: len(at)], at, 0))
    others = np.flatnonzero(values != values[first])
    _, one, same = np.unique(groups[others] << 16 | values[others], return_index=True, return_inverse=True)
    first[others] = others[one[same]]
    return first


def _matches(rows: DataFrame) -> DataFrame:
    """(key, place, first_key, first_place): later places of fingerprints with the first of the same window."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ("marks", "keys", "places", "windows")

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def packed() -> pa.RecordBatch:
            marks, keys, places, windows = (np.concatenate(column) for column in zip(*held, strict=True))
            part = (marks % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            blobs = [[c[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for c in (marks, keys, places, windows)]
            return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *(pa.array(b) for b in blobs)], ["part", *names])

        for batch in batches:
            texts = batch.column(0).to_numpy()
            data, offsets = text_buffer(batch.column(1))
            for first, past in pieces(offsets):
                words, rows = hash_words(data, offsets[first : past + 1], False)
                marks, places, windows = fingerprints(words, rows)
                own = np.searchsorted(rows, places, "right") - 1
                held.append((marks, texts[first + own], (places - rows[own]).astype(np.int32), windows))
                count += len(places)
                if count >= BLOCK:
                    yield packed()
                    held, count = [], 0
        if held:
            yield packed()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], [], [], []]
        for batch in batches:
            for column, kind, into in zip(names, (np.uint64, np.int64, np.int32, np.uint16), held, strict=True):
                into += [np.frombuffer(blob, kind) for blob in batch[column].to_pylist()]
        if not held[0]:
            return
        marks, keys, places, windows = (np.concatenate(column) for column in held)
        held.clear()
        order = np.argsort(marks, kind="stable")
        again = marks[order[1:]] == marks[order[:-1]]
        order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
        order = order[np.lexsort((places[order], keys[order]))]
        marks, keys, places, windows = marks[order], keys[order], places[order], windows.reshape(-1, WINDOW)[order]
        alike = np.argsort(marks, kind="stable")  # within a fingerprint, places keep their order
        groups = np.cumsum(np.concatenate([[0], marks[alike[1:]] != marks[alike[:-1]]])[: len(alike)])
        windows = windows[alike]
        joined = np.full(len(order), -1)
        for before in range(WINDOW):
            held_here = np.flatnonzero(windows[:, before])
            at = alike[held_here]
            first = at[_first_alike(groups[held_here], windows[held_here, before].astype(np.int64))]
            new = (joined[at] != first) & ((keys[at] != keys[first]) | (places[at] != places[first]))
            joined[at] = first
            at = np.sort(at[new])
            first = joined[at]
            table = pa.table({"key": keys[at], "place": places[at], "first_key": keys[first], "first_place": places[first]})
            yield from table.to_batches(max_chunksize=100_000)

    shown = rows.where("key is not null").select("key", "text").mapInArrow(show, "part int, marks binary, keys binary, places binary, windows binary")
    return shown.repartition("part").mapInArrow(gather, "key long, place int, first_key long, first_place int")


def _extended(own: np.ndarray, other: np.ndarray, places: np.ndarray, firsts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words around each matching pair of places begin and cease to be the same, between `low` and `high`.

    A pair whose own words differ gives an empty stretch. Pairs have to be sorted by their distance, then by
    place. Neighbours of one distance mostly have words around them in common, which are compared once.
    """
    apart = places - firsts
    begin = low.copy()
    begin[1:] = np.where(apart[1:] == apart[:-1], np.maximum(low[1:], high[:-1]), low[1:])
    counts = high - begin
    shift = begin - np.cumsum(counts) + counts  # from numbers among the compared words to words of the text
    compared = np.arange(counts.sum()) + np.repeat(shift, counts)
    differ = np.flatnonzero(own[compared] != other[compared - np.repeat(apart, counts)])
    edges = np.concatenate([[-1], differ, [len(compared)]])
    after = np.searchsorted(differ, places - shift) + 1
    starts, ends = np.maximum(edges[after - 1] + 1 + shift, low), np.minimum(edges[after] + shift, high)
    return starts, np.where(own[places] == other[firsts], ends, starts)


def repeated_words(own: np.ndarray, rows: np.ndarray, matches: pa.ListArray) -> np.ndarray:
    """Which words of some texts lie in a run of LEAST_WORDS or more that stands first elsewhere.

    Text i has the word hashes from rows[i] to rows[i + 1], and a list of matches. Each of them has `places`
    in the text, the `first_places` they match, and the `hashes` of the other text's words from the one
    numbered `low` on, or null where that is this text itself, earlier on. Where a run overlaps its own first
    copy, LEAST_WORDS of that stay.
    """
    texts = np.repeat(np.arange(len(matches)), matches.value_lengths().to_numpy())
    matches = matches.flatten()
    fields = dict(zip(matches.type.names, matches.flatten(), strict=True))
    itself = fields["hashes"].is_null().to_numpy(zero_copy_only=False)
    hashes = fields["hashes"].cast(pa.large_binary()).fill_null(b"")
    offsets, data = np.frombuffer(hashes.buffers()[1], np.int64)[hashes.offset :][: len(hashes) + 1], hashes.buffers()[2]
    other = np.concatenate([own, np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(np.uint32)]) if data else own
    bounds = len(own) + (offsets - offsets[0]) // 4
    low, high = np.where(itself, rows[texts], bounds[:-1]), np.where(itself, rows[texts + 1], bounds[1:])

    of = np.repeat(np.arange(len(texts)), fields["places"].value_lengths().to_numpy())
    places = rows[texts][of] + fields["places"].flatten().to_numpy()
    firsts = (low - fields["low"].to_numpy())[of] + fields["first_places"].flatten().to_numpy()
    known = np.flatnonzero((places < rows[texts + 1][of]) & (firsts >= low[of]) & (firsts < high[of]))
    known = known[np.lexsort((places[known], (places - firsts)[known]))]
    edges = np.zeros(len(own) + 1, np.int64)
    for at in range(0, len(known), TOGETHER):
        now = known[at : at + TOGETHER]
        place, first, match = places[now], firsts[now], of[now]
        apart, text = place - first, texts[match]
        least = np.maximum(np.maximum(place - REACH, rows[text]), low[match] + apart)
        most = np.minimum(np.minimum(place + REACH + 1, rows[text + 1]), high[match] + apart)
        starts, ends = _extended(own, other, place, first, least, most)
        long = ends - starts >= LEAST_WORDS
        starts = np.where(itself[match], np.maximum(starts, starts - apart + LEAST_WORDS), starts)
        long &= starts < ends
        np.add.at(edges, starts[long], 1)
        np.add.at(edges, ends[long], -1)
    return np.cumsum(edges[:-1]) > 0


def _repeated_spans(texts: pa.Array, matches: pa.ListArray) -> Iterator[tuple[int, int, int]]:
    """(text, first byte, byte past the end) of the repeated runs of a column of texts, in order."""
    data, offsets = text_buffer(texts)
    for first, past in pieces(offsets):
        words, rows, starts = find_words(data, offsets[first : past + 1], False)
        same = repeated_words(words.astype(np.uint32), rows, matches.slice(first, past - first))
        opens, closes = same.copy(), same.copy()
        opens[1:] &= ~same[:-1]
        closes[:-1] &= ~same[1:]
        heads, tails = rows[:-1][rows[:-1] < len(same)], rows[1:][rows[1:] > 0] - 1
        opens[heads], closes[tails] = same[heads], same[tails]
        begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        text = np.searchsorted(rows, begin, "right") - 1
        bounds = offsets[first : past + 1] - offsets[first]
        ends = np.where(end < rows[text + 1], np.append(starts, 0)[end], bounds[text + 1])
        yield from zip((first + text).tolist(), (starts[begin] - bounds[text]).tolist(), (ends - bounds[text]).tolist(), strict=True)


def delete_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with repeated runs cut out of the text, and `removed`, the spans that were cut.

    Of equal runs the one with the smallest (key, place) stays; keys are integers. Spans are (first, past)
    in code points of the old text. Null and empty texts stay as they are. Rows with a null key are kept
    whole and give nothing to compare with; rows that repeat a key and text are treated alike. A column
    named `removed` is replaced.
    """
    documents = documents.drop("removed")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    matches = _matches(rows).groupBy("key", "first_key").agg(F.collect_list(F.struct("place", "first_place")).alias("at"))
    matches = saved(matches, "line-matches")
    firsts = saved(matches.where("key != first_key").select(F.col("first_key").alias("key")).distinct(), "first-texts")
    if firsts.count() <= BROADCAST_KEYS:
        firsts = F.broadcast(firsts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, (data, offsets) = [], text_buffer(batch.column(1))
            for first, past in pieces(offsets):
                words, rows = hash_words(data, offsets[first : past + 1], False)
                short = words.astype(np.uint32)  # half of each hash is enough to extend a match
                hashes += [short[start:end].tobytes() for start, end in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())], ["first_key", "hashes"])

    known = rows.join(firsts, "key").select("key", "text").mapInArrow(describe, "first_key long, hashes binary").distinct()
    low = F.greatest(F.array_min("at.first_place") - REACH, F.lit(0))
    near = F.substring("hashes", low * 4 + 1, (F.array_max("at.first_place") + REACH + 1 - low) * 4)
    near = F.when(F.col("key") != F.col("first_key"), near)
    near_low = F.when(near.isNotNull(), low).otherwise(0)
    one = F.struct(F.col("at.place").alias("places"), F.col("at.first_place").alias("first_places"), near.alias("hashes"), near_low.alias("low"))
    matches = matches.join(known, "first_key", "left").groupBy("key").agg(F.collect_list(one).alias("matches"))
    others = [c for c in documents.columns if c != text]
    given = documents.select(F.struct(*others).alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    given = given.join(matches, "key", "left").select("row", "text", "matches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, matches = batch.column(1), batch.column(2)
            found = np.flatnonzero(matches.is_valid().to_numpy(zero_copy_only=False))
            kept, removed = texts.to_pylist(), [[] for _ in range(batch.num_rows)]
            spans_of = groupby(_repeated_spans(texts.take(pa.array(found)), matches.drop_null()), key=itemgetter(0))
            for row, spans in ((found[text], spans) for text, spans in spans_of):
                raw, at, parts, points = kept[row].encode(), 0, [], 0
                for _, start, end in spans:
                    parts.append(raw[at:start].decode())
                    first = points + len(parts[-1])
                    points, at = first + len(raw[start:end].decode()), end
                    removed[row].append({"first": first, "past": points})
                kept[row] = "".join(parts) + raw[at:].decode()
            spans = pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("past", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), spans], ["row", "kept", "removed"])

    added = StructType.fromDDL("kept string, removed array<struct<first:bigint,past:bigint>>")
    schema = StructType([given.schema["row"], *added])
    done = given.mapInArrow(cut, schema)
    return done.select(*(F.col("kept").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns), "removed")
