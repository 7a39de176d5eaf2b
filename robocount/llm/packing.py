"""Best-fit packing of documents into sequences, keeping one source and one cluster apart.

Documents are dealt at random over the tasks, and a task packs a bounded window of them at a time,
largest first. Open bins are ordered by the words they still take. For each document the search goes
from the tightest bin that is large enough to the next, until one holds neither the document's source
nor its cluster of duplicates; bitmaps over the bins answer that for all bins of a level at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from robocount.llm.words import find_words, pieces, text_buffer

#: Words and documents that are packed together at most, give or take one batch of rows.
WINDOW_WORDS, WINDOW_ROWS = 4_000_000, 10_000


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item; no bin exceeds `capacity` or has a source or a cluster twice."""
    levels, occupied, count = defaultdict(int), 0, 0
    of_source, of_cluster = defaultdict(int), defaultdict(int)
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, blocked = sizes[item], of_source[sources[item]] | of_cluster[clusters[item]]
        larger, place, room = occupied >> size, 0, capacity
        while larger:
            lowest = larger & -larger
            level = size + lowest.bit_length() - 1
            if free := levels[level] & ~blocked:
                place, room = free & -free, level
                levels[level] ^= place
                if not levels[level]:
                    occupied ^= 1 << level
                break
            larger ^= lowest
        if not place:
            place, count = 1 << count, count + 1
        levels[room - size] |= place
        occupied |= 1 << room - size
        of_source[sources[item]] |= place
        of_cluster[clusters[item]] |= place
        bins[item] = place.bit_length() - 1
    return bins


def _cut(texts: pa.Array, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, first word, words, first byte, past byte) of each text's pieces of at most `capacity` words."""
    data, offsets = text_buffer(texts)
    for first, past in pieces(offsets):
        _, rows, starts = find_words(data, offsets[first : past + 1], False)
        for row in range(first, past):
            words, begin = int(rows[row - first + 1] - rows[row - first]), int(offsets[row] - offsets[first])
            cuts = list(range(0, max(words, 1), capacity))
            ats = [0, *(int(starts[rows[row - first] + cut]) - begin for cut in cuts[1:]), int(offsets[row + 1] - offsets[row])]
            for number, cut in enumerate(cuts):
                yield row, cut, min(capacity, words - cut), ats[number], ats[number + 1]


def pack_documents(
    documents: DataFrame, capacity: int = 2048, key: str = "doc_id", text: str = "text", source: str = "source", cluster: str | None = None
) -> DataFrame:
    """One row a sequence: `sequence_id`, `words`, its `pieces` (key, first word, words) and their `text`.

    Every word of every row is in exactly one sequence; pieces are joined by a line feed. A text of more
    than `capacity` words is cut into full sequences and a rest. Rests of one source never share a
    sequence, nor do those of one cluster: equal values of the column `cluster`, or else equal texts.
    Null is a source like any other. Rows without words take no room, but have their piece too. Repeated
    rows are packed each; an empty table gives no sequences. Other columns are ignored.
    """
    of = F.xxhash64(F.col(cluster) if cluster else F.col(text))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"), of.alias("cluster"))
    dealt = rows.withColumn("at", F.xxhash64(F.monotonically_increasing_id())).repartition("at").drop("at")
    piece = StructType([StructField(key, rows.schema["key"].dataType), StructField("first", LongType()), StructField("words", LongType())])
    schema = StructType([StructField("sequence_id", LongType()), StructField("words", LongType()), StructField("pieces", ArrayType(piece)), StructField("text", StringType())])

    def packed(table: pa.Table, number: int) -> pa.RecordBatch:
        keys, texts, sources, clusters = (table[c].combine_chunks() for c in ("key", "text", "source", "cluster"))
        keys, texts, sources, clusters = (pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in (keys, texts, sources, clusters))
        row, first, words, start, end = (np.array(c, np.int64) for c in zip(*_cut(texts, capacity), strict=True))
        rest = np.flatnonzero(words < capacity)
        names, groups = sources.to_pylist(), clusters.to_pylist()
        chosen = best_fit(words[rest].tolist(), [names[r] for r in row[rest]], [groups[r] for r in row[rest]], capacity)
        bins = np.full(len(row), -1)
        bins[rest] = chosen
        bins[bins < 0] = np.arange(len(row) - len(rest)) + max(chosen, default=-1) + 1
        order = np.argsort(bins, kind="stable")
        cuts = np.searchsorted(bins[order], np.arange(bins.max() + 2)).astype(np.int32)
        data, offsets = text_buffer(texts)
        parts = [data[offsets[row[i]] + start[i] : offsets[row[i]] + end[i]].tobytes().decode() for i in order]
        joined = ["\n".join(parts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        inner = pa.StructArray.from_arrays([keys.take(pa.array(row[order])), pa.array(first[order]), pa.array(words[order])], [key, "first", "words"])
        columns = [pa.array(np.arange(len(joined)) + number), pa.array(np.add.reduceat(words[order], cuts[:-1])), pa.ListArray.from_arrays(cuts, inner), pa.array(joined)]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "words", "pieces", "text"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column(1).nbytes
            if size >= WINDOW_WORDS * 6 or sum(b.num_rows for b in held) >= WINDOW_ROWS:
                yield (done := packed(pa.Table.from_batches(held), number))
                number, held, size = number + done.num_rows, [], 0
        if sum(b.num_rows for b in held):
            yield packed(pa.Table.from_batches(held), number)

    return dealt.mapInArrow(pack, schema)
