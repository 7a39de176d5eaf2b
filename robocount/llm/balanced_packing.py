"""Packing of token ids into sequences of equal length and about equal attention cost.

A piece of n tokens costs n for the layers that see one token at a time, and n squared times PAIR_COST for
attention within the piece. A task packs a bounded window of documents at a time, the longest first, each
into the cheapest sequence that still has room for it. What fits nowhere is cut to fill the room left, so
sequences are full.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from robocount.llm.token_ids import shared_encoder

#: Cost of one pair of tokens in attention, with one token's cost elsewhere as the unit.
PAIR_COST = 1 / 6144

#: Tokens that are packed together, give or take one step of documents.
WINDOW_TOKENS = 1 << 20

#: A piece: its document's number in the window, its first token there, its length, sequence and offset.
Piece = tuple[int, int, int, int, int]


def balance(sizes: np.ndarray, capacity: int, pair_cost: float = PAIR_COST) -> tuple[list[Piece], list[tuple[int, int, int]], int]:
    """Pack documents of these sizes; returns the pieces, what is left, and the number of sequences.

    Every sequence is full. What is left, as (document, first token, length), is less than `capacity`.
    """
    pieces, rests, count = [], [], 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        whole, rest = divmod(int(sizes[item]), capacity)
        pieces += [(item, k * capacity, capacity, count + k, 0) for k in range(whole)]
        count += whole
        if rest:
            rests.append((item, whole * capacity, rest))
    rests.sort(key=lambda piece: -piece[2])
    room = np.full(sum(rest for _, _, rest in rests) // capacity, capacity)
    cost = np.zeros(len(room))

    def put(item: int, start: int, length: int, at: int) -> None:
        pieces.append((item, start, length, count + at, capacity - int(room[at])))
        room[at] -= length
        cost[at] += length + pair_cost * length * length

    late = []
    for item, start, length in rests:
        fits = np.flatnonzero(room >= length)
        if len(fits):
            put(item, start, length, int(fits[np.argmin(cost[fits])]))
        else:
            late.append((item, start, length))
    left = []
    for item, start, length in late:
        while length and len(free := np.flatnonzero(room)):
            at = int(free[np.argmin(cost[free])])
            part = min(length, int(room[at]))
            put(item, start, part, at)
            start, length = start + part, length - part
        if length:
            left.append((item, start, length))
    return pieces, left, count + len(room)


def finish(left: list[tuple[int, int, int]], number: int) -> list[Piece]:
    """Pack the last documents into sequences from `number` on, whose lengths are falling powers of two."""
    pieces, total = [], sum(length for _, _, length in left)
    capacity, offset = 1 << total.bit_length() >> 1, 0
    for item, start, length in left:
        while length:
            part = min(length, capacity - offset)
            pieces.append((item, start, part, number, offset))
            start, length, offset, total = start + part, length - part, offset + part, total - part
            if offset == capacity:
                number, offset, capacity = number + 1, 0, 1 << total.bit_length() >> 1
    return pieces


class _Window:
    """Documents of one task that aren't packed yet: their keys, ids, first token and whole size."""

    def __init__(self) -> None:
        self.keys, self.ids, self.starts, self.totals, self.tokens = [], [], [], [], 0

    def add(self, key: object, ids: np.ndarray, start: int, total: int) -> None:
        self.keys.append(key)
        self.ids.append(ids)
        self.starts.append(start)
        self.totals.append(total)
        self.tokens += len(ids)

    def rows(self, pieces: list[Piece], number: int, kinds: pa.Schema) -> pa.RecordBatch:
        item, first, length, sequence, offset = (np.array(c, np.int64) for c in zip(*sorted(pieces, key=lambda p: p[3:]), strict=True))
        cut = [self.ids[i][a : a + n].tobytes() for i, a, n in zip(item.tolist(), first.tolist(), length.tolist(), strict=True)]
        keys = pa.array([self.keys[i] for i in item.tolist()], kinds.field(0).type)
        columns = [keys, np.array(self.starts)[item] + first, length, np.array(self.totals)[item], sequence + number, offset, cut]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds, strict=True)], schema=kinds)


def pack_tokens(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 1, key: str = "doc_id", text: str = "text", pair_cost: float = PAIR_COST
) -> DataFrame:
    """One row a piece of a document: the key, `start`, `length`, `doc_tokens`, `sequence_id`, `offset`, `ids`.

    A document is its text's ids by the byte-level BPE tokenizer in the JSON file `tokenizer`, then the id
    `end`; `doc_tokens` counts them and `start` is the piece's first. `ids` holds the piece as unsigned
    32-bit little-endian integers, as memory-mapped training files do. In the order of their offsets the
    pieces of a sequence fill it without gaps. Sequences hold `capacity` tokens; only the last few of a task
    are shorter, and have a power of two.

    A null or empty text has the id `end` alone. Null keys and repeated rows are packed like any others, an
    empty table gives no rows, and other columns are ignored. Documents aren't shuffled: pass a table as
    read from files, so that a task that runs again packs the same rows.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    longs = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")]
    schema = StructType([StructField(key, rows.schema["key"].dataType), *longs, StructField("ids", BinaryType())])
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, window, encoder, kinds = TaskContext.get().partitionId() << 40, _Window(), None, None
        for batch in batches:
            encoder = encoder or shared_encoder(shared.value)
            kinds = kinds or pa.schema([(key, batch.schema.field(0).type), *((f.name, pa.int64()) for f in longs), ("ids", pa.binary())])
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, bounds = encoder.encode(part.column(1))
                for name, first, past in zip(part.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    window.add(name, np.append(ids[first:past], np.uint32(end)), 0, past - first + 1)
                if window.tokens >= WINDOW_TOKENS:
                    sizes = np.array([len(i) for i in window.ids])
                    pieces, left, count = balance(sizes, capacity, pair_cost)
                    yield window.rows(pieces, number, kinds)
                    number, packed, window = number + count, window, _Window()
                    for item, start, length in left:
                        window.add(packed.keys[item], packed.ids[item][start : start + length], packed.starts[item] + start, packed.totals[item])
        if window.tokens:
            pieces, left, count = balance(np.array([len(i) for i in window.ids]), capacity, pair_cost)
            yield window.rows(pieces + finish(left, count), number, kinds)

    return rows.mapInArrow(pack, schema)
