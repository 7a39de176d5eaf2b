"""Exact top-k search by integer inner product over bit-sliced vectors.

Each component of a block of vectors is quantised and stored as bit slices: one bitmap over the rows
for each binary digit. A query's inner products with all rows are the sum of those slices, shifted by
the query's own digits, and are added with bitmap arithmetic, never row by row. The best rows are then
picked from the most significant slice of the sums downward, and rows tied at the boundary are settled
by exact products and ids.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from robocount.llm.vector_blocks import search_blocks, usable

#: Quantised components beyond this size in either direction count as this size.
LARGEST = 1 << 61

#: Limits of a score.
SCORES = np.iinfo(np.int64)


def add_slices(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The bitmaps of a sum, least significant first.

    `columns[e]` holds, one per line, the bitmaps that each add 2**e to the rows they mark. Three
    bitmaps at a time become a sum at their place and a carry at the next.
    """
    total, place = [], 0
    while place < len(columns):
        lines = columns[place]
        while len(lines) > 1:
            if len(lines) == 2:
                a, b = lines[:1], lines[1:]
                either, carry, rest = a ^ b, a & b, lines[:0]
            else:
                third = len(lines) // 3
                a, b, c, rest = lines[:third], lines[third : 2 * third], lines[2 * third : 3 * third], lines[3 * third :]
                either = a ^ b
                carry = a & b | either & c
                either ^= c
            lines = np.concatenate([either, rest]) if len(rest) else either
            if place + 1 == len(columns):
                columns.append(carry)
            else:
                columns[place + 1] = np.concatenate([columns[place + 1], carry])
        total.append(lines[0] if len(lines) else np.zeros(lines.shape[1], np.uint64))
        place += 1
    return total


def top_rows(slices: list[np.ndarray], rows: np.ndarray, best: int) -> np.ndarray:
    """A bitmap of the rows with the `best` largest sums and of all that tie with the last of them."""
    sure, tied = np.zeros_like(rows), rows
    for bits in reversed(slices):
        high = tied & bits
        if int(np.bitwise_count(sure | high).sum()) >= best:
            tied = high
        else:
            sure, tied = sure | high, tied & ~bits
    return sure | tied


def products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows with a query, in Python's integers if 64 bits may not do."""
    if len(query) * float(np.abs(values).max(initial=0)) * float(np.abs(query).max(initial=0)) < SCORES.max:
        return values @ query
    return values.astype(object) @ query.astype(object)


def search_slices(best: int):
    """A block search (see `vector_blocks`) for the largest inner products of integer vectors."""

    def search(ids, vectors, asked_ids, asked):
        values, asked = vectors.astype(np.int64), asked.astype(np.int64)
        low = values.min(axis=0)
        raised, words = values - low, -(-len(ids) // 64)
        digits = int(raised.max()).bit_length()
        bits = np.zeros((digits, values.shape[1], words * 64), np.uint8)
        for digit in range(digits):
            bits[digit, :, : len(ids)] = (raised >> digit & 1).T
        slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        rows = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
        signed = np.stack([slices, ~slices & rows])  # a negative factor counts what a component lacks
        found = []
        for number, query in enumerate(asked):
            size, negative = np.abs(query), (query < 0).astype(np.int64)
            columns = [[] for _ in range(digits + int(size.max()).bit_length())]
            for shift in range(int(size.max()).bit_length()):
                takes = np.flatnonzero(size >> shift & 1)
                for digit in range(digits):
                    columns[shift + digit].append(signed[negative[takes], digit, takes])
            columns = [np.concatenate(c) if c else np.zeros((0, words), np.uint64) for c in columns]
            chosen = top_rows(add_slices(columns), rows, best + 1)  # one more, as the query may be among them
            row = np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))
            score = products(values[row], query)
            keep = np.array(sorted(range(len(row)), key=lambda i: (-score[i], ids[row[i]]))[: best + 1])
            found.append((np.full(len(keep), number), row[keep], np.clip(score[keep], SCORES.min, SCORES.max).astype(np.int64)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return search


def top_inner_products(
    vectors: DataFrame, is_query: Column, best: int, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `best` largest inner products of every query.

    Components are floor(scale * x). `is_query` is a condition on the column `id`, the key as a long.
    Every other row is a candidate; a query has fewer results if there are fewer. Ties go to the
    smaller id. Rows with a null id or vector, or with a null or non-finite component, take no part;
    shorter vectors count as ending in zeros; a repeated id counts once. An empty table gives no rows.
    A score beyond 64 bits is returned as the 64-bit integer nearest to it.
    """

    def quantised(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))).cast("double")

    rows = usable(vectors, key, vector).withColumn("vector", F.transform("vector", quantised))
    return search_blocks(rows, is_query, best, search_slices(best), larger=True)
