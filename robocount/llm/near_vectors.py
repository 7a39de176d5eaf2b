"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree hashes a vector to a long string of bits; one bit says on which side of a random cut along
a random direction the vector lies. A tree is the sorted array of its strings. A query first descends:
in every tree it finds the rows that share the longest prefix with its own string. Then all trees
ascend together, one bit shorter at a time, until they hold enough candidates, which are ranked by
their true distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from robocount.llm.vector_blocks import search_blocks, usable

#: Trees, bits of a string, and candidates (counted once per tree) at which the ascent stops.
TREES, BITS, ENOUGH = 24, 24, 6000
#: Cuts lie at random between these quantiles of the rows' places along a direction.
CUTS = (0.35, 0.65)
SEED = 7


def _strings(places: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Hash strings of each row, one per tree, as integers with the first bit on top."""
    bits = (places > cuts).reshape(len(places), TREES, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def search_forest(best: int):
    """A block search (see `vector_blocks`) for the nearest vectors that the forest finds."""

    def search(ids, vectors, asked_ids, asked):
        random = np.random.default_rng(SEED)
        directions = random.standard_normal((vectors.shape[1], TREES * BITS))
        places = vectors @ directions
        quantile = np.sort(places, axis=0)
        at = (random.uniform(*CUTS, TREES * BITS) * len(ids)).astype(np.int64)
        cuts = quantile[at, np.arange(TREES * BITS)]
        strings, sought = _strings(places, cuts), _strings(asked @ directions, cuts)
        order = np.argsort(strings, axis=0, kind="stable")
        trees = np.take_along_axis(strings, order, axis=0)
        starts = np.zeros((BITS + 1, len(asked), TREES), np.int64)
        ends = np.zeros_like(starts)
        for tree in range(TREES):
            for cut_off in range(BITS + 1):
                prefix = sought[:, tree] >> cut_off
                starts[cut_off, :, tree] = np.searchsorted(trees[:, tree], prefix << cut_off)
                ends[cut_off, :, tree] = np.searchsorted(trees[:, tree], (prefix + 1) << cut_off)
        reached = (ends - starts).sum(axis=2) >= min(ENOUGH, len(ids) * TREES)
        level = reached.argmax(axis=0)
        found = []
        for query in range(len(asked)):
            spans = zip(starts[level[query], query], ends[level[query], query], strict=True)
            seen = np.zeros(len(ids), bool)
            for tree, (start, end) in enumerate(spans):
                seen[order[start:end, tree]] = True
            row = np.flatnonzero(seen)
            distance = np.sqrt(((vectors[row] - asked[query]) ** 2).sum(axis=1))
            keep = np.lexsort((ids[row], distance))[: best + 1]
            found.append((np.full(len(keep), query), row[keep], distance[keep]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return search


def near_vectors(vectors: DataFrame, is_query: Column, best: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the `best` nearest found of every query, by Euclidean distance.

    Every row is indexed, in a forest for each block of rows. `is_query` is a condition on the column
    `id`, the key as a long; every row but the query's own is a candidate. Ties go to the smaller id.
    Rows with a null id or vector, a null or non-finite component, or nothing but zeros take no part;
    shorter vectors count as ending in zeros; a repeated id counts once. An empty table gives no rows.
    """
    rows = usable(vectors, key, vector).where(F.exists("vector", lambda x: x != 0))
    return search_blocks(rows, is_query, best, search_forest(best), larger=False)
