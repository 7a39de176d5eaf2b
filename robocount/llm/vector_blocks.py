"""Searching a table of vectors in blocks: a stated set of queries against every row.

Vectors are dealt by a hash of their id into blocks of about BLOCK_ROWS rows, queries into blocks of
about QUERY_ROWS. A task searches one block of vectors for one block of queries and returns the best
of each query; those few rows are then merged by rank. No task sees more than two blocks, however
large the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from robocount.llm.tables import saved

BLOCK_ROWS = 8192
QUERY_ROWS = 8192  # the table is sent once for each such block

#: Finds the best of a block: (ids, vectors, query ids, query vectors) to (query number, row number, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: no null id, no null or non-finite component.

    An id that repeats stands for one vector, the smallest of its own in array order.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _packed(rows: DataFrame, size: int, count: int, width: int, name: str) -> DataFrame:
    """One row a block: its number, its ids and its vectors as bytes; short vectors end in zeros."""

    def pack(table: pa.Table) -> pa.Table:
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        vectors = table["vector"].combine_chunks()
        vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
        lengths = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((len(lengths), width))
        values[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        columns = [table["block"][:1], [table["id"].to_numpy()[order].tobytes()], [values[order].tobytes()]]
        return pa.table(dict(zip((name, f"{name}_ids", f"{name}_vectors"), columns, strict=True)))

    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // size)))).cast("int")
    schema = f"{name} int, {name}_ids binary, {name}_vectors binary"
    return rows.withColumn("block", block).groupBy("block").applyInArrow(pack, schema)


def search_blocks(rows: DataFrame, is_query: Column, best: int, search: Search, larger: bool) -> DataFrame:
    """(query_id, rank, vec_id, score): the `best` rows of every query, ties to the smaller id.

    `rows` has the columns of `usable`. `search` may return more rows than `best`, the query itself
    too, which is left out. `larger` says whether larger scores are better.
    """
    rows = saved(rows, "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    blocks = _packed(rows, BLOCK_ROWS, size["rows"], width, "block")
    queries = _packed(rows.where(is_query), QUERY_ROWS, size["queries"], width, "asked")
    asked = F.explode(F.sequence(F.lit(0), F.lit(max(0, -(-size["queries"] // QUERY_ROWS) - 1))))
    pairs = saved(blocks, "vector-blocks").withColumn("asked", asked).join(queries, "asked").repartition("block", "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                part = {name: batch.column(name)[pair].as_buffer() for name in batch.schema.names if "_" in name}
                ids, asked_ids = (np.frombuffer(part[f"{name}_ids"], np.int64) for name in ("block", "asked"))
                vectors, asked_vectors = (np.frombuffer(part[f"{name}_vectors"]).reshape(-1, width) for name in ("block", "asked"))
                query, row, score = search(ids, vectors, asked_ids, asked_vectors)
                other = asked_ids[query] != ids[row]
                columns = [asked_ids[query][other], ids[row][other], score[other]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    columns = ("block_ids", "block_vectors", "asked_ids", "asked_vectors")
    kind = "long" if larger else "double"
    found = pairs.select(*columns).mapInArrow(run, f"query_id long, vec_id long, score {kind}")
    order = F.col("score").desc() if larger else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
