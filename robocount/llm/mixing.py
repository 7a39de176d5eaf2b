"""Mixing sources to target weights by repeating documents.

Sizes are summed per source; each source's target over its size is its repetition rate. A document is
taken floor(rate) times, and once more with the rate's fraction as probability, drawn from a hash of
its id, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from robocount.llm.tables import saved

#: Sources tables of at most so many rows (about 100 bytes each) are broadcast to the documents.
BROADCAST_SOURCES = 100_000


def _numbered(sources: DataFrame) -> DataFrame:
    """`place` of each source in code-point order from 0, null last, without one task sorting all.

    Each partition of a range-sorted copy counts its own rows; the driver adds up one number each.
    """
    by = F.col("source").asc_nulls_last()
    ordered = saved(sources.repartitionByRange(by).sortWithinPartitions(by).withColumn("part", F.spark_partition_id()), "mix-sources")
    within = F.row_number().over(Window.partitionBy("part").orderBy(by))
    before, offsets = 0, []
    for part, count in sorted(ordered.groupBy("part").count().collect()):
        offsets.append((part, before))
        before += count
    if not offsets:
        return ordered.withColumn("place", F.lit(0)).drop("part")
    starts = ordered.sparkSession.createDataFrame(offsets, "part int, start long")
    return ordered.withColumn("within", within).join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("within") - 1)


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) for rows with `source` and `size`.

    Sources in code-point order, null last, have the weights in turn and share the sum of all sizes by
    them. No target exceeds `most` times its source's size: the excess goes to the others by weight,
    again and again until none is above. Targets are 0 when all sizes are.
    """
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = saved(sources.select("source", "source_size", weight.alias("weight")), "mix-weights")
    limit = F.col("source_size") * float(most)
    share, full = 0.0, -1
    while True:
        capped = F.col("weight") * share >= limit
        row = sources.agg(
            F.count_if(capped).alias("full"),
            F.sum(F.when(capped, limit).otherwise(0.0)).alias("given"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).alias("weights"),
            F.sum("source_size").alias("all"),
        ).first()
        if row["full"] == full or not row["weights"]:
            break
        full, share = row["full"], max(share, (row["all"] - row["given"]) / row["weights"])
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * share).alias("target"))


def plan_mix(sized: DataFrame, weights: Sequence[float], most: float = 3, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """The rows with `source_size`, `target` and `copies`, the times the mix takes each.

    `sized` has the key, `source` and `size` (null counts as 0) beside other columns; a column named
    like one that is added is replaced. A source of size 0 is taken once. Repeated rows draw alike.
    """
    sized = sized.drop("source_size", "target", "copies").withColumn("size", F.coalesce("size", F.lit(0)))
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "of_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select(*(sized[c] for c in sized.columns), "source_size", "target", copies)


def mix_documents(documents: DataFrame, weights: Sequence[float], most: float = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mixed documents themselves: every row as often as the plan takes it, sized in words."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    own = documents.columns
    hidden = documents.select(F.struct(*own).alias("row"), F.col(key).alias("mix_key"), F.col("source").alias("source"), words.alias("size"))
    planned = plan_mix(hidden, weights, most, "mix_key").where("copies > 0")
    copied = planned.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return copied.select("row.*")
