"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet. All but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.llm import mixing, near_copies, packing, quality, repeated_lines
from robocount.llm.queries import GOOD, WORD, held_out
from robocount.llm.tables import load, saved

#: Keys to drop up to this number are broadcast, more are joined by a shuffle.
BROADCAST_KEYS = 500_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, load(spark, sf_dir, "labels"), ~held_out(F.col("doc_id")))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= GOOD).drop("quality_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with no word left go.

    Any word left may be unique, or belong to the first copy of a passage that was cut from later texts.
    """
    cut = repeated_lines.delete_repeated_lines(docs)
    kept = cut.where((F.size("removed") == 0) | F.col("text").rlike(WORD))
    length = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies, the one with the smallest id.

    Ids may be null or repeat, so a document is known by its id and text.
    """
    columns = docs.columns
    docs = docs.withColumn("name", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")))
    found = saved(near_copies.near_copies(docs, key="name"), "components")
    copies = found.where("name != component_id").select("name").distinct()
    size = found.agg(F.count("name").alias("rows"), F.count_distinct("name").alias("names")).first()
    if size["rows"] > size["names"]:
        docs = docs.dropDuplicates(["name"])
    if copies.count() <= BROADCAST_KEYS:
        copies = F.broadcast(copies)
    return docs.join(copies, "name", "left_anti").select(*columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; sources weigh 1, 2, 3 in turn."""
    return mixing.mix_documents(docs, weights=(1, 2, 3), most=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 2,048 words."""
    return packing.pack_documents(docs, cluster="doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each written to the shared scratch folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
