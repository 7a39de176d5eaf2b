"""Ready-made runs of the training-data operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.llm import (
    balanced_packing,
    collocations,
    mixing,
    near_copies,
    near_vectors,
    packing,
    personal_data,
    quality,
    repeated_lines,
    secrets,
    top_inner_products,
    url_filter,
)
from robocount.llm.tables import load, saved


def joined_spans(spans: Column) -> Column:
    """Spans as text: `kind:first:past`, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["past"])), ",")


def of_kind(spans: str, kind: str) -> Column:
    """How many of a column's spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the base kinds, and all spans."""
    base = ("assign", "access", "hex")
    found = secrets.scan_secrets(load(spark, root, "documents"))
    counts = [of_kind("secrets", kind).alias(f"n_{kind}") for kind in base]
    of_base = F.filter("secrets", lambda s: s["kind"].isin(*base))
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(of_base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans")
    )


#: Sites whose pages are wanted or unwanted, by domain and start of the path.
SITE_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by the site rules or else by the language models."""
    return url_filter.judge_urls(load(spark, root, "pages"), SITE_RULES)


#: Words are runs of anything but space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]++"


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    documents = load(spark, root, "documents").select("doc_id", "source", "text")
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    planned = mixing.plan_mix(sized, weights=(1, 2, 3), most=3)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    embeddings = load(spark, root, "embeddings")
    return top_inner_products.top_inner_products(embeddings, F.col("id") % 20 == 0, best=20)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest neighbours found of every hundredth embedding among all others."""
    return near_vectors.near_vectors(load(spark, root, "embeddings"), F.col("id") % 100 == 0, best=10)


#: A document counts as good from this score on.
GOOD = 0.7


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for measuring: one in four by the CRC-32 of its id's digits."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, learnt from the labels that are not held out."""
    documents = load(spark, root, "documents").select("doc_id", "text", "n_chars")
    model = quality.train_quality(documents, load(spark, root, "labels"), ~held_out(F.col("doc_id")))
    score = F.col("quality_score")
    predicted = (score >= GOOD).cast("int").alias("predicted")
    return quality.score_quality(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), predicted)


def found_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per strict kind, a digest of those kinds, and all spans."""
    found = personal_data.find_personal_data(load(spark, root, "documents"))
    strict = F.filter("personal", lambda s: s["kind"] != personal_data.SELECTED)
    counts = [of_kind("personal", kind).alias(f"n_{kind}") for kind in personal_data.STRICT]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(strict), 256).alias("base_sha256"), joined_spans(F.col("personal")).alias("spans")
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near copies: five-word shingles, similarity of 0.75 or more."""
    return near_copies.near_copies(load(spark, root, "documents"))


def deleted_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the spans deleted."""
    documents = load(spark, root, "documents").select("doc_id", "text")
    return repeated_lines.delete_repeated_lines(documents)


#: Texts with a near copy up to this number are found by a broadcast of their hashes, more by a shuffle.
BROADCAST_KEYS = 500_000


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of up to 1,024 words, near copies in different ones."""
    documents = load(spark, root, "documents").select("doc_id", "text", "source", F.xxhash64("text").alias("text_hash"))
    found = near_copies.near_copies(documents, key="text_hash").where("text_hash != component_id")
    found = saved(found.select("text_hash", "component_id").distinct(), "near-copy-texts")
    if found.count() <= BROADCAST_KEYS:
        found = F.broadcast(found)
    clustered = documents.join(found, "text_hash", "left").withColumn("cluster", F.coalesce("component_id", "text_hash"))
    return packing.pack_documents(clustered, capacity=1024, cluster="cluster")


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.mine_collocations(load(spark, root, "documents"), least=10, best=2000)


def balanced_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens of about equal cost.

    `tokenizer` is a tokenizer's JSON file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = balanced_packing.pack_tokens(load(spark, root, "documents"), tokenizer, capacity=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
