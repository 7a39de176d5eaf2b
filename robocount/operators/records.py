"""Record-level operators: response selection, de-duplication, typing, checks.

A record's identity is ``(file_name, record_index)``; copies of one record
are identical rows, so de-duplication keeps any one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from robocount.functions import fetch_timestamp, http_status, target_domain

RID = ["file_name", "record_index"]


def filter_responses(records: DataFrame) -> DataFrame:
    """Keep records whose ``warc_type`` is exactly ``response``."""
    return records.where(F.col("warc_type") == "response")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``(file_name, record_index)``; copies are dropped."""
    return records.dropDuplicates(RID)


#: Surplus copies up to which their places are broadcast; beyond it the join shuffles.
BROADCAST_COPIES = 1_000_000


def without_copies(records: DataFrame) -> DataFrame:
    """As :func:`dedupe_records`, for a table read from Parquet files, without a shuffle of its rows.

    The row that comes first in the files is kept. Only identities and places
    in the files are compared; a join with the few surplus places drops the
    other copies where they are read.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place")
    places = records.select(*RID, place)
    first = places.groupBy(*RID).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    surplus = places.join(first, RID).where("place != first").select("place")
    if surplus.count() <= BROADCAST_COPIES:
        surplus = F.broadcast(surplus)
    return records.select("*", place).join(surplus, "place", "left_anti").drop("place")


def typed_responses(records: DataFrame, also=()) -> DataFrame:
    """Response records typed, without removing copies; columns named in ``also`` are kept.

    ``fetched_at`` comes from ``warc_date``, ``http_code`` from the status
    line of ``http_head`` and ``domain`` from ``target_uri``; each is null
    where its source is unreadable. ``body`` is the payload unchanged.
    """
    return filter_responses(records).select(
        "file_name",
        "record_index",
        fetch_timestamp("warc_date").alias("fetched_at"),
        http_status("http_head").alias("http_code"),
        "target_uri",
        target_domain("target_uri").alias("domain"),
        F.col("payload").alias("body"),
        *also,
    )


def project_responses(records: DataFrame) -> DataFrame:
    """One typed row per distinct response (see :func:`typed_responses`).

    The de-duplication shuffles on the record identity; columns a caller does
    not use (often ``body``) are pruned before that shuffle.
    """
    return typed_responses(records).dropDuplicates(RID)


# Repeated copies of one record are reported in chunks of this many rows, so
# no single row or task expands all copies of a heavily repeated record.
DUPLICATE_CHUNK = 4096


def validate_records(records: DataFrame) -> DataFrame:
    """Response records that cannot be counted cleanly, with the reason.

    Each extra copy of a record gives a ``duplicate`` row; the first copy
    gives a row for the first failed check of ``bad_date`` (unreadable
    ``warc_date``), ``no_status`` (no status line) and ``no_uri`` (no host).
    Records that pass give no row.

    Copies are counted with a map-side-combined aggregate. The ``duplicate``
    rows are then rebuilt in two steps: one row per chunk of at most
    :data:`DUPLICATE_CHUNK` copies, dealt round-robin over the tasks, then each
    chunk expanded where it landed, so a record repeated a billion times is
    reported by many tasks in bounded memory.
    """
    copies = (
        filter_responses(records)
        .groupBy(*RID)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("warc_date").alias("warc_date"),
            F.first("target_uri").alias("target_uri"),
            F.first("http_head").alias("http_head"),
        )
    )
    first_reason = (
        F.when(fetch_timestamp("warc_date").isNull(), F.lit("bad_date"))
        .when(http_status("http_head").isNull(), F.lit("no_status"))
        .when(target_domain("target_uri").isNull(), F.lit("no_uri"))
    )
    failing = copies.select(*RID, first_reason.alias("reason"), "warc_date", "target_uri").where(
        F.col("reason").isNotNull()
    )
    extra = F.col("copies") - 1
    chunk = F.lit(DUPLICATE_CHUNK)
    chunks = (
        copies.where(extra > 0)
        .select(
            *RID,
            "warc_date",
            "target_uri",
            extra.alias("extra"),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((extra - 1) / chunk))).alias("chunk"),
        )
        .repartition(records.sparkSession.sparkContext.defaultParallelism)
    )
    size = F.least(chunk.cast("bigint"), F.col("extra") - F.col("chunk") * chunk)
    duplicates = chunks.select(
        *RID,
        F.lit("duplicate").alias("reason"),
        "warc_date",
        "target_uri",
        F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_n"),
    ).drop("_n")
    return failing.unionByName(duplicates)
