"""Choosing archives to process, and views of what was processed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from robocount.functions import fetch_date, fetch_timestamp, http_status, is_ok
from robocount.operators.records import project_responses
from robocount.sources.ledger import processed_file_names

# Up to this many processed archive names, the ledger side of the pending
# check is broadcast; beyond it the check runs as a shuffled anti join.
BROADCAST_LEDGER_NAMES = 2_000_000


def pending_archives(
    candidates: DataFrame,
    ledger: DataFrame,
    run_date: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Candidate archives whose file name the ledger does not record.

    ``ledger`` holds typed statistics rows; ``run_date`` limits it to one
    run date, and ``overwrite`` returns every candidate. Names compare
    exactly.
    """
    if overwrite:
        return candidates
    done = processed_file_names(ledger, run_date)
    if done.count() <= BROADCAST_LEDGER_NAMES:
        done = F.broadcast(done)
    return candidates.join(done, "file_name", "left_anti").select(*candidates.columns)


def next_archives(pending: DataFrame, max_files: int = 1) -> DataFrame:
    """The first ``max_files`` pending archives by path, in byte order."""
    return pending.orderBy("path").limit(max_files)


def processed_archives(ledger: DataFrame) -> DataFrame:
    """Per run date and archive: first and last fetch date and ledger rows."""
    return ledger.groupBy("run_date", "file_name").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("date_rows"),
    )


def unfinished_archives(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Archives whose stored rules and ledger disagree, with which side has them.

    ``rules_only``: rules were written but no statistics; ``ledger_only``:
    statistics with a fetch date but no rules. Ledger rows without a date
    (archives that gave no response) are not expected to have rules.
    """
    in_rules = stored.select("file_name", F.lit(1).alias("rules"), F.lit(0).alias("ledger"))
    in_ledger = ledger.where(F.col("date").isNotNull()).select(
        "file_name", F.lit(0).alias("rules"), F.lit(1).alias("ledger")
    )
    sides = (
        in_rules.unionByName(in_ledger)
        .where(F.col("file_name").isNotNull())
        .groupBy("file_name")
        .agg(F.max("rules").alias("rules"), F.max("ledger").alias("ledger"))
    )
    return sides.where(F.col("rules") != F.col("ledger")).select(
        "file_name",
        F.when(F.col("rules") == 1, F.lit("rules_only")).otherwise(F.lit("ledger_only")).alias("state"),
    )


def affected_fetch_dates(records: DataFrame) -> DataFrame:
    """Fetch dates each archive's responses fall on, flagging late fetches.

    ``archive_date`` is the date of the archive's ``warcinfo`` record (index
    0); a fetch dated before it is late, so its date's statistics change.
    """
    per_date = (
        project_responses(records)
        .groupBy("file_name", fetch_date("fetched_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("responses"))
    )
    info = (
        records.where((F.col("record_index") == 0) & (F.col("warc_type") == "warcinfo"))
        .groupBy("file_name")
        .agg(F.max(fetch_date(fetch_timestamp("warc_date"))).alias("archive_date"))
    )
    joined = per_date.join(info, "file_name", "left")
    return joined.select(
        "file_name",
        "date",
        "responses",
        "archive_date",
        (F.col("date") < F.col("archive_date")).alias("is_late"),
    )


def archive_processing_summary(records: DataFrame) -> DataFrame:
    """Per archive: records, repeats, responses, outcomes and fetch-time range.

    Copies are folded per record first (one shuffle on the record identity,
    with map-side combining), then summed per archive.
    """
    per_record = records.groupBy("file_name", "record_index").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("warc_type").alias("warc_type"),
        F.first(fetch_timestamp("warc_date")).alias("fetched_at"),
        F.first(http_status("http_head")).alias("http_code"),
    )
    response = F.col("warc_type") == "response"
    ok = is_ok("http_code")
    return per_record.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeats"),
        F.count_if(response).cast("bigint").alias("responses"),
        F.count_if(response & ok).cast("bigint").alias("ok"),
        F.count_if(response & ~ok).cast("bigint").alias("errors"),
        F.count_if(response & F.col("fetched_at").isNull()).cast("bigint").alias("bad_dates"),
        F.count_if(response & F.col("http_code").isNull()).cast("bigint").alias("no_status"),
        F.min(F.when(response, F.col("fetched_at"))).alias("first_fetch"),
        F.max(F.when(response, F.col("fetched_at"))).alias("last_fetch"),
    )
