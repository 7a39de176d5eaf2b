"""Structured Streaming jobs: landed archives, arriving records, the listing.

Progress lives in each query's checkpoint folder, so a restarted query
resumes where it stopped. Every micro-batch writes with dynamic partition
overwrite into partitions that only it owns (or that depend only on the
rows already stored), so a batch replayed after a failure rewrites the same
partitions instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType

from robocount.operators.archives import BROADCAST_LEDGER_NAMES
from robocount.operators.records import typed_responses
from robocount.operators.robots import rule_counts
from robocount.operators.stats import daily_statistics
from robocount.plans.jobs import extract_rules
from robocount.schemas import DAILY_STATISTICS, RULE_COUNTS, with_fields
from robocount.sinks.store import write_rules
from robocount.sources.ledger import path_exists
from robocount.sources.rules import on_dates
from robocount.sources.warc import scan_archives, scanned_to_records

STATE_COLUMNS = [f.name for f in RULE_COUNTS.fields]


def start_archive_rules(
    archives: DataFrame,
    rules_out: str,
    checkpoint: str,
    run_date: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Turn a stream of landed archive files into stored rule rows.

    ``archives`` is a streaming DataFrame with ``file_name`` and ``content``
    (for example ``readStream.format("binaryFile")`` over the landing
    folder). Each file is consumed once; each micro-batch's rows replace the
    (fetch date, archive) partitions of its own archives.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = scanned_to_records(scan_archives(batch))
        write_rules(extract_rules(records, run_date), rules_out)

    writer = archives.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_daily_statistics(
    records: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep per-date crawl statistics current as framed records arrive.

    Each micro-batch counts its responses, drops those already stored by
    earlier batches (copies share their fetch date, so only the batch's
    dates are read), stores the new rule rows under ``out/state``, and
    recomputes the statistics of the dates it touched from all stored rows
    of those dates into ``out/statistics``. Late fetches therefore update
    their own, older date, and distinct agents stay an exact recount.
    """
    state = f"{out.rstrip('/')}/state"
    stats_out = f"{out.rstrip('/')}/statistics"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = rule_counts(typed_responses(batch)).withColumn("fetch_date", F.to_date("fetched_at"))
        # Cached for the two uses below; a lost block is recomputed from the batch.
        counts = counts.persist()
        dates = [r["fetch_date"] for r in counts.select("fetch_date").distinct().collect()]
        if not dates:
            counts.unpersist()
            return
        earlier = _read_state(spark, state).where(on_dates(dates) & (F.col("batch") < batch_id))
        new = counts.join(earlier.select("file_name", "record_index"), ["file_name", "record_index"], "left_anti")
        (
            new.withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "fetch_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("fetch_date", "batch")
            .parquet(state)
        )
        touched = _read_state(spark, state).where(on_dates(dates))
        (
            daily_statistics(touched, by=(), date=F.col("fetch_date"))
            .withColumn("p_date", F.col("date"))
            .repartition("p_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("p_date")
            .parquet(stats_out)
        )
        counts.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _read_state(spark: SparkSession, state: str) -> DataFrame:
    schema = with_fields(RULE_COUNTS, ("fetch_date", DateType()), ("batch", LongType()))
    if not path_exists(spark, state):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(state)


def read_daily_statistics(spark: SparkSession, out: str) -> DataFrame:
    """The statistics kept by :func:`start_daily_statistics`."""
    location = f"{out.rstrip('/')}/statistics"
    schema = with_fields(DAILY_STATISTICS, ("p_date", DateType()))
    return spark.read.schema(schema).parquet(location).select(*[f.name for f in DAILY_STATISTICS.fields])


def start_listing_new_archives(
    listing: DataFrame,
    processed: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit each newly listed, unprocessed archive once, into Parquet at ``out``.

    ``listing`` is a streaming DataFrame of listing rows (``path``,
    ``size_bytes``); ``processed`` holds the ``file_name`` values of the
    ledger at start. The set of emitted paths is kept in the checkpoint's
    state store and the file sink commits each batch exactly once, so a
    restart emits no path twice and misses none.
    """
    keys = listing.where((F.length("path") > 0) & F.col("path").endswith(".warc.gz"))
    rows = keys.select("path", F.substring_index("path", "/", -1).alias("file_name"), F.col("size_bytes").alias("length"))
    done = processed.select("file_name").distinct()
    if done.count() <= BROADCAST_LEDGER_NAMES:
        done = F.broadcast(done)
    fresh = rows.join(done, "file_name", "left_anti")
    emitted = fresh.dropDuplicates(["path"]).select("path", "file_name", "length")
    writer = (
        emitted.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


__all__ = [
    "read_daily_statistics",
    "start_archive_rules",
    "start_daily_statistics",
    "start_listing_new_archives",
]
