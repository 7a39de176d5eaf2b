"""The daily batch jobs: archives in, rule rows and statistics out.

A store folder ``out`` holds ``rules/`` (the partitioned rule rows),
``damaged/`` (records that could not be counted) and ``statistics/`` (the CSV
ledger). Every job writes rules first and
statistics last: a stop between the two leaves the archive out of the
ledger, so the next run processes it again and its rule partitions are
replaced, giving the output of a clean run. One writer per store is
assumed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from robocount.functions import archive_key, archive_url, fetch_date, resolve_run_date
from robocount.operators.archives import next_archives, pending_archives
from robocount.operators.records import typed_responses
from robocount.operators.robots import rule_counts, to_rules
from robocount.operators.stats import daily_statistics, stored_statistics
from robocount.schemas import DAILY_STATISTICS, DAMAGED_RECORDS, RULES_COLUMNS, STATISTICS_COLUMNS, with_fields
from robocount.session import scratch_dir
from robocount.sinks.store import write_partitions, write_rules, write_statistics
from robocount.sources.fetch import fetch_archives
from robocount.sources.ledger import path_exists, read_statistics
from robocount.sources.listing import listed_archives
from robocount.sources.partitions import all_partitions
from robocount.sources.processed import processed_names
from robocount.sources.rules import read_rules, stored_dates
from robocount.sources.warc import named_archives, scan_archives, scanned_to_records

log = logging.getLogger(__name__)

# Archives per run up to which the chosen names are broadcast to the scan;
# beyond it the archive table is joined to them with a shuffle.
BROADCAST_MANIFEST = 200_000


def rules_path(out: str) -> str:
    return f"{out.rstrip('/')}/rules"


def statistics_path(out: str) -> str:
    return f"{out.rstrip('/')}/statistics"


def damaged_path(out: str) -> str:
    return f"{out.rstrip('/')}/damaged"


def failures_path(out: str) -> str:
    return f"{out.rstrip('/')}/failures"


def extract_rules(records: DataFrame, run_date: str) -> DataFrame:
    """Stored rule rows of framed records: counts, lineage and fetch date.

    Damaged records (with a non-null ``error``, when the column exists) are
    not counted.
    """
    if "error" in records.columns:
        records = records.where(F.col("error").isNull())
    return to_rules(rule_counts(typed_responses(records)), run_date)


def _with_names(archives: DataFrame, names: DataFrame, count: int) -> DataFrame:
    """Rows of ``archives`` named in ``names``; the names are broadcast when few."""
    if count <= BROADCAST_MANIFEST:
        names = F.broadcast(names)
    return archives.join(names, "file_name", "left_semi")


def _written_once(frame: DataFrame, label: str) -> DataFrame:
    """The frame from files in the shared scratch folder, so that later uses don't compute it again."""
    location = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def _fix_manifest(spark: SparkSession, manifest: DataFrame) -> tuple[DataFrame, int]:
    """Write the run's chosen archive names to the shared scratch folder.

    Reading them back fixes the choice for the rest of the run, so later
    writes to the ledger cannot change which archives the run covers.
    """
    location = scratch_dir(spark, "manifest")
    manifest.select("file_name").distinct().write.parquet(location)
    fixed = spark.read.parquet(location)
    return fixed, fixed.count()


def run_archives(
    spark: SparkSession,
    archives: DataFrame,
    out: str,
    run_date: str | None = None,
    overwrite: bool = False,
    mode: str = "permissive",
) -> DataFrame:
    """Take archive files to stored rules and ledger statistics.

    ``archives`` is a ``binaryFile`` read, or has ``file_name`` and
    ``content``. Each archive is scanned once; records that are cut short or
    unreadable aren't counted but kept with their error (see
    :func:`~robocount.sources.rules.read_damaged_records`). Archives already in
    the ledger, under any run date, are skipped unless ``overwrite``. Returns the statistics rows the
    run added, read back from the ledger: one per archive and fetch date,
    and one row of zeros with a null date for an archive without a counted
    response.
    """
    run_date = resolve_run_date(run_date)
    archives = named_archives(archives)
    candidates = archives.select("file_name")
    if not overwrite:
        candidates = pending_archives(candidates, processed_names(spark, statistics_path(out)))
    names, count = _fix_manifest(spark, candidates)
    if count == 0:
        return read_statistics(spark, statistics_path(out)).limit(0)
    chosen = _with_names(archives, names, count)
    records = scanned_to_records(scan_archives(chosen, mode=mode))
    scanned = _written_once(_rules_and_damage(records, run_date), "scanned")
    rules = scanned.where("error IS NULL")
    write_partitions(scanned.where("error IS NOT NULL").select(*DAMAGED_RECORDS.names), damaged_path(out), names)
    write_rules(rules, rules_path(out), replace_archives=names)
    stats = stored_statistics(rules)
    empty = names.join(stats.select("file_name").distinct(), "file_name", "left_anti").select(
        F.lit(None).cast("date").alias("date"),
        "file_name",
        F.lit(run_date).alias("run_date"),
        *[F.lit(0).cast("bigint").alias(c) for c in STATISTICS_COLUMNS[3:]],
    )
    write_statistics(stats.unionByName(empty), statistics_path(out))
    added = read_statistics(spark, statistics_path(out), run_date=run_date)
    return added.join(names, "file_name", "left_semi").select(*STATISTICS_COLUMNS)


def _rules_and_damage(records: DataFrame, run_date: str) -> DataFrame:
    """Stored rule rows, and one row with an ``error`` for each damaged record, from one scan."""
    damaged = F.col("error").isNotNull()
    marked = records.withColumns(
        {
            "record_type": F.when(damaged, F.col("warc_type")),
            "warc_type": F.when(damaged, F.lit("response")).otherwise(F.col("warc_type")),
            # Without a status its body isn't read, and the record gives a single row.
            "http_head": F.when(~damaged, F.col("http_head")),
        }
    )
    also = ["record_type", "error"]
    counts = rule_counts(typed_responses(marked, also), also=also, marked=True)
    return counts.withColumns({"run_date": F.lit(run_date), "fetch_date": fetch_date("fetched_at")})


def ingest_archive_urls(
    spark: SparkSession,
    listing: DataFrame,
    base_url: str,
    out: str,
    run_date: str | None = None,
    overwrite: bool = False,
    timeout: float = 60.0,
) -> DataFrame:
    """Download the archives of a listing by URL, store their rules and report on each.

    An archive's URL is ``base_url`` and its key without the bucket. Returns one row per key with
    its ``status``: ``skipped`` if the ledger has its file name, unless
    ``overwrite``, or if a lesser key has the same name; ``failed`` with the
    ``error`` if the download failed; else ``stored``. Only stored archives
    have ``responses`` (whole response records), ``rule_rows`` (now stored) and
    ``damaged`` (whether any record was cut short or unreadable), and only they
    change the store. Downloads land in the shared scratch folder.
    """
    run_date = resolve_run_date(run_date)
    listed = listed_archives(listing).select("path", "file_name")
    least = listed.groupBy("file_name").agg(F.min("path").alias("path"))
    done = processed_names(spark, statistics_path(out))
    chosen = pending_archives(least, done, overwrite=overwrite).withColumn("url", archive_url(base_url, archive_key(F.col("path"))))
    chosen = _written_once(chosen.select("path", "file_name", "url"), "chosen")
    landing = scratch_dir(spark, "landing")
    fetched = _written_once(fetch_archives(chosen, landing, timeout).select("url", "error"), "fetched")
    outcomes = chosen.join(fetched, "url")
    landed = outcomes.where("error IS NULL").select("file_name")
    schema = "file_name string, responses bigint, rule_rows bigint, damaged boolean"
    stored = spark.createDataFrame([], schema)
    if not landed.isEmpty():
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
        added = run_archives(spark, files, out, run_date, overwrite=True)
        responses = added.groupBy("file_name").agg(F.sum(F.col("total_errors") + F.col("total_ok")).alias("responses"))
        rows, damaged = (
            all_partitions(spark, place).where("live").groupBy("file_name").agg(F.sum("rows").alias("rows"))
            for place in (rules_path(out), damaged_path(out))
        )
        stored = responses.join(rows.withColumnRenamed("rows", "rule_rows"), "file_name", "left").join(damaged, "file_name", "left")
        counted = F.coalesce("rule_rows", F.lit(0).cast("bigint")).alias("rule_rows")
        stored = stored.select("file_name", "responses", counted, F.col("rows").isNotNull().alias("damaged"))
    reported = outcomes.select("path", "error", F.lit(True).alias("tried")).join(listed, "path", "right")
    status = F.when(F.col("tried").isNull(), "skipped").when(F.col("error").isNotNull(), "failed").otherwise("stored")
    reported = reported.select("path", "file_name", status.alias("status"), "error")
    stored = stored.withColumn("status", F.lit("stored"))
    report = reported.join(stored, ["file_name", "status"], "left")
    return _written_once(report.select("path", "file_name", "status", "responses", "rule_rows", "damaged", "error"), "report")


def run_incremental(
    spark: SparkSession,
    listing: DataFrame,
    archives: DataFrame,
    out: str,
    max_files: int = 1,
    run_date: str | None = None,
    overwrite: bool = False,
    prefix: str | None = None,
) -> DataFrame:
    """Process the next ``max_files`` unprocessed archives of a bucket listing.

    ``listing`` has ``path`` and a size, as :func:`list_archives` gives them;
    ``archives`` holds the landed files as for :func:`run_archives`. The
    ledger is applied before the limit, so processed archives never block
    progress. A chosen name with no landed file is reported in ``failures/``
    and gets no ledger row; later runs pass over it until its file lands.
    """
    run_date = resolve_run_date(run_date)
    archives = named_archives(archives)
    candidates = listed_archives(listing, prefix)
    if path_exists(spark, failures_path(out)):
        failed = spark.read.parquet(failures_path(out)).select("file_name")
        absent = failed.join(archives.select("file_name"), "file_name", "left_anti")
        candidates = candidates.join(absent, "file_name", "left_anti").select(*candidates.columns)
    if not overwrite:
        candidates = pending_archives(candidates, processed_names(spark, statistics_path(out)))
    taken = next_archives(candidates, max_files)
    location = scratch_dir(spark, "taken")
    taken.write.parquet(location)
    taken = spark.read.parquet(location)
    landed = archives.join(taken.select("file_name"), "file_name", "left_semi")
    missing = taken.join(archives.select("file_name"), "file_name", "left_anti")
    missing.withColumn("run_date", F.lit(run_date)).withColumn(
        "error", F.lit("archive not found")
    ).write.mode("append").parquet(failures_path(out))
    for row in missing.select("path").collect():
        log.warning("archive %s was listed but could not be read", row["path"])
    return run_archives(spark, landed, out, run_date=run_date, overwrite=True)


def rerun_with_overwrite(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    files: DataFrame,
    run_date: str | None = None,
) -> DataFrame:
    """Recount archives ``files`` from their framed records and replace their rows.

    Every stored row of those archives is replaced by the new rows; other
    archives' rows stay unchanged whatever their run date, and statistics
    of other run dates stay in the ledger as history. Running it twice
    gives the same store. Returns the whole rule store.
    """
    run_date = resolve_run_date(run_date)
    location = scratch_dir(spark, "rerun")
    files.select("file_name").distinct().write.parquet(location)
    names = spark.read.parquet(location)
    count = names.count()
    chosen = _with_names(records, names, count)
    rules = _written_once(extract_rules(chosen, run_date), "rules")
    write_rules(rules, rules_path(out), replace_archives=names)
    write_statistics(stored_statistics(rules), statistics_path(out))
    return read_rules(spark, rules_path(out))


def daily_path(out: str) -> str:
    return f"{out.rstrip('/')}/daily"


def write_daily_statistics(stats: DataFrame, out: str) -> None:
    """Write per-date statistics, replacing only the dates present in ``stats``."""
    (
        stats.withColumn("p_date", F.col("date"))
        .repartition("p_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("p_date")
        .parquet(daily_path(out))
    )


def read_daily_statistics(spark: SparkSession, out: str) -> DataFrame:
    """Per-date statistics kept by :func:`refresh_daily_statistics`."""
    schema = with_fields(DAILY_STATISTICS, ("p_date", DateType()))
    columns = [f.name for f in DAILY_STATISTICS.fields]
    return spark.read.schema(schema).parquet(daily_path(out)).where("total_ok IS NOT NULL").select(*columns)


def refresh_daily_statistics(spark: SparkSession, out: str, new_rules: DataFrame, archives: DataFrame | None = None) -> DataFrame:
    """Store new archives' rule rows and recompute only the dates they affect.

    The new rows replace every stored row of their archives, and of
    ``archives`` (a DataFrame of ``file_name``), which may have no new row. A
    date is affected when a new row falls on it or a replaced row did; its totals
    are recounted over all archives' stored rows of that date (distinct
    agents are never summed across archives), and it goes when no row is left
    on it. Other dates keep their stored values. Returns all per-date
    statistics.
    """
    new_rules = _written_once(new_rules, "new-rules")
    names = new_rules.select("file_name")
    if archives is not None:
        names = names.unionByName(archives.select("file_name"))
    names = _written_once(names.distinct(), "archives")
    affected = new_rules.select("fetch_date").unionByName(stored_dates(spark, rules_path(out), names))
    affected = _written_once(affected.distinct(), "affected")
    write_rules(new_rules, rules_path(out), replace_archives=names)
    dates = [row["fetch_date"] for row in affected.collect()]  # one row a day
    touched = read_rules(spark, rules_path(out), dates=dates)
    stats = _written_once(daily_statistics(touched.dropDuplicates(), by=(), date=F.col("fetch_date")), "dates")
    # A date without rows is overwritten by a row without totals, which readers leave out.
    gone = affected.select(F.col("fetch_date").alias("date")).join(stats, "date", "left_anti").where("date IS NOT NULL")
    write_daily_statistics(stats.unionByName(gone, allowMissingColumns=True), out)
    return read_daily_statistics(spark, out)
