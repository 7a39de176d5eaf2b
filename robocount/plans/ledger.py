"""Reports over the bucket listing and the statistics ledger.

Each function takes a Spark session and the folder holding the tables.
Keyword defaults are the example values used in the documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.functions import archive_key, archive_name, archive_url, resolve_run_date
from robocount.operators import archives as archive_ops
from robocount.operators import reports, stats
from robocount.schemas import STATISTICS_COLUMNS
from robocount.session import scratch_dir
from robocount.sinks.store import write_statistics as write_ledger
from robocount.sources.fetch import fetch_archives as fetch_to
from robocount.sources.ledger import parse_statistics, read_statistics as read_ledger
from robocount.sources.listing import listed_archives, valid_archives as valid_keys
from robocount.sources.tables import read_table

EXAMPLE_PREFIX = "s3://crawl-bucket/crawl-data/"
EXAMPLE_BASE_URL = "https://data.crawl.example/"
EXAMPLE_RUN_DATE = "20240401"


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crawl_listing")


def _ledger(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    return parse_statistics(read_table(spark, root, "run_ledger"), run_date)


def archive_names(spark: SparkSession, root: str) -> DataFrame:
    """File name of every listed path, repeats included."""
    return _listing(spark, root).select("path", archive_name(F.col("path")).alias("file_name"))


def archive_urls(spark: SparkSession, root: str, base: str = EXAMPLE_BASE_URL) -> DataFrame:
    """Download URL of every listed key."""
    rows = _listing(spark, root).where(F.length("path") > 0)
    keyed = rows.select("path", archive_key(F.col("path")).alias("key"))
    return keyed.withColumn("url", archive_url(base, F.col("key")))


def valid_archives(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows with a non-empty key."""
    return valid_keys(_listing(spark, root))


def list_archives(spark: SparkSession, root: str, prefix: str = EXAMPLE_PREFIX) -> DataFrame:
    """Distinct archive keys under a prefix, with name and size."""
    return listed_archives(_listing(spark, root), prefix)


def pending_archives(spark: SparkSession, root: str, run_date: str | None = None, overwrite: bool = False) -> DataFrame:
    """Listed archives the ledger does not record."""
    return archive_ops.pending_archives(listed_archives(_listing(spark, root)), _ledger(spark, root), run_date, overwrite)


def next_archives(spark: SparkSession, root: str, max_files: int = 5) -> DataFrame:
    """The next archives to process, in key order."""
    return archive_ops.next_archives(pending_archives(spark, root), max_files)


def read_statistics(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The ledger as typed rows, repeated headers dropped."""
    return _ledger(spark, root, run_date).select(*STATISTICS_COLUMNS)


def write_statistics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger rows written as CSV per run date and read back."""
    out = out or scratch_dir(spark, "ledger")
    write_ledger(read_statistics(spark, root), out)
    return read_ledger(spark, out)


def processed_archives(spark: SparkSession, root: str) -> DataFrame:
    """Which archives each run date processed."""
    return archive_ops.processed_archives(_ledger(spark, root))


def run_date_label(spark: SparkSession, root: str, value: str | None = EXAMPLE_RUN_DATE) -> DataFrame:
    """Each ledger run date beside this run's label."""
    label = resolve_run_date(value)
    dates = _ledger(spark, root).select("run_date").where(F.col("run_date").isNotNull()).distinct()
    return dates.select(
        "run_date", F.lit(label).alias("label"), (F.col("run_date") < F.lit(label)).alias("is_earlier")
    )


def unfinished_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives whose stored rules and ledger disagree."""
    return archive_ops.unfinished_archives(read_table(spark, root, "stored_rules"), _ledger(spark, root))


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger totals against totals recomputed from stored rules."""
    stored = read_table(spark, root, "stored_rules")
    recomputed = stats.statistics_from_stored_rules(stored)
    names = stored.select("file_name").distinct()
    return reports.ledger_reconciliation(_ledger(spark, root), recomputed, names)


def fetch_archives(spark: SparkSession, root: str, base: str = EXAMPLE_BASE_URL, dest: str | None = None) -> DataFrame:
    """Copy each listed archive from its download URL; one result row per URL."""
    dest = dest or scratch_dir(spark, "landing")
    keys = listed_archives(_listing(spark, root))
    urls = keys.select(archive_url(base, archive_key(F.col("path"))).alias("url"))
    return fetch_to(urls, dest)
