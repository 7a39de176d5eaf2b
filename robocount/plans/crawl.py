"""Reports over a folder of crawl tables, from framed WARC records.

Each function takes a Spark session and the folder holding the tables
(``warc_records.parquet`` and the others) and returns a DataFrame. Keyword
arguments carry each report's parameters; their defaults are the example
values used throughout the documentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.functions import (
    decode_body,
    fetch_timestamp,
    http_status,
    target_domain,
    warc_header,
)
from robocount.operators import archives, records, reports, robots, stats
from robocount.plans.jobs import extract_rules as extract_rule_rows
from robocount.plans.jobs import rules_path
from robocount.session import scratch_dir
from robocount.sinks.store import write_rules
from robocount.sources.rules import read_rules
from robocount.sources.tables import read_table
from robocount.sources.warc import scan_archives

EXAMPLE_RUN_DATE = "20240401"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warc_records")


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return records.project_responses(_records(spark, root))


def _counts(spark: SparkSession, root: str, marked: bool = False) -> DataFrame:
    return robots.rule_counts(records.typed_responses(_records(spark, root)), marked=marked)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all 200 responses."""
    return robots.explode_lines(records.typed_responses(records.without_copies(_records(spark, root))))


def _directives(spark: SparkSession, root: str) -> DataFrame:
    return robots.filter_directives(robots.filter_key_value_lines(_lines(spark, root)))


def filter_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every response record, copies included, with all its columns."""
    return records.filter_responses(_records(spark, root))


def dedupe_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive position."""
    return records.dedupe_records(_records(spark, root))


def project_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed responses: fetch time, status, URI, host and body."""
    return _responses(spark, root)


def validate_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined responses with the reason, written to their own table."""
    out = out or scratch_dir(spark, "quarantine")
    records.validate_records(_records(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def read_warc(spark: SparkSession, root: str) -> DataFrame:
    """Records of the landed archive files, damaged ones flagged."""
    return scan_archives(read_table(spark, root, "warc_archives"))


def warc_header_lookup(spark: SparkSession, root: str, name: str = "WARC-Target-URI") -> DataFrame:
    """One named header of every scanned record, the name in any case."""
    scanned = read_warc(spark, root)
    return scanned.select("file_name", "record_index", warc_header("warc_headers", name).alias("value"))


def decode_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every response payload as Latin-1 text, copies included."""
    rows = records.filter_responses(_records(spark, root))
    return rows.select("file_name", "record_index", decode_body("payload").alias("text"))


def explode_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ordered lines of each 200 body."""
    return _lines(spark, root)


def strip_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line of :func:`explode_lines`, stripped."""
    return robots.strip_lines(_lines(spark, root))


def filter_key_value_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stripped lines that contain a colon."""
    return robots.filter_key_value_lines(_lines(spark, root))


def split_directives(spark: SparkSession, root: str) -> DataFrame:
    """Key and value of each candidate line."""
    return robots.split_directives(robots.filter_key_value_lines(_lines(spark, root)))


def filter_directives(spark: SparkSession, root: str) -> DataFrame:
    """User-agent, Allow and Disallow directives."""
    return _directives(spark, root)


def directive_flags(spark: SparkSession, root: str) -> DataFrame:
    """Allow and disallow flags of each directive."""
    return robots.directive_flags(_directives(spark, root))


def attribute_agents(spark: SparkSession, root: str) -> DataFrame:
    """Each directive with the agent it applies to."""
    return robots.attribute_agents(_directives(spark, root)).select(
        "file_name", "record_index", "pos", "key", "value", "user_agent"
    )


def sticky_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """The flags as first coded, which stay set once seen."""
    return robots.sticky_rule_flags(robots.attribute_agents(_directives(spark, root)))


def error_rows(spark: SparkSession, root: str) -> DataFrame:
    """The null-agent row of each non-200 response."""
    return robots.error_rows(_responses(spark, root))


def rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Allow and Disallow counts per response and agent."""
    return _counts(spark, root)


def rule_counts_sticky(spark: SparkSession, root: str) -> DataFrame:
    """The counts as first coded (sticky rule flags)."""
    return robots.rule_counts(records.typed_responses(_records(spark, root)), sticky=True)


def stamp_lineage(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Rule counts with run date and source archive."""
    stamped = robots.stamp_lineage(_counts(spark, root), run_date)
    return stamped.select(
        "file_name", "record_index", "user_agent", "disallow_cnt", "allow_cnt", "run_date", "source_file"
    )


def extract_rules(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE, out: str | None = None) -> DataFrame:
    """The parse job: rule rows written to a store and read back."""
    out = out or scratch_dir(spark, "extract")
    write_rules(extract_rule_rows(_records(spark, root), run_date), rules_path(out))
    return read_rules(spark, rules_path(out))


def public_rules_output(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """The published seven columns of the rule rows."""
    return robots.to_output(extract_rule_rows(_records(spark, root), run_date))


def merge_rule_counts(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Rule counts summed at the original output grain."""
    return robots.merge_rule_counts(extract_rule_rows(_records(spark, root), run_date))


def daily_crawl_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The five totals per fetch date over all archives."""
    return stats.daily_statistics(_counts(spark, root, marked=True), by=())


def daily_statistics(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """The five totals per fetch date and archive, stamped with the run date."""
    return stats.stored_statistics(_counts(spark, root, marked=True), run_date=run_date)


def timestamp_statistics(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Statistics at the first-coded grain: full timestamp, counting rows."""
    return stats.timestamp_statistics(extract_rule_rows(_records(spark, root), run_date))


def no_directive_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per day, 200 responses without any counted directive."""
    return stats.no_directive_responses(_counts(spark, root))


def status_code_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Responses and sites per fetch date and status."""
    return reports.status_code_breakdown(_responses(spark, root))


def failing_domains(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose fetches fail, with failure share."""
    return reports.failing_domains(_responses(spark, root))


def domain_fetch_retries(spark: SparkSession, root: str) -> DataFrame:
    """Sites fetched more than once a day."""
    return reports.domain_fetch_retries(_responses(spark, root))


def affected_fetch_dates(spark: SparkSession, root: str) -> DataFrame:
    """Fetch dates each archive touches, late fetches flagged."""
    return archives.affected_fetch_dates(_records(spark, root))


def archive_processing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per archive operations summary."""
    return archives.archive_processing_summary(_records(spark, root))


def target_domains(spark: SparkSession, root: str) -> DataFrame:
    """Host of each distinct target URI."""
    uris = _records(spark, root).select("target_uri").where(F.col("target_uri").isNotNull()).distinct()
    return uris.withColumn("domain", target_domain("target_uri"))


def fetch_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Fetch time of each distinct WARC-Date text."""
    dates = _records(spark, root).select("warc_date").distinct()
    return dates.withColumn("fetched_at", fetch_timestamp("warc_date"))


def http_status_codes(spark: SparkSession, root: str) -> DataFrame:
    """Status code of each distinct response head."""
    heads = (
        records.filter_responses(_records(spark, root))
        .select("http_head")
        .where(F.col("http_head").isNotNull())
        .distinct()
    )
    return heads.withColumn("http_code", http_status("http_head"))

