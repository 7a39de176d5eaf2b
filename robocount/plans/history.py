"""Reports over the stored rule rows of earlier runs (``stored_rules``).

Each function takes a Spark session and the folder holding the tables.
Keyword defaults are the example values used in the documentation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.operators import approx, reports, stats
from robocount.operators.robots import union_rules
from robocount.plans.jobs import extract_rules
from robocount.session import scratch_dir
from robocount.sinks.store import compact_rules as compact_store
from robocount.sinks.store import write_rules as write_store
from robocount.sources.rules import read_rules
from robocount.sources.tables import read_table

EXAMPLE_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 28))
EXAMPLE_RUN_DATE = "20240401"
#: Small files of a fetch date and archive that are written to be compacted.
SMALL_FILES = 4


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_rules")


def statistics_input(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that name a source archive."""
    return stats.statistics_input(_stored(spark, root))


def statistics_from_stored_rules(spark: SparkSession, root: str) -> DataFrame:
    """The ledger grain recomputed from stored rows."""
    return stats.statistics_from_stored_rules(_stored(spark, root))


def agent_site_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sites, responses and rule totals per named agent."""
    return reports.agent_site_coverage(_stored(spark, root))


def daily_agent_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sites and rule totals per day and agent."""
    return reports.daily_agent_trend(_stored(spark, root))


def wildcard_only_sites(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sites addressing only ``*``, naming specific agents, or none."""
    return reports.wildcard_only_sites(_stored(spark, root))


def top_named_agents(spark: SparkSession, root: str) -> DataFrame:
    """Each day's ten agents named by the most sites."""
    return reports.top_named_agents(_stored(spark, root))


def latest_rules_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """Rule rows of each site's latest successful fetch."""
    return reports.latest_rules_per_domain(_stored(spark, root))


def domain_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change of each site's disallow total between successive fetches."""
    return reports.domain_rule_changes(_stored(spark, root))


def agent_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Agents spelled differently only by case or surrounding space."""
    return reports.agent_name_variants(_stored(spark, root))


def distinct_agents_over_range(spark: SparkSession, root: str, start=EXAMPLE_RANGE[0], end=EXAMPLE_RANGE[1]) -> DataFrame:
    """Distinct agents, sites and responses over a date range."""
    return reports.distinct_agents_over_range(_stored(spark, root), start, end)


def fetch_dates(spark: SparkSession, root: str) -> DataFrame:
    """UTC date of each distinct stored fetch time."""
    return reports.fetch_dates(_stored(spark, root))


def approx_distinct_agents_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct agents and sites per day."""
    return approx.approx_distinct_agents_daily(_stored(spark, root))


def approx_top_agents(spark: SparkSession, root: str) -> DataFrame:
    """Agents named by at least 1% of the agent rows of 200 responses."""
    return approx.approx_top_agents(_stored(spark, root))


def write_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored rows written to a fresh store and read back."""
    out = out or scratch_dir(spark, "rules")
    write_store(_stored(spark, root), out)
    return read_rules(spark, out)


def compact_rules(spark: SparkSession, root: str, out: str | None = None, rows_per_file: int = 5) -> DataFrame:
    """The stored rows written to a fresh store in small files, compacted and read back.

    Files have `rows_per_file` rows, or more where a fetch date and archive would get over SMALL_FILES files.
    """
    out = out or scratch_dir(spark, "compact")
    stored = _stored(spark, root)
    largest = stored.groupBy("fetch_date", "file_name").count().agg(F.max("count")).first()[0] or 0
    write_store(stored, out, rows_per_file=max(rows_per_file, -(-largest // SMALL_FILES)))
    compact_store(spark, out)
    return read_rules(spark, out)


def union_rule_batches(spark: SparkSession, root: str, run_date: str = EXAMPLE_RUN_DATE) -> DataFrame:
    """Stored rows followed by a new batch from the framed records, by column name."""
    batch = extract_rules(read_table(spark, root, "warc_records"), run_date)
    return union_rules(_stored(spark, root), batch)
