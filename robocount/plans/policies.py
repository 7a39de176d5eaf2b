"""Reports on what robots.txt files say, over a folder of crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from robocount.operators import policies, policy_changes
from robocount.operators.records import typed_responses
from robocount.session import scratch_dir
from robocount.sinks.store import write_rule_values
from robocount.sources.rules import read_rule_values
from robocount.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed responses, copies included; the operators drop those after parsing."""
    return typed_responses(read_table(spark, root, "warc_records"))


def extract_rule_values(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every Allow, Disallow and Crawl-delay line with its value, written to a store and read back."""
    out = out or scratch_dir(spark, "rule-values")
    write_rule_values(policies.rule_values(_responses(spark, root)), out)
    return read_rule_values(spark, out)


def robots_rule_paths(spark: SparkSession, root: str) -> DataFrame:
    """Disallowed paths per agent, ranked by the number of sites with that rule."""
    return policies.disallowed_paths(policies.rule_values(_responses(spark, root)))


def crawl_delay_directives(spark: SparkSession, root: str) -> DataFrame:
    """The delay each site currently asks of each agent."""
    return policies.crawl_delays(_responses(spark, root))


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    """Sitemaps that sites list, with when each was seen and whether it still is listed."""
    return policies.sitemaps(_responses(spark, root))


def misspelled_directives(spark: SparkSession, root: str) -> DataFrame:
    """Misspelled keys of counted directives, with the lines, responses and sites that have them."""
    return policies.misspelled_keys(_responses(spark, root))


def site_crawl_policies(spark: SparkSession, root: str) -> DataFrame:
    """Each site's current allowed and disallowed paths per crawler."""
    return policies.site_policies(_responses(spark, root))


def blocked_agents(spark: SparkSession, root: str) -> DataFrame:
    """Per crawler, the sites that name it and those that bar it from the whole site."""
    return policies.blocked_agents(site_crawl_policies(spark, root))


def agent_block_changes(spark: SparkSession, root: str) -> DataFrame:
    """Sites that began or stopped barring a crawler, and between which two fetches."""
    return policy_changes.block_changes(_responses(spark, root))


def robots_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rule paths that each site added or dropped from one successful fetch to the next, per crawler."""
    return policy_changes.rule_changes(_responses(spark, root))
