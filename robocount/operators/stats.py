"""Crawl statistics: fetch outcomes, distinct agents and rule totals.

The five totals, per group:

- ``total_errors``: distinct responses whose status is not 200 (null included);
- ``total_ok``: distinct responses with status 200, with or without directives;
- ``total_distinct_ua``: distinct non-null agents, compared exactly;
- ``total_allows`` / ``total_disallows``: sums of the rule counts, 0 when
  there is nothing to sum.

A response is a distinct ``(file_name, record_index)``. Distinct agents are
not additive: a total over archives or dates is recounted from rule rows,
never summed from finer statistics rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from robocount.functions import fetch_date, is_ok
from robocount.schemas import STATISTICS_COLUMNS


def _response_count(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("file_name")), F.col("record_index"))


def total_errors(marked: bool = False) -> Column:
    """Distinct responses that are not 200 (null status and redirects included).

    With ``marked``, ``is_first`` marks one row of each response, and nothing distinct is sought.
    """
    count = F.count_if(F.col("is_first") & ~is_ok("http_code")) if marked else _response_count(~is_ok("http_code"))
    return count.cast("bigint").alias("total_errors")


def total_ok(marked: bool = False) -> Column:
    """Distinct responses with status 200; ``marked`` as for :func:`total_errors`."""
    count = F.count_if(F.col("is_first") & is_ok("http_code")) if marked else _response_count(is_ok("http_code"))
    return count.cast("bigint").alias("total_ok")


def total_distinct_ua() -> Column:
    """Exact, case-sensitive distinct agents; null is not counted, '' is."""
    return F.count_distinct("user_agent").alias("total_distinct_ua")


def rule_totals() -> list[Column]:
    """``total_allows`` and ``total_disallows``: sums, 0 when nothing to sum."""
    return [
        F.coalesce(F.sum("allow_cnt"), F.lit(0)).cast("bigint").alias("total_allows"),
        F.coalesce(F.sum("disallow_cnt"), F.lit(0)).cast("bigint").alias("total_disallows"),
    ]


def statistics_totals(marked: bool = False) -> list[Column]:
    """The five aggregate Columns over rule rows, in their stored order."""
    return [total_errors(marked), total_ok(marked), total_distinct_ua(), *rule_totals()]


def statistics_input(rules: DataFrame) -> DataFrame:
    """Rule rows that name a source archive; statistics never lack a file."""
    return rules.where(F.length("file_name") > 0)


def daily_statistics(
    rules: DataFrame,
    by=("file_name", "run_date"),
    date: Column | None = None,
) -> DataFrame:
    """The five totals per fetch date and the ``by`` columns.

    ``date`` defaults to the UTC date of ``fetched_at``; stored rows may pass
    their ``fetch_date`` column. A null date forms its own group.
    ``by=()`` gives one row per date over all archives. Rules with the mark
    ``is_first`` (see :func:`~robocount.operators.robots.rule_counts`) are
    summed in one pass; others need a distinct count of their responses.
    """
    date = fetch_date("fetched_at") if date is None else date
    return rules.groupBy(date.alias("date"), *by).agg(*statistics_totals("is_first" in rules.columns))


def stored_statistics(rules: DataFrame, run_date: str | None = None) -> DataFrame:
    """Statistics in the ledger's eight columns, per date, archive and run date."""
    if run_date is not None:
        rules = rules.withColumn("run_date", F.lit(run_date))
    return daily_statistics(statistics_input(rules)).select(*STATISTICS_COLUMNS)


def statistics_from_stored_rules(stored: DataFrame) -> DataFrame:
    """Recompute the ledger grain from stored rule rows; repeats count once."""
    unique = stored.dropDuplicates()
    return daily_statistics(unique, date=F.col("fetch_date")).select(*STATISTICS_COLUMNS)


def timestamp_statistics(rules: DataFrame) -> DataFrame:
    """The statistics as first coded: by full fetch time, counting rows."""
    ok = is_ok("http_code")
    return rules.groupBy(F.col("fetched_at").alias("date"), "file_name", "run_date").agg(
        F.count_if(~ok).cast("bigint").alias("total_errors"),
        F.count_if(ok).cast("bigint").alias("total_ok"),
        F.count_distinct("user_agent").alias("total_distinct_ua"),
        F.coalesce(F.sum("allow_cnt"), F.lit(0)).cast("bigint").alias("total_allows"),
        F.coalesce(F.sum("disallow_cnt"), F.lit(0)).cast("bigint").alias("total_disallows"),
    )


def no_directive_responses(counts: DataFrame) -> DataFrame:
    """Per date, the 200 responses that carried no counted directive.

    Such a response's only rule row has a null agent and counts 0, 0: any
    agent line gives a named row and any rule before an agent a count.
    """
    per_response = (
        counts.where(is_ok("http_code"))
        .groupBy("file_name", "record_index", fetch_date("fetched_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("user_agent").alias("agents"),
            F.sum(F.coalesce("disallow_cnt", F.lit(0)) + F.coalesce("allow_cnt", F.lit(0))).alias("rules"),
        )
    )
    empty = (F.col("rows") == 1) & (F.col("agents") == 0) & (F.col("rules") == 0)
    return (
        per_response.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("ok_responses"),
            F.count_if(empty).cast("bigint").alias("without_directives"),
        )
        .withColumn("share", F.col("without_directives") / F.col("ok_responses"))
    )
