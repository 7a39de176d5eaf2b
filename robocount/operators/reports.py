"""Reports over responses and stored rule rows.

Where a report is keyed by site, the one hot host (a large share of all
fetches) is handled by aggregations that combine map-side before the
shuffle, or by windows keyed finer than the site.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from robocount.functions import fetch_date, is_ok
from robocount.operators import text

cloudpickle.register_pickle_by_value(text)

RID = ["file_name", "record_index"]


def status_code_breakdown(responses: DataFrame) -> DataFrame:
    """Responses and distinct sites per fetch date and status."""
    return responses.groupBy(fetch_date("fetched_at").alias("date"), "http_code").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("domain").alias("domains"),
    )


def failing_domains(responses: DataFrame) -> DataFrame:
    """Sites with at least one failed fetch: fetches, failures, share, last failure."""
    failed = ~is_ok("http_code")
    per_site = (
        responses.where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(failed).cast("bigint").alias("failures"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("last_failure"),
        )
    )
    return per_site.where(F.col("failures") > 0).select(
        "domain",
        "responses",
        "failures",
        (F.col("failures") / F.col("responses")).alias("failure_share"),
        "last_failure",
    )


def domain_fetch_retries(responses: DataFrame) -> DataFrame:
    """Sites fetched two or more times on one day, with failures and URIs."""
    return (
        responses.where(F.col("domain").isNotNull() & F.col("fetched_at").isNotNull())
        .groupBy(fetch_date("fetched_at").alias("date"), "domain")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(~is_ok("http_code")).cast("bigint").alias("failures"),
            F.count_distinct("target_uri").alias("distinct_uris"),
        )
        .where(F.col("fetches") >= 2)
    )


def _ok_agent_rows(stored: DataFrame) -> DataFrame:
    return stored.dropDuplicates().where((F.col("http_code") == 200) & F.col("user_agent").isNotNull())


def agent_site_coverage(stored: DataFrame) -> DataFrame:
    """Per agent named in 200 responses: sites, responses and rule totals."""
    return _ok_agent_rows(stored).groupBy("user_agent").agg(
        F.count_distinct("domain").alias("sites"),
        F.count_distinct("file_name", "record_index").alias("responses"),
        F.sum("disallow_cnt").alias("disallows"),
        F.sum("allow_cnt").alias("allows"),
    )


def daily_agent_trend(stored: DataFrame) -> DataFrame:
    """Per fetch date and agent: sites naming it and its rule totals."""
    rows = _ok_agent_rows(stored).where(F.col("fetch_date").isNotNull())
    return rows.groupBy("fetch_date", "user_agent").agg(
        F.count_distinct("domain").alias("sites"),
        F.sum("disallow_cnt").alias("disallows"),
        F.sum("allow_cnt").alias("allows"),
    )


def top_named_agents(stored: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` agents named by the most sites; ties by agent text.

    The rank filter is pushed below the per-date shuffle as a partial
    top-k, so a date with many agents never gathers them all in one task.
    """
    rows = _ok_agent_rows(stored).where(F.col("fetch_date").isNotNull())
    sites = rows.groupBy("fetch_date", "user_agent").agg(F.count_distinct("domain").alias("sites"))
    order = Window.partitionBy("fetch_date").orderBy(F.col("sites").desc(), F.col("user_agent").asc())
    ranked = sites.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("fetch_date", "rank", "user_agent", "sites")


def _successful_responses(stored: DataFrame) -> DataFrame:
    return stored.dropDuplicates().where((F.col("http_code") == 200) & F.col("fetched_at").isNotNull())


def wildcard_only_sites(stored: DataFrame) -> DataFrame:
    """Per fetch date, how sites address crawlers in their successful fetches.

    ``sites`` counts distinct sites with a 200 fetch that day;
    ``wildcard_only`` those whose rules name the ``*`` agent and no other,
    ``naming_specific`` those naming at least one agent other than ``*``, and
    ``naming_none`` those naming no agent at all (empty or agent-less files).
    Each site is first reduced to two flags with a map-side-combined
    aggregate, so a hot site costs no more than any other.
    """
    ok = stored.where(is_ok("http_code") & F.col("fetch_date").isNotNull())
    agent = F.col("user_agent")
    per_site = ok.groupBy("fetch_date", "domain").agg(
        F.coalesce(F.max(agent == "*"), F.lit(False)).alias("wildcard"),
        F.coalesce(F.max(agent.isNotNull() & (agent != "*")), F.lit(False)).alias("specific"),
    )
    wildcard, specific = F.col("wildcard"), F.col("specific")
    return per_site.groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(wildcard & ~specific).alias("wildcard_only"),
        F.count_if(specific).alias("naming_specific"),
        F.count_if(~wildcard & ~specific).alias("naming_none"),
    )


def latest_rules_per_domain(stored: DataFrame) -> DataFrame:
    """The rule rows of each site's most recent successful fetch.

    The latest response per site is a map-side-combined maximum, so the hot
    site costs no more than any other; its rows are then joined back on the
    record identity.
    """
    ok_rows = _successful_responses(stored)
    latest = ok_rows.groupBy("domain").agg(
        F.max(F.struct("fetched_at", "file_name", "record_index")).alias("latest")
    )
    winners = latest.select(
        "domain",
        F.col("latest.file_name").alias("file_name"),
        F.col("latest.record_index").alias("record_index"),
    )
    return ok_rows.join(winners, ["domain", "file_name", "record_index"], "left_semi").select(
        "domain", "fetched_at", "file_name", "record_index", "user_agent", "disallow_cnt", "allow_cnt"
    )


def domain_rule_changes(stored: DataFrame) -> DataFrame:
    """Each successful fetch of a site with the disallow total of the one before.

    A response whose rows disagree on the time has the earliest.
    Responses of a site are ordered by time, then archive, then record. To
    keep a hot site from landing in one task, the order is cut into hourly
    buckets: a window inside each (site, hour) finds most predecessors, and
    the last response of the site's previous non-empty hour, from a small
    per-(site, hour) table, supplies the rest.
    """
    responses = (
        _successful_responses(stored)
        .groupBy("domain", "file_name", "record_index")
        .agg(F.min("fetched_at").alias("fetched_at"), F.sum("disallow_cnt").alias("disallows"))
        .withColumn("bucket", F.date_trunc("hour", "fetched_at"))
    )
    key = F.struct("fetched_at", "file_name", "record_index", "disallows")
    in_bucket = Window.partitionBy("domain", "bucket").orderBy("fetched_at", "file_name", "record_index")
    with_prev = responses.withColumn("prev", F.lag(key).over(in_bucket))
    last_per_bucket = responses.groupBy("domain", "bucket").agg(F.max(key).alias("last"))
    by_bucket = Window.partitionBy("domain").orderBy("bucket")
    carried = last_per_bucket.select(
        "domain", "bucket", F.lag("last").over(by_bucket).alias("carried")
    )
    joined = with_prev.join(carried, ["domain", "bucket"], "left")
    prev = F.coalesce(F.col("prev"), F.col("carried"))
    return (
        joined.withColumn("p", prev)
        .where(F.col("p").isNotNull())
        .select(
            "domain",
            "fetched_at",
            "file_name",
            "record_index",
            F.col("p.fetched_at").alias("prev_fetched_at"),
            "disallows",
            F.col("p.disallows").alias("prev_disallows"),
            (F.col("disallows") - F.col("p.disallows")).alias("change"),
        )
    )


_agent_normal_form = pandas_udf(text.fold_agents, StringType())


def agent_name_variants(stored: DataFrame) -> DataFrame:
    """Normal forms (stripped, case-folded) shared by two or more exact agents.

    Rows are folded to distinct agents first, so the Python case folding
    runs once per distinct agent rather than once per row.
    """
    per_agent = stored.where(F.col("user_agent").isNotNull()).groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("rows")
    )
    folded = per_agent.withColumn("normal_form", _agent_normal_form("user_agent"))
    return (
        folded.groupBy("normal_form")
        .agg(
            F.array_sort(F.collect_list("user_agent")).alias("variants"),
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("spellings"),
        )
        .where(F.col("spellings") >= 2)
        .select("normal_form", "variants", "rows")
    )


def distinct_agents_over_range(stored: DataFrame, start, end) -> DataFrame:
    """Distinct agents, sites and responses over an inclusive date range."""
    rows = stored.where(F.col("fetch_date").between(F.lit(start), F.lit(end)))
    return rows.agg(
        F.count_distinct("user_agent").alias("distinct_agents"),
        F.count_distinct("domain").alias("distinct_domains"),
        F.count_distinct("file_name", "record_index").alias("responses"),
    ).select(
        F.lit(start).cast("date").alias("start"),
        F.lit(end).cast("date").alias("end"),
        "distinct_agents",
        "distinct_domains",
        "responses",
    )


def fetch_dates(stored: DataFrame) -> DataFrame:
    """Each distinct fetch time with its UTC calendar date."""
    return stored.select("fetched_at").distinct().withColumn("fetch_date", fetch_date("fetched_at"))


def ledger_reconciliation(ledger: DataFrame, recomputed: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Ledger totals beside totals recomputed from stored rules, per key.

    ``ledger`` is typed ledger rows; rows without a date are left out, and
    only archives that have stored rules are compared.
    """
    keys = ["date", "file_name", "run_date"]
    totals = ["total_errors", "total_ok", "total_distinct_ua", "total_allows", "total_disallows"]
    left = (
        ledger.dropDuplicates()
        .where(F.col("date").isNotNull())
        .join(stored_names, "file_name", "left_semi")
        .select(*keys, *[F.col(t).alias(f"l_{t}") for t in totals], F.lit(True).alias("l_present"))
    )
    right = recomputed.select(*keys, *[F.col(t).alias(f"r_{t}") for t in totals], F.lit(True).alias("r_present"))
    left, right = left.alias("l"), right.alias("r")
    condition = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = left.join(right, condition, "full_outer").select(
        *[F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys],
        *[F.col(f"l.l_{t}") for t in totals],
        *[F.col(f"r.r_{t}") for t in totals],
        F.col("l.l_present"),
        F.col("r.r_present"),
    )
    same = F.lit(True)
    for t in totals:
        same = same & F.col(f"l_{t}").eqNullSafe(F.col(f"r_{t}"))
    matches = F.coalesce(F.col("l_present") & F.col("r_present") & same, F.lit(False))
    return joined.select(
        *keys,
        F.col("l_total_ok").alias("ledger_ok"),
        F.col("r_total_ok").alias("stored_ok"),
        F.col("l_total_disallows").alias("ledger_disallows"),
        F.col("r_total_disallows").alias("stored_disallows"),
        matches.alias("matches"),
    )
