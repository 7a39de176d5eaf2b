"""What sites change in their robots.txt from one successful fetch to the next.

A response holds a set of entries, such as its rules. The set is sent whole to its own response and to the one
after it, where an entry of one set only was added or dropped. Sets meet by response, never by site, so a site
that is fetched all the time is spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from robocount.functions import ALLOW_KEY, DISALLOW_KEY, is_ok
from robocount.operators.policies import RID, barring_responses, response_policies

ORDER = ["fetched_at", *RID]


def successive_responses(responses: DataFrame) -> DataFrame:
    """Each site's successful responses but the first: `domain`, time, identity, and `previous` with time and identity.

    The order of a site's responses is cut into hours: a window finds the response before within the hour,
    and the last one of the site's hour before comes from a small table of hours.
    """
    ok = responses.where(is_ok("http_code") & F.col("domain").isNotNull() & F.col("fetched_at").isNotNull())
    ok = ok.select("domain", *ORDER).distinct().withColumn("hour", F.date_trunc("hour", "fetched_at"))
    place = F.struct(*ORDER)
    within = F.lag(place).over(Window.partitionBy("domain", "hour").orderBy(*ORDER))
    hours = ok.groupBy("domain", "hour").agg(F.max(place).alias("last"))
    before = hours.select("domain", "hour", F.lag("last").over(Window.partitionBy("domain").orderBy("hour")).alias("carried"))
    linked = ok.withColumn("within", within).join(before, ["domain", "hour"])
    return linked.select("domain", *ORDER, F.coalesce("within", "carried").alias("previous")).where("previous IS NOT NULL")


def entry_changes(responses: DataFrame, entries: DataFrame, columns: list[str]) -> DataFrame:
    """Entries that a response has and the site's response before lacks, or the other way round.

    `entries` has each response's identity and `entries`, an array of texts: the values of `columns`, none with a
    line feed, joined by line feeds. A response may have several rows. `added` is true if the response has the entry.
    """
    pairs = successive_responses(responses)
    target = F.struct(*RID, "domain", "fetched_at", F.col("previous.fetched_at").alias("prev_fetched_at")).alias("target")
    own = pairs.select(*RID, target, F.lit(True).alias("has"))
    next_one = pairs.select(*[F.col(f"previous.{c}").alias(c) for c in RID], target, F.lit(False).alias("has"))
    sets = entries.groupBy(*RID).agg(F.flatten(F.collect_list("entries")).alias("entries"))
    met = sets.join(own.unionByName(next_one), RID)

    def of(has: bool) -> Column:
        return F.flatten(F.collect_list(F.when(F.col("has") == has, F.col("entries"))))

    def only_in(one: str, other: str, added: bool) -> Column:
        return F.transform(F.array_except(one, other), lambda entry: F.struct(entry.alias("entry"), F.lit(added).alias("added")))

    sides = met.groupBy("target").agg(of(True).alias("now"), of(False).alias("then"))
    changed = sides.select("target", F.inline(F.concat(only_in("now", "then", True), only_in("then", "now", False))))
    values = [F.split_part("entry", F.lit("\n"), F.lit(n)).alias(c) for n, c in enumerate(columns, 1)]
    return changed.select(*[f"target.{c}" for c in RID], *values, "target.domain", "target.fetched_at", "target.prev_fetched_at", "added")


def block_changes(responses: DataFrame) -> DataFrame:
    """Responses from which on a site bars a crawler from all its pages, or no longer does; `blocked` is the new state.

    A crawler that a response doesn't name isn't barred.
    """
    blocked = barring_responses(responses).withColumnRenamed("agents", "entries")
    return entry_changes(responses, blocked, ["user_agent"]).withColumnRenamed("added", "blocked")


def rule_changes(responses: DataFrame) -> DataFrame:
    """Rules, as crawler, directive and path, that a response adds or drops."""

    def entries(directive: str, paths: str) -> Column:
        return F.transform(paths, lambda path: F.concat_ws("\n", "user_agent", F.lit(directive), path))

    rules = response_policies(responses).select(*RID, F.concat(entries(DISALLOW_KEY, "disallows"), entries(ALLOW_KEY, "allows")).alias("entries"))
    return entry_changes(responses, rules, ["user_agent", "directive", "path"])
