"""What robots.txt files say: rule values, crawl delays, sitemaps and policies per crawler.

Bodies are parsed inside their row, and copies of a record are dropped from the small parsed rows, so
no payload is shuffled. A response's rules stay together in arrays until its copies are gone, so its
identity is shuffled once and not with every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from robocount.functions import ALLOW_KEY, DISALLOW_KEY, USER_AGENT_KEY, decode_body, fetch_date, is_ok, strip_line
from robocount.operators import bodies
from robocount.operators.robots import parsed_bodies

RID = ["file_name", "record_index"]
CRAWL_DELAY_KEY = "Crawl-delay"
#: The three bytes of a UTF-8 byte-order mark, read as Latin-1.
BYTE_ORDER_MARK = "ï»¿"
#: Rules that bar a crawler from a whole site.
WHOLE_SITE = ("/", "/*")


def _key(line: Column) -> Column:
    """Text before the first colon; null without a colon."""
    return F.when(line.contains(":"), F.split_part(line, F.lit(":"), F.lit(1)))


def _after_colon(line: Column) -> Column:
    """All text after the first colon, later colons included."""
    return F.substr(line, F.instr(line, ":") + 1)


def _lower(text: Column) -> Column:
    """Text with A-Z lower-cased and all else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parsed_lines(responses: DataFrame, lines: Column, wanted) -> DataFrame:
    """(response, fetched_at, domain, pos, line) of the lines of 200 bodies for which `wanted` holds, copies dropped."""
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("pos"), line.alias("line")))
    kept = F.filter(numbered, lambda entry: F.coalesce(wanted(entry["line"]), F.lit(False)))
    ok = responses.where(is_ok("http_code") & F.col("body").isNotNull())
    return ok.select(*RID, "fetched_at", "domain", F.inline(kept)).dropDuplicates()


def _stripped_lines() -> Column:
    return F.transform(F.split(decode_body("body"), "\n", -1), strip_line)


def rule_values(responses: DataFrame, keys=(ALLOW_KEY, DISALLOW_KEY, CRAWL_DELAY_KEY)) -> DataFrame:
    """Every line with one of `keys`, with its value and the agent it applies to.

    Keys count only when spelled exactly so. The value is the text after the first colon up to a `#`,
    stripped; it may be empty. `responses` are typed responses, with or without copies.

    Neighbouring rules stay together as one text until copies are gone, which is far smaller than a row for each.
    """
    columns = [*RID, "fetched_at", "domain"]
    ok = responses.where(is_ok("http_code") & F.col("body").isNotNull())
    schema = "first:int, user_agent:string, lines:string"
    parsed = parsed_bodies(ok, columns, F.col("body"), bodies.rule_runs(keys), bodies.RUNS_TYPE, schema)
    runs = parsed.where(F.size("parsed") > 0).dropDuplicates().select(*columns, F.inline("parsed"))
    rules = runs.select(*columns, "first", "user_agent", F.posexplode(F.split("lines", "\n")).alias("place", "rule"))
    return rules.select(
        *RID, (F.col("first") + F.col("place")).alias("pos"), "fetched_at", "domain", "user_agent",
        F.substring_index("rule", ":", 1).alias("key"), _after_colon(F.col("rule")).alias("value"), fetch_date("fetched_at").alias("fetch_date"),
    )


def disallowed_paths(values: DataFrame) -> DataFrame:
    """Per agent and disallowed path, the sites with that rule, ranked within the agent.

    An agent such as `*` can hold most paths, so ranks come from a table of how many paths have each
    number of sites, never from a sort of all paths of one agent.
    """
    rules = values.where((F.col("key") == DISALLOW_KEY) & (F.col("value") != "") & F.col("domain").isNotNull())
    paths = rules.groupBy("user_agent", F.col("value").alias("path")).agg(F.count_distinct("domain").alias("sites"))
    levels = paths.groupBy(F.col("user_agent").alias("agent"), F.col("sites").alias("level")).agg(F.count(F.lit(1)).alias("paths"))
    above = Window.partitionBy("agent").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select("agent", "level", (F.coalesce(F.sum("paths").over(above), F.lit(0)) + 1).alias("rank"))
    same = F.col("user_agent").eqNullSafe(F.col("agent")) & (F.col("sites") == F.col("level"))
    return paths.join(ranks, same).select("user_agent", "path", "sites", "rank")


def current_responses(responses: DataFrame) -> DataFrame:
    """(domain, file_name, record_index) of each site's latest 200 response with a known time."""
    ok = responses.where(is_ok("http_code") & F.col("domain").isNotNull() & F.col("fetched_at").isNotNull())
    latest = ok.groupBy("domain").agg(F.max(F.struct("fetched_at", *RID)).alias("latest"))
    return latest.select("domain", *[F.col(f"latest.{c}").alias(c) for c in RID])


def crawl_delays(responses: DataFrame) -> DataFrame:
    """Seconds each site's current robots.txt asks each agent to wait, and how many lines say so.

    The greatest readable value counts; it is null when no line of the agent has one.
    """
    delays = rule_values(responses, (CRAWL_DELAY_KEY,))
    current = delays.join(current_responses(responses), ["domain", *RID], "left_semi")
    seconds = F.when(F.col("value").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("value").try_cast("double"))
    return current.groupBy("domain", "user_agent").agg(F.max(seconds).alias("crawl_delay"), F.count(F.lit(1)).alias("lines"))


def sitemaps(responses: DataFrame) -> DataFrame:
    """Sitemaps that each site lists: first and last time seen, and whether its current robots.txt has them."""
    lines = _parsed_lines(
        responses.where(F.col("domain").isNotNull()), _stripped_lines(), lambda line: _lower(strip_line(_key(line))) == "sitemap"
    )
    bare = F.regexp_replace(strip_line(_after_colon(F.col("line"))), r"^<|>\z", "")
    listed = lines.withColumn("sitemap", bare).where("sitemap != ''")
    current = current_responses(responses).withColumn("current", F.lit(True))
    return (
        listed.join(current, ["domain", *RID], "left")
        .groupBy("domain", "sitemap")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.coalesce(F.max("current"), F.lit(False)).alias("is_current"),
        )
    )


def misspelled_keys(responses: DataFrame) -> DataFrame:
    """Keys that mean a counted directive but are spelled differently, so that their rules aren't counted."""

    def meant(key: Column) -> Column:
        bare = _lower(strip_line(F.regexp_replace(key, f"^{BYTE_ORDER_MARK}", "")))
        directive = F.lit(None).cast("string")
        for name in (USER_AGENT_KEY, ALLOW_KEY, DISALLOW_KEY):
            directive = F.when((bare == name.lower()) & (key != name), F.lit(name)).otherwise(directive)
        return directive

    lines = _parsed_lines(responses, F.transform(_stripped_lines(), _key), lambda key: meant(key).isNotNull())
    return lines.groupBy(F.col("line").alias("key"), meant(F.col("line")).alias("directive")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct(*RID).alias("responses"), F.count_distinct("domain").alias("sites")
    )


def site_policies(responses: DataFrame) -> DataFrame:
    """Each site's current allowed and disallowed paths per crawler (see `response_policies`).

    Of each site a task passes on only its latest response, so older ones are never shuffled.
    """
    known = _rule_groups(responses.where(F.col("fetched_at").isNotNull()))
    latest = known.groupBy("domain").agg(F.max_by(F.struct("fetched_at", "groups"), F.struct("fetched_at", *RID)).alias("latest"))
    return _merged(latest.select("domain", "latest.*"), ["domain", "fetched_at"]).select("domain", "user_agent", "fetched_at", "disallows", "allows")


def response_policies(responses: DataFrame) -> DataFrame:
    """Each response's allowed and disallowed paths per crawler, read as the robots.txt standard says.

    Keys count in any case, comments go, and User-agent lines without a rule between them share the
    rules that follow. Crawlers are named by their product token in lower case.

    Copies meet by the response's identity alone, so its rules can be merged, and grouped by response later on,
    where they are.
    """
    said = F.collect_set(F.struct("domain", "fetched_at", "groups"))
    return _merged(_rule_groups(responses).groupBy(*RID).agg(said.alias("said")).select(*RID, F.inline("said")), [*RID, "domain", "fetched_at"])


def _rule_groups(responses: DataFrame) -> DataFrame:
    """Successful responses of named sites, copies included, with `groups`: crawlers and the paths they share."""
    ok = responses.where(is_ok("http_code") & F.col("domain").isNotNull())
    schema = "agents:array<string>, disallows:array<string>, allows:array<string>"
    parsed = parsed_bodies(ok, [*RID, "domain", "fetched_at"], F.col("body"), bodies.groups, bodies.GROUPS_TYPE, schema)
    return parsed.withColumnRenamed("parsed", "groups")


def _merged(responses: DataFrame, columns: list[str]) -> DataFrame:
    """One row per response, known by `columns`, and crawler, with the paths of all its groups."""
    named = responses.select(*columns, F.inline("groups")).select(*columns, F.explode("agents").alias("user_agent"), "disallows", "allows")
    return named.groupBy(*columns, "user_agent").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("disallows", "allows")]
    )


def barred() -> Column:
    """Whether a policy bars its crawler from the whole site."""
    return F.arrays_overlap("disallows", F.array(*map(F.lit, WHOLE_SITE))) & (F.size("allows") == 0)


def barring_responses(responses: DataFrame) -> DataFrame:
    """Successful responses that bar crawlers from the whole site, with these `agents`, copies dropped.

    The same crawlers as in the policies that :func:`barred` holds for, but found within each row, so that no
    path is shuffled.
    """

    def named(wanted) -> Column:
        return F.flatten(F.transform(F.filter("groups", wanted), lambda group: group["agents"]))

    barring = named(lambda group: F.arrays_overlap(group["disallows"], F.array(*map(F.lit, WHOLE_SITE))))
    agents = F.array_except(barring, named(lambda group: F.size(group["allows"]) > 0))
    return _rule_groups(responses).select(*RID, agents.alias("agents")).where(F.size("agents") > 0).dropDuplicates()


def blocked_agents(policies: DataFrame) -> DataFrame:
    """Per crawler, the sites that name it and those that bar it from the whole site."""
    counted = policies.groupBy("user_agent").agg(F.count(F.lit(1)).alias("sites"), F.count_if(barred()).alias("blocking_sites"))
    return counted.withColumn("blocking_share", F.col("blocking_sites") / F.col("sites"))
