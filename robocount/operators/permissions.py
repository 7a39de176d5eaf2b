"""Which URLs a crawler may fetch under each site's robots.txt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _head() -> Column:
    """What a rule's paths all begin with: its text up to a `*` or a final `$`."""
    return F.regexp_replace(F.substring_index("rule", "*", 1), r"\$\z", "")


def _inner() -> Column:
    """What a rule's paths all contain: its text between the first `*` and the next, or a final `$`."""
    return F.regexp_replace(F.split_part("rule", F.lit("*"), F.lit(2)), r"\$\z", "")


def _pattern() -> Column:
    """The LIKE pattern of a rule with a `*`, any text, or a final `$`, the path's end; null for one without."""
    literal = F.regexp_replace(F.regexp_replace("rule", r"\$\z", ""), r"([\\%_])", r"\\$1")
    pattern = F.concat(F.replace(literal, F.lit("*"), F.lit("%")), F.when(F.col("rule").endswith("$"), "").otherwise("%"))
    return F.when(F.col("rule").rlike(r"\*|\$\z"), pattern)


def url_permissions(urls: DataFrame, policies: DataFrame, agent: str) -> DataFrame:
    """`allowed` and the deciding `rule` of each URL of `urls` (`domain`, `path`) for a crawler.

    `policies` are those of `site_policies`. The site's rules for `agent` apply, else those for `*`. The longest
    matching rule decides, an allow before a disallow of equal length. A URL that no rule matches is allowed, with
    a null rule, and so is /robots.txt.

    URLs meet their site's rules in one join, and only rules that match go on. LIKE compiles its pattern for every
    pair, so it runs last, on paths that have a rule's literal texts. Matches are dealt out by URL, so the URLs of
    a large site can be split over tasks. Rules repeat so much that their files are far smaller than their rows, so
    the joins are told to shuffle; by the files' size Spark would send them whole to every task.
    """
    of_site = policies.where(F.col("user_agent").isin(agent, "*")).groupBy("domain")
    applied = of_site.agg(F.max_by(F.struct("disallows", "allows"), F.col("user_agent") == agent).alias("own"))
    sides = applied.select("domain", F.stack(F.lit(2), F.lit(False), "own.disallows", F.lit(True), "own.allows").alias("allows", "rules"))
    rules = sides.select("domain", "allows", F.explode("rules").alias("rule"))
    rules = rules.select("*", _head().alias("head"), _inner().alias("inner"), _pattern().alias("pattern"))
    pages = urls.select("domain", "path").distinct().where("path != '/robots.txt'")
    fits = "startswith(path, head) AND contains(path, inner) AND (pattern IS NULL OR path LIKE pattern)"
    met = pages.join(rules.hint("merge"), "domain").where(fits)
    order = F.struct((-F.length("rule")).alias("order"), (~F.col("allows")).alias("barred"), F.col("rule").alias("rule"))
    decided = met.select("domain", "path", order.alias("match")).repartition("domain", "path").groupBy("domain", "path").agg(F.min("match").alias("first"))
    allowed = ~F.coalesce(F.col("first.barred"), F.lit(False))
    return urls.join(decided.hint("merge"), ["domain", "path"], "left").select("domain", "path", allowed.alias("allowed"), F.col("first.rule").alias("rule"))
