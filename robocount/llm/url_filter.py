"""URL filter: site rules first, then two character language models.

URLs that a rule allows or blocks train one smoothed variable-order Markov model each. A URL that no
rule fits is judged by the difference of its log-likelihoods under the two, divided by its length,
against a threshold calibrated on rule-judged URLs that neither model has seen.

The models are tables: one row for every distinct context and character of the corpus, with no cap on
them. They are counted, smoothed and looked up by grouping and joining. The joins are told to shuffle: a model
grows with the corpus, and its files are much smaller than what a broadcast of it takes on Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from robocount.llm.tables import saved

#: Characters of context, and the weight of the shorter context's estimate against the counts.
CONTEXT = 5
PRIOR_WEIGHT = 2.0
#: Chance of a character before anything is counted.
FLOOR = 1 / 256
#: One in so many rule-judged URLs calibrates the threshold and trains nothing.
HELD_BACK = 4
#: Scores are calibrated in steps of this size, between these limits.
SCORE_STEP, SCORE_LIMIT = 0.01, 20.0
#: Padding before the first character of a URL.
START = "\u0002"


@dataclass(frozen=True)
class Rule:
    """`verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and what follows the path; all empty for null and for text without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    past_host = F.substr(rest, F.length(host) + 1)
    path = F.regexp_extract(past_host, r"^[^?#]*", 0)
    return F.translate(host, upper, upper.lower()), path, F.substr(past_host, F.length(path) + 1)


def _grams(site: Column) -> Column:
    """Every character of the text with the CONTEXT characters before it."""
    padded = F.concat(F.lit(START * CONTEXT), site)
    places = F.when(F.length(site) > 0, F.sequence(F.lit(1), F.length(site)))
    return F.transform(places, lambda i: F.substr(padded, i, F.lit(CONTEXT + 1)))


def character_models(sites: DataFrame) -> DataFrame:
    """(gram, ratio): log-likelihood ratio of each gram's last character after the others.

    `sites` has `grams` and `verdict`, null where no rule fits: such grams get a row without adding
    to the counts. Orders run from none to CONTEXT characters; each one's estimate is its counts
    plus PRIOR_WEIGHT times that of the context one shorter.
    """
    sides = ("allow", "block")
    counts = [F.count_if(F.col("verdict") == side).alias(side) for side in sides]
    whole = saved(sites.select("verdict", F.explode("grams").alias("gram")).groupBy("gram").agg(*counts), "url-grams")
    model = None
    for order in range(CONTEXT + 1):
        seen = whole.groupBy(F.substr("gram", F.lit(CONTEXT + 1 - order), F.lit(order + 1)).alias("gram"))
        seen = seen.agg(*(F.sum(side).alias(side) for side in sides))
        context = F.substr("gram", F.lit(1), F.lit(order))
        totals = seen.groupBy(context.alias("context")).agg(*(F.sum(side).alias(f"{side}_all") for side in sides))
        level = seen.withColumn("context", context).join(totals.hint("merge"), "context")
        if model is None:
            level = level.withColumns({f"{side}_before": F.lit(FLOOR) for side in sides})
        else:
            shorter = model.select(F.col("gram").alias("shorter"), *(F.col(f"{side}_p").alias(f"{side}_before") for side in sides))
            level = level.withColumn("shorter", F.substr("gram", F.lit(2), F.lit(order))).join(shorter.hint("merge"), "shorter")
        model = level.select(
            "gram",
            *(
                ((F.col(side) + PRIOR_WEIGHT * F.col(f"{side}_before")) / (F.col(f"{side}_all") + PRIOR_WEIGHT)).alias(f"{side}_p")
                for side in sides
            ),
        )
    return saved(model.select("gram", F.log(F.col("allow_p") / F.col("block_p")).alias("ratio")), "url-model")


def _threshold(judged: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, weighing both sides alike.

    Any cut between two neighbouring scores parts them alike; the one nearest 0, where neither model
    is preferred, is taken. The driver gets one row per step of the score, at most 2 * SCORE_LIMIT / SCORE_STEP.
    """
    step = F.round(F.greatest(F.lit(-SCORE_LIMIT), F.least(F.lit(SCORE_LIMIT), "score")) / SCORE_STEP).cast("int")
    sides = [F.count_if(F.col("verdict") == side).alias(side) for side in ("allow", "block")]
    rows = sorted(judged.groupBy(step.alias("step")).agg(*sides).collect())
    allowed, blocked = sum(r.allow for r in rows), sum(r.block for r in rows)
    if not allowed or not blocked:
        return 0.0
    best, cut, low_allowed, low_blocked = -1.0, 0.0, 0, 0
    for row, after in zip(rows, [*rows[1:], None], strict=True):
        low_allowed, low_blocked = low_allowed + row.allow, low_blocked + row.block
        right = low_blocked / blocked + (allowed - low_allowed) / allowed
        if after and right >= best:
            nearest = min(max(0.0, row.step + 0.5), after.step - 0.5) * SCORE_STEP
            if right > best or abs(nearest) < abs(cut):
                best, cut = right, nearest
    return cut


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Each row's key, `host`, `path`, `rule`, `verdict` and `score`.

    The longest fitting rule decides; elsewhere `rule` is null, and the verdict is allow when the
    score reaches the threshold. Rules look at host and path, the models at the whole URL past its scheme. Rows come back one for one, with repeated and null keys as they are.
    A URL without host and path scores 0, and so does every URL when no rule fits any; if the rules
    only allow or only block, the threshold is 0. Other columns are ignored, whatever their names.
    """
    host, path, rest = url_parts(F.col(url).cast("string"))
    sites = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), rest.alias("rest"))
    by_length = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != "block"))
    name = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.name)) for r in by_length), F.lit(None).cast("string"))
    ruled = F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(r.verdict)) for r in by_length), F.lit(None).cast("string"))
    trains = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_BACK)) != 0
    sites = sites.select("*", name.alias("rule"), ruled.alias("ruled"), trains.alias("trains"), F.monotonically_increasing_id().alias("row"))
    sites = saved(sites, "urls")
    grams = _grams(F.concat("host", "path", "rest"))
    model = character_models(sites.select(grams.alias("grams"), F.when(F.col("trains"), F.col("ruled")).alias("verdict")))
    scores = sites.select("row", F.explode(grams).alias("gram")).join(model.hint("merge"), "gram").groupBy("row").agg(F.avg("ratio").alias("mean"))
    scored = sites.join(scores.hint("merge"), "row", "left").withColumn("score", F.coalesce("mean", F.lit(0.0)))
    scored = saved(scored, "url-scores")
    cut = _threshold(scored.where(~F.col("trains")).select("score", F.col("ruled").alias("verdict")))
    verdict = F.coalesce("ruled", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored.select(F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score")
