"""URL filter: parsing, rules, the smoothed models against a plain count, and held-out accuracy."""

from __future__ import annotations

import collections
import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from robocount.llm import url_filter
from robocount.llm.tables import saved
from robocount.llm.url_filter import CONTEXT, FLOOR, PRIOR_WEIGHT, START, Rule

RULES = [Rule("allow", "org", "/"), Rule("block", "shop.org", "/x"), Rule("block", "com", "/")]


def test_hosts_rules_and_odd_rows(spark):
    urls = ["http://A.Shop.ORG/Xy?q#f", "http://a.shop.org/xy", "no scheme", None, "", "x://eshop.org", "http://org/", "http://c.com#/"]
    rows = [Row(page_id=i, url=u, host="clash", gram=1) for i, u in enumerate(urls)] + [Row(page_id=1, url=urls[1], host="", gram=2)]
    out = url_filter.judge_urls(spark.createDataFrame(rows), RULES)
    got = collections.Counter((r.page_id, r.host, r.path, r.rule) for r in out.collect())
    assert got == {
        (0, "a.shop.org", "/Xy", "org/"): 1, (1, "a.shop.org", "/xy", "shop.org/x"): 2, (2, "", "", None): 1, (3, "", "", None): 1,
        (4, "", "", None): 1, (5, "eshop.org", "", None): 1, (6, "org", "/", "org/"): 1, (7, "c.com", "", None): 1,
    }
    assert {r.verdict for r in out.collect()} <= {"allow", "block"}
    assert url_filter.judge_urls(spark.createDataFrame(rows).limit(0), RULES).count() == 0


def test_models_match_a_plain_count(spark):
    texts = [("allow", "abcab"), ("allow", "abd"), ("block", "bcb"), (None, "zab"), ("block", "abcab")]
    sites = spark.createDataFrame(texts, "verdict string, site string")
    model = url_filter.character_models(sites.select("verdict", url_filter._grams(F.col("site")).alias("grams")))
    counts = {"allow": collections.Counter(), "block": collections.Counter()}
    grams = set()
    for verdict, text in texts:
        padded = START * CONTEXT + text
        for i in range(CONTEXT, len(padded)):
            grams.add(padded[i - CONTEXT : i + 1])
            for order in range(CONTEXT + 1):
                if verdict:
                    counts[verdict][padded[i - order : i + 1]] += 1
                    counts[verdict]["context", padded[i - order : i]] += 1

    def chance(side, gram):
        before = chance(side, gram[1:]) if len(gram) > 1 else FLOOR
        return (counts[side][gram] + PRIOR_WEIGHT * before) / (counts[side]["context", gram[:-1]] + PRIOR_WEIGHT)

    got = {r.gram: r.ratio for r in model.collect()}
    assert got.keys() == grams
    for gram, ratio in got.items():
        assert math.isclose(ratio, math.log(chance("allow", gram) / chance("block", gram)), abs_tol=1e-9)


def test_unruled_urls_follow_their_likeness(spark):
    good = [f"http://s{i % 7}.org/guide/chapter{i}" for i in range(150)]
    bad = [f"http://s{i % 7}.com/casino/win{i}" for i in range(150)]
    new = [f"http://s{i % 7}.net/{part}{i}" for i in range(40) for part in ("guide/chapter", "casino/win")]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id int, url string")
    out = url_filter.judge_urls(pages, [Rule("allow", "org", "/"), Rule("block", "com", "/")]).where("rule is null").collect()
    right = sum((r.verdict == "allow") == ("guide" in r.path) for r in out)
    assert len(out) == 80 and right >= 76


def test_models_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(frame, label):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return saved(frame, label)

    monkeypatch.setattr(url_filter, "saved", noted)
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.com/y"), (3, "http://c.net/z")], "page_id long, url string")
    assert url_filter.judge_urls(pages, RULES).count() == 3
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastExchange" in plan for plan in plans)
