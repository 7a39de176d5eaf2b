"""Parsing bodies inside tasks. The robots.txt bodies are made up for the test."""

from __future__ import annotations

import collections
import random

import pytest

from robocount.operators import bodies, policies
from robocount.operators.robots import rule_counts
from robocount.schemas import RESPONSES


def test_rules_keep_their_line_numbers_and_agents():
    body = b"Disallow: /first\n\n \xa0User-agent: a:b \r\nAllow:/x:y # why\nallow: /no\nDisallow :/no\n\tCrawl-delay:\n"
    parse = bodies.rules(["Allow", "Disallow", "Crawl-delay"])
    assert list(parse(body)) == [(0, None, "Disallow", "/first"), (3, "a", "Allow", "/x:y"), (6, "a", "Crawl-delay", "")]
    assert not list(parse(None)) and not list(parse(b""))


def test_groups_share_rules_between_neighbouring_agents():
    body = b"\xef\xbb\xbfUSER-AGENT: A/2\rUser-agent: \xc9b\r\n\r\n# note\nDisallow : /a#b\nallow:\nUser-agent: c\nUser-agent: #\n"
    assert list(bodies.groups(body)) == [(["a", "\xc9b"], ["/a"], []), (["c"], [], [])]


@pytest.mark.parametrize("operator", [rule_counts, policies.rule_values, policies.response_policies])
def test_each_body_is_parsed_once_outside_the_query_plan(spark, operator):
    plan = operator(spark.createDataFrame([], RESPONSES))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "lambda" not in plan.partition("MapInArrow")[2]


def test_many_rules_are_packed_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(bodies, "TOGETHER", 2)
    names, texts = ["a", "b", "c", "d"], [b"Allow: /1\nAllow: /2\nAllow: /3", None, b"Allow: /4", b""]
    batch = pa.RecordBatch.from_arrays([pa.array(names), pa.array(texts, pa.binary())], ["name", "body"])
    parts = list(bodies.parse_batches(iter([batch]), bodies.rules(["Allow"]), bodies.RULES_TYPE))
    assert [part.num_rows for part in parts] == [1, 3]
    found = {row["name"]: [rule["value"] for rule in row["parsed"]] for part in parts for row in part.to_pylist()}
    assert found == {"a": ["/1", "/2", "/3"], "b": [], "c": ["/4"], "d": []}


def test_neighbouring_rules_of_an_agent_are_one_text():
    body = b"Allow: /a\nUser-agent: ant\nAllow: /b # why\nDisallow:\n\nAllow: /c:d\nUser-agent: bee\nAllow: /e"
    runs = [(0, None, "Allow:/a"), (2, "ant", "Allow:/b\nDisallow:"), (5, "ant", "Allow:/c:d"), (7, "bee", "Allow:/e")]
    parse = bodies.rule_runs(["Allow", "Disallow"])
    assert list(parse(body)) == runs and not list(parse(None)) and not list(parse(b"<p>"))


def test_rule_values_of_copies_and_odd_bodies(spark):
    pick = random.Random(8)
    pieces = [b"User-agent:", b"Allow:", b"Disallow: ", b"Crawl-delay:", b"\n", b"\n", b"\r\n", b" /a", b"#", b"ant", b" ", b":", b"\xe9\x85", b"<p>"]
    texts = [None, b"", *[b"".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(500)]]
    rows = [("f", number, None, 200, "u", None, text) for number, text in enumerate(texts)]
    # Rows without a number are the same response only if they have the same rules.
    rows += [("f", None, None, 200, "u", None, b"Allow:" + path) for path in (b"/1", b"/1 # why", b"/2")]
    parse = bodies.rules(["Allow", "Disallow", "Crawl-delay"])
    expected = [(number, *rule) for number, text in enumerate(texts) for rule in parse(text)]
    expected += [(None, 0, None, "Allow", path) for path in ("/1", "/2")]
    found = policies.rule_values(spark.createDataFrame(rows * 2, RESPONSES).repartition(3))
    found = found.select("record_index", "pos", "user_agent", "key", "value").collect()
    assert collections.Counter(map(tuple, found)) == collections.Counter(expected)
