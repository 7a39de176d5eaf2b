"""What the robots.txt operators shuffle: a response's lines stay together, so none is sent by itself."""

from __future__ import annotations

import pytest

from robocount.operators import policies, policy_changes
from robocount.operators.permissions import url_permissions
from robocount.operators.robots import rule_counts
from robocount.schemas import RESPONSES

OPERATORS = {
    "site_policies": policies.site_policies,
    "rule_changes": policy_changes.rule_changes,
    "blocked_agents": lambda responses: policies.blocked_agents(policies.site_policies(responses)),
    "rule_values": policies.rule_values,
    "block_changes": policy_changes.block_changes,
    "disallowed_paths": lambda responses: policies.disallowed_paths(policies.rule_values(responses)),
    "crawl_delays": policies.crawl_delays,
}


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_no_line_is_shuffled_alone(spark, name):
    plan = _plan(OPERATORS[name](spark.createDataFrame([], RESPONSES)))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not [line for line in keys if "line#" in line]


def test_block_changes_shuffle_no_paths(spark):
    plan = _plan(policy_changes.block_changes(spark.createDataFrame([], RESPONSES)))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not [line for line in keys if "groups#" in line or "user_agent#" in line]


def test_sticky_counts_search_a_response_once(spark):
    plan = _plan(rule_counts(spark.createDataFrame([], RESPONSES), sticky=True))
    blocks = [line for line in plan.splitlines() if "posexplode" in line]
    assert blocks and not [line for line in blocks if "array_position" in line]


def test_permissions_broadcast_no_rules(spark):
    policies = spark.createDataFrame([("a.test", "*", ["/a"], [])], "domain string, user_agent string, disallows array<string>, allows array<string>")
    urls = spark.createDataFrame([("a.test", "/ab")], "domain string, path string")
    assert "BroadcastExchange" not in _plan(url_permissions(urls, policies, "ant"))


def test_permissions_shuffle_no_beginnings_of_urls(spark):
    policies = spark.createDataFrame([("a.test", "*", ["/a"], [])], "domain string, user_agent string, disallows array<string>, allows array<string>")
    urls = spark.createDataFrame([("a.test", "/ab")], "domain string, path string")
    keys = [line for line in _plan(url_permissions(urls, policies, "ant")).splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not [line for line in keys if "head#" in line]


def test_rule_changes_shuffle_no_crawler_alone(spark):
    plan = _plan(policy_changes.rule_changes(spark.createDataFrame([], RESPONSES)))
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not [line for line in keys if "groups#" in line or "user_agent#" in line]
