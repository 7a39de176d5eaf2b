"""What plans must not do: expand rows for distinct counts, or shuffle lines and payloads."""

from __future__ import annotations

import re

from robocount.plans import crawl


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_statistics_have_one_distinct_count(spark, data_dir):
    for report in (crawl.daily_statistics, crawl.daily_crawl_statistics):
        assert "Expand" not in _plan(report(spark, f"{data_dir}/sf0.001"))


def test_lines_are_not_shuffled(spark, data_dir):
    plan = _plan(crawl.split_directives(spark, f"{data_dir}/sf0.001"))
    assert set(re.findall(r"hashpartitioning\(([^#]+)#", plan)) <= {"file_name"}
    shuffled = re.split(r"\+- Exchange hashpartitioning", plan)[1:]
    assert all("payload" not in part for part in shuffled)
