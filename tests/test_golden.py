"""Golden cases: fixed robots.txt bodies with counts worked out by hand.

The bodies, hosts and agents are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from robocount.operators import records, robots, stats
from robocount.schemas import WARC_RECORDS

TEMPLATES = [
    "User-agent: crow\nCrawl-delay: 9\nDisallow: /tmp\n\nHost: a.example\nUser-agent: owl\nAllow: /nest\nDisallow: /q\nAllow: /r",
    "User-agent: Googlebot\r\nAllow: /a\r\nDisallow: /b\r\nAllow: /c\r\n",
    "User-agent: a\nUser-agent: b\nDisallow: /x\n",
    "Disallow: /early\nUser-agent: *\nDisallow:\n",
    "<html>hello</html>",
    "User-agent: bot7\nDisallow: /a\nUser-agent: *\nAllow: /\nUser-agent: bot7\nDisallow: /b",
    "# User-agent: no\nuser-agent: lower\n  User-agent: café (+http://x.example)\t\nDisallow : /s\nDisallow: /a:b\n"
    "domain: other.example",
]

# (template, agent) -> ((disallow, allow) by default, (disallow, allow) sticky)
EXPECTED = {
    (0, "crow"): ((1, 0), (1, 0)),
    (0, "owl"): ((1, 2), (4, 3)),
    (1, "Googlebot"): ((1, 2), (2, 3)),
    (2, "a"): ((0, 0), (0, 0)),
    (2, "b"): ((1, 0), (1, 0)),
    (3, None): ((1, 0), (1, 0)),
    (3, "*"): ((1, 0), (2, 0)),
    (4, None): ((0, 0), (0, 0)),
    (5, "bot7"): ((2, 0), (3, 2)),
    (5, "*"): ((0, 1), (2, 1)),
    (6, "café (+http"): ((1, 0), (1, 0)),
}


def _responses(spark, status="200 OK"):
    rows = [
        (
            "golden.warc.gz", index, "response", "2031-07-19T23:59:59Z", f"<urn:{index}>",
            "<https://first.example/robots.txt>", None, 0,
            f"HTTP/1.1 {status}\r\nContent-Type: text/plain", body.encode("latin-1"),
        )
        for index, body in enumerate(TEMPLATES)
    ]
    return records.typed_responses(spark.createDataFrame(rows, WARC_RECORDS))


@pytest.mark.parametrize("plan", [robots.rule_counts, robots.rule_counts_by_window])
@pytest.mark.parametrize("sticky", [False, True])
def test_template_counts(spark, plan, sticky):
    counted = plan(_responses(spark), sticky=sticky)
    got = {(r.record_index, r.user_agent): (r.disallow_cnt, r.allow_cnt) for r in counted.collect()}
    assert got == {key: pair[1 if sticky else 0] for key, pair in EXPECTED.items()}


def test_other_status_gives_null_rows(spark):
    got = robots.rule_counts(_responses(spark, "404 Not Found")).collect()
    assert len(got) == len(TEMPLATES)
    assert all((r.user_agent, r.disallow_cnt, r.allow_cnt) == (None, None, None) for r in got)


def test_statistics_of_one_response(spark):
    responses = _responses(spark).where("record_index = 0")
    counted = robots.rule_counts(responses)
    assert {r.domain for r in counted.collect()} == {"first.example"}
    row = stats.stored_statistics(counted, run_date="20310801").first()
    assert row.date == dt.date(2031, 7, 19)
    assert (row.total_errors, row.total_ok, row.total_distinct_ua, row.total_allows, row.total_disallows) == (0, 1, 2, 2, 2)


def test_statistics_input_by_hand(spark):
    days = [dt.datetime(2024, 5, d, 23, 59) for d in (7, 9)]
    rows = [
        (0, 200, "north.example", "GoodBot", 4, 0), (0, 200, "north.example", None, 1, 7), (0, 503, "south.example", None, None, None),
        (1, 200, "south.example", "GoodBot", 0, 2), (1, 200, "west.example", "OtherBot", 9, 1),
    ]
    frame = spark.createDataFrame(
        [("g.warc.gz", i, days[d], code, dom, ua, dis, al, "20240510") for i, (d, code, dom, ua, dis, al) in enumerate(rows)],
        "file_name string, record_index bigint, fetched_at timestamp_ntz, http_code int, domain string, "
        "user_agent string, disallow_cnt bigint, allow_cnt bigint, run_date string",
    )
    got = {r.date: tuple(r)[3:] for r in stats.stored_statistics(frame).collect()}
    assert got == {dt.date(2024, 5, 7): (1, 2, 1, 7, 5), dt.date(2024, 5, 9): (0, 2, 2, 3, 9)}
