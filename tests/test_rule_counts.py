"""Rule counting checked against a plain-Python count of the same bodies.

The robots.txt bodies below are made up for the test; they cover rules before
any agent, repeated agent blocks, consecutive agents, CR line ends, keys in
the wrong case, values with extra colons, non-UTF-8 bytes and empty bodies.
"""

from __future__ import annotations

import collections

import pytest

from robocount.operators import records, robots
from robocount.schemas import WARC_RECORDS

PY_WS = " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"

BODIES = [
    b"User-agent: *\nDisallow: /a\nAllow: /b\nDisallow: /c\n",
    b"Disallow: /before-any-agent\nUser-agent: bot\nDisallow: /x\n",
    b"User-agent: a\nUser-agent: b\nDisallow: /shared\n",
    b"User-agent: a\nDisallow: /1\nUser-agent: b\nAllow: /2\nUser-agent: a\nDisallow: /3\n",
    b"User-agent: crlf\r\nDisallow: /r\r\nAllow: /s\r\n",
    b"user-agent: lower\nDISALLOW: /no\nDisallow: /yes\n",
    b"User-agent: x:y:z\nDisallow: /p:q\n",
    b"\xef\xbb\xbfUser-agent: bom\nDisallow: /bom\nUser-agent: caf\xe9\nAllow: /\xff\n",
    b"",
    b"<html><body>not robots</body></html>",
    b"   \n\t\n: no key\nSitemap: http://example.test/s.xml\n",
    b"User-agent:   spaced   \n  Disallow :/k\nDisallow:\n",
]


def expected_counts(body: bytes) -> dict:
    """(agent) -> [disallow, allow], as the counting rules state it."""
    counts: dict = collections.OrderedDict()
    agent = None
    named = False
    for raw in body.decode("latin-1").split("\n"):
        line = raw.strip(PY_WS)
        if ":" not in line:
            continue
        parts = line.split(":")
        key, value = parts[0], parts[1].strip(PY_WS)
        if key == "User-agent":
            agent = value
            named = True
            counts.setdefault(agent, [0, 0])
        elif key in ("Allow", "Disallow"):
            slot = counts.setdefault(agent, [0, 0])
            slot[0 if key == "Disallow" else 1] += 1
    if not counts and not named:
        counts[None] = [0, 0]
    return counts


def _records(spark, bodies, status="200 OK"):
    rows = []
    for index, body in enumerate(bodies):
        rows.append(
            (
                "test.warc.gz", index, "response", "2024-03-01T10:00:00Z", f"<urn:{index}>",
                f"http://site{index}.test/robots.txt", None, len(body),
                f"HTTP/1.1 {status}\r\nContent-Type: text/plain", body,
            )
        )
    return spark.createDataFrame(rows, WARC_RECORDS)


def _counted(spark, frame):
    out = robots.rule_counts(records.typed_responses(frame))
    got = collections.defaultdict(dict)
    for row in out.collect():
        got[row.record_index][row.user_agent] = [row.disallow_cnt, row.allow_cnt]
    return got


def test_counts_match_plain_python(spark):
    got = _counted(spark, _records(spark, BODIES))
    for index, body in enumerate(BODIES):
        assert got[index] == dict(expected_counts(body)), body


def test_repeated_records_count_once(spark):
    frame = _records(spark, BODIES[:2])
    got = robots.rule_counts(records.typed_responses(frame.unionByName(frame)))
    assert got.count() == sum(len(expected_counts(b)) for b in BODIES[:2])


def test_failed_fetch_gives_one_empty_row(spark):
    out = robots.rule_counts(records.typed_responses(_records(spark, [BODIES[0]], "404 Not Found"))).collect()
    assert len(out) == 1
    row = out[0]
    assert (row.http_code, row.user_agent, row.disallow_cnt, row.allow_cnt) == (404, None, None, None)


def test_sticky_counts_never_below_plain(spark):
    frame = records.typed_responses(_records(spark, BODIES))
    plain = {(r.record_index, r.user_agent): r for r in robots.rule_counts(frame).collect()}
    sticky = {(r.record_index, r.user_agent): r for r in robots.rule_counts_by_window(frame, sticky=True).collect()}
    assert plain.keys() == sticky.keys()
    for key, row in plain.items():
        assert sticky[key].disallow_cnt >= row.disallow_cnt
        assert sticky[key].allow_cnt >= row.allow_cnt


@pytest.mark.parametrize("sticky", [False, True])
def test_window_plan_equals_array_plan(spark, sticky):
    frame = records.typed_responses(_records(spark, BODIES))
    left = robots.rule_counts(frame, sticky=sticky)
    right = robots.rule_counts_by_window(frame, sticky=sticky)
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(map(tuple, right.collect()), key=repr)
