"""Column functions checked against the Python they stand in for.

The URIs, dates and status lines are made up for the test, odd forms included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from robocount.functions import (
    archive_name,
    decode_body,
    fetch_timestamp,
    http_status,
    strip_line,
    target_domain,
    warc_header,
)

LINES = ["  a  ", "\tb\r", "\x0bc\x0c", "\x1cd\x1d\x1e\x1f", "\x85e\xa0", "", "   ", "x y", "\r\n"]


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_line_is_python_strip(spark):
    got = [r[0] for r in _one_column(spark, LINES).select(strip_line("v")).collect()]
    assert got == [s.strip() for s in LINES]


def test_decode_body_is_latin1(spark):
    bodies = [bytes(range(256)), b"", b"\xef\xbb\xbfcaf\xc3\xa9", None]
    got = [r[0] for r in _one_column(spark, bodies, "binary").select(decode_body("v")).collect()]
    assert got == [b.decode("latin-1") if b is not None else None for b in bodies]


def test_target_domain_odd_forms(spark):
    cases = {
        "http://Example.TEST/robots.txt": "example.test",
        "<https://user:pw@Host.test:8080/robots.txt>": "host.test",
        "http://[2001:db8::1]:80/robots.txt": "[2001:db8::1]",
        "https://under_score.test/robots.txt": "under_score.test",
        "http://xn--bcher-kva.test/robots.txt": "xn--bcher-kva.test",
        "not a uri": None,
        None: None,
    }
    got = [r[0] for r in _one_column(spark, list(cases)).select(target_domain("v")).collect()]
    assert got == list(cases.values())


def test_fetch_timestamp_forms(spark):
    cases = {
        "2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-03-01 10:00:00": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T25:00:00Z": None,
        "yesterday": None,
        None: None,
    }
    got = [r[0] for r in _one_column(spark, list(cases)).select(fetch_timestamp("v")).collect()]
    assert got == list(cases.values())


def test_http_status(spark):
    cases = {"HTTP/1.1 200 OK\r\nA: b": 200, "HTTP/1.0 404": 404, "HTTP/2 301 Moved": 301, "garbage": None, None: None}
    got = [r[0] for r in _one_column(spark, list(cases)).select(http_status("v")).collect()]
    assert got == list(cases.values())


def test_archive_name_and_header_lookup(spark):
    paths = ["s3://bucket/crawl/segments/x/robotstxt/a.warc.gz", "b.warc.gz", "https://h.test/p/c.warc.gz"]
    got = [r[0] for r in _one_column(spark, paths).select(archive_name("v")).collect()]
    assert got == ["a.warc.gz", "b.warc.gz", "c.warc.gz"]
    frame = spark.createDataFrame([({"warc-type": "response"},)], "h map<string,string>")
    row = frame.select(warc_header("h", " WARC-Type "), warc_header(F.col("h"), "missing")).first()
    assert tuple(row) == ("response", None)


def test_hosts_and_dates_by_hand(spark):
    uris = [("http://user@/robots.txt", None), ("http://user:pw@Host.test:80/", "host.test"), ("<https://a_b.test/x@y>", "a_b.test")]
    dates = [("2024-03-01T10:00:00Z", True), ("2024-03-01T10:00:00Z\n", False), ("2024-02-30T10:00:00Z", False)]
    frame = spark.createDataFrame([(u, d) for (u, _), (d, _) in zip(uris, dates, strict=True)], "uri string, date string")
    got = frame.select(target_domain("uri").alias("host"), fetch_timestamp("date").isNotNull().alias("read")).collect()
    assert [r.host for r in got] == [host for _, host in uris]
    assert [r.read for r in got] == [read for _, read in dates]
