"""Record checks on rows built in the test, one record heavily repeated.

The records are made up for the test: one copied 10,001 times (more than
two chunks of duplicate reports), and single records with each kind of fault.
"""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from robocount.operators.records import DUPLICATE_CHUNK, dedupe_records, validate_records
from robocount.schemas import WARC_RECORDS

GOOD = ("2024-03-01T10:00:00Z", "http://a.test/robots.txt", "HTTP/1.1 200 OK")
SINGLES = [
    ("bad-date", 1, "yesterday", "http://b.test/robots.txt", "HTTP/1.1 200 OK"),
    ("no-status", 2, GOOD[0], "http://c.test/robots.txt", "garbage"),
    ("no-uri", 3, GOOD[0], None, "HTTP/1.1 404 Not Found"),
    ("fine", 4, *GOOD),
]
HOT_COPIES = 2 * DUPLICATE_CHUNK + 1809


def _records(spark):
    hot = spark.range(HOT_COPIES).select(
        F.lit("hot").alias("file_name"),
        F.lit(0).cast("bigint").alias("record_index"),
        F.lit("response").alias("warc_type"),
        F.lit(GOOD[0]).alias("warc_date"),
        F.lit("<urn:hot>").alias("record_id"),
        F.lit(GOOD[1]).alias("target_uri"),
        F.lit(None).cast("string").alias("ip_address"),
        F.lit(0).cast("bigint").alias("content_length"),
        F.lit(GOOD[2]).alias("http_head"),
        F.lit(b"").alias("payload"),
    )
    singles = spark.createDataFrame(
        [(f, i, "response", d, f"<urn:{f}>", u, None, 0, h, b"") for f, i, d, u, h in SINGLES], WARC_RECORDS
    )
    request = spark.createDataFrame([("req", 9, "request", None, "<urn:r>", None, None, 0, None, None)], WARC_RECORDS)
    return hot.unionByName(singles).unionByName(request)


def test_validate_reports_each_extra_copy_and_each_fault(spark):
    got = collections.Counter((r.file_name, r.reason) for r in validate_records(_records(spark)).collect())
    assert got == {
        ("hot", "duplicate"): HOT_COPIES - 1,
        ("bad-date", "bad_date"): 1,
        ("no-status", "no_status"): 1,
        ("no-uri", "no_uri"): 1,
    }


def test_dedupe_keeps_one_copy(spark):
    assert dedupe_records(_records(spark)).count() == 1 + len(SINGLES) + 1
