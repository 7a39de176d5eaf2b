"""The daily job end to end on small archives built in the test.

Archives and robots.txt bodies are made up for the test. The job writes to a
fresh folder under the session's checkpoint folder and is read back.
"""

from __future__ import annotations

import collections
import gzip

from pyspark.sql import functions as F
from test_warc import warc_record

from robocount.plans import jobs
from robocount.schemas import WARC_ARCHIVES
from robocount.session import scratch_dir
from robocount.sources.fetch import fetch_archives
from robocount.sources.ledger import read_statistics
from robocount.sources.listing import list_archives
from robocount.sources.processed import processed_names
from robocount.sources.rules import read_damaged_records, read_rules
from robocount.sources.warc import scan_archives, scanned_to_records

RUN_DATE = "20240401"


def _archive(n: int) -> bytes:
    body = f"User-agent: bot{n}\nDisallow: /a\nAllow: /b\nUser-agent: *\nDisallow: /c{n}\n".encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n" + body
    ok = warc_record("response", f"http://site{n}.test/robots.txt", block, "application/http; msgtype=response")
    failed = warc_record(
        "response", f"http://down{n}.test/robots.txt", b"HTTP/1.1 503 Busy\r\n\r\n", "application/http; msgtype=response"
    )
    return b"".join(gzip.compress(r) for r in (ok, failed))


def _archives(spark, numbers):
    rows = [(f"/landing/a{n}.warc.gz", f"a{n}.warc.gz", 0, None, _archive(n)) for n in numbers]
    return spark.createDataFrame(rows, WARC_ARCHIVES)


def _store(spark, out):
    rules = collections.Counter(tuple(r) for r in read_rules(spark, jobs.rules_path(out)).drop("run_date").collect())
    ledger = collections.Counter(tuple(r) for r in read_statistics(spark, jobs.statistics_path(out)).collect())
    return rules, ledger


def test_rerun_adds_nothing_and_runs_compose(spark):
    together = scratch_dir(spark, "test-jobs-together")
    added = jobs.run_archives(spark, _archives(spark, [1, 2, 3]), together, run_date=RUN_DATE)
    assert added.count() == 3
    first = _store(spark, together)
    again = jobs.run_archives(spark, _archives(spark, [1, 2, 3]), together, run_date=RUN_DATE)
    assert again.count() == 0
    assert len(processed_names(spark, jobs.statistics_path(together)).inputFiles()) <= 8
    assert _store(spark, together) == first

    apart = scratch_dir(spark, "test-jobs-apart")
    for n in (1, 2, 3):
        jobs.run_archives(spark, _archives(spark, [n]), apart, run_date=RUN_DATE)
    assert _store(spark, apart) == first

    rules, ledger = first
    assert sum(rules.values()) == 9
    totals = [row[3:] for row in ledger]
    assert sorted(totals) == [(1, 1, 2, 1, 2)] * 3


def test_files_and_their_listing_feed_the_jobs(spark, tmp_path):
    for n in (1, 3):
        (tmp_path / f"a{n}.warc.gz").write_bytes(_archive(n))
    files = spark.read.format("binaryFile").load(str(tmp_path))
    assert jobs.run_archives(spark, files, scratch_dir(spark, "test-files"), run_date=RUN_DATE).count() == 2

    (tmp_path / "a2.warc.gz").write_bytes(_archive(2))
    listing = _written(spark, list_archives(spark, str(tmp_path)))
    landed = files.where("path NOT LIKE '%a2.warc.gz'")
    out = scratch_dir(spark, "test-incremental")
    runs = [[r.file_name for r in jobs.run_incremental(spark, listing, landed, out, run_date=RUN_DATE).collect()] for _ in range(4)]
    assert runs == [["a1.warc.gz"], [], ["a3.warc.gz"], []]
    everything = spark.read.format("binaryFile").load(str(tmp_path))
    late = jobs.run_incremental(spark, listing, everything, out, run_date=RUN_DATE).collect()
    assert [r.file_name for r in late] == ["a2.warc.gz"]


def _written(spark, frame):
    location = scratch_dir(spark, "test-listing")
    frame.write.parquet(location)
    return spark.read.parquet(location)


def test_a_date_without_rows_leaves_the_daily_statistics(spark):
    out = scratch_dir(spark, "test-dates")
    rules = jobs.extract_rules(scanned_to_records(scan_archives(_archives(spark, [1]))), RUN_DATE)
    assert jobs.refresh_daily_statistics(spark, out, rules).count() == 1
    moved = rules.withColumns({"fetched_at": F.expr("fetched_at + INTERVAL 1 DAY"), "fetch_date": F.expr("date_add(fetch_date, 1)")})
    assert [str(r.date) for r in jobs.refresh_daily_statistics(spark, out, moved).collect()] == ["2024-03-02"]


def test_archives_named_by_url(spark, tmp_path):
    """Stored, failed and skipped archives; a damaged one keeps its broken record apart."""
    served = {"x/a1.warc.gz": _archive(1), "y/a1.warc.gz": _archive(4), "x/a2.warc.gz": _archive(2)[:-40], "x/a3.warc.gz": _archive(3)}
    for key, content in served.items():
        (tmp_path / key).parent.mkdir(exist_ok=True)
        (tmp_path / key).write_bytes(content)
    keys = [*served, "x/gone.warc.gz", "x/notes.txt", None, "x/a3.warc.gz"]
    listing = spark.createDataFrame([(key and f"s3://bucket/{key}", 1) for key in keys], "path string, size_bytes long")
    out = scratch_dir(spark, "test-urls")
    jobs.run_archives(spark, _archives(spark, [3]), out, run_date="20240331")
    before = _store(spark, out)

    def report(**options):
        done = jobs.ingest_archive_urls(spark, listing, f"file://{tmp_path}/", out, run_date=RUN_DATE, **options)
        return {row.path.removeprefix("s3://bucket/"): tuple(row)[2:6] for row in done.collect()}

    assert report() == {
        "x/a1.warc.gz": ("stored", 2, 3, False),
        "y/a1.warc.gz": ("skipped", None, None, None),  # its name belongs to a lesser key
        "x/a2.warc.gz": ("stored", 1, 2, True),
        "x/a3.warc.gz": ("skipped", None, None, None),
        "x/gone.warc.gz": ("failed", None, None, None),
    }
    rules, ledger = after = _store(spark, out)
    assert before[0] <= rules and before[1] <= ledger and len(ledger) == 3
    damaged = read_damaged_records(spark, jobs.damaged_path(out)).collect()
    assert [(row.file_name, row.record_index, row.record_type, row.run_date) for row in damaged] == [("a2.warc.gz", 1, "response", RUN_DATE)]
    assert damaged[0].error

    assert {status for status, *_ in report().values()} == {"skipped", "failed"}
    assert _store(spark, out) == after
    assert report(overwrite=True)["x/a3.warc.gz"] == ("stored", 2, 3, False)
    assert _store(spark, out)[0] == rules
    assert read_damaged_records(spark, jobs.damaged_path(out)).count() == 1


def test_downloads_of_equal_names_land_apart(spark, tmp_path):
    for folder in ("x", "y"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same.warc.gz").write_text(folder)
    urls = [(f"file://{tmp_path}/{folder}/same.warc.gz",) for folder in ("x", "y", "z")] + [(None,)]
    done = fetch_archives(spark.createDataFrame(urls, "url string"), str(tmp_path / "landed")).collect()
    assert len(done) == 3
    for row in done:
        folder = row.url.rsplit("/", 2)[1]
        assert (row.error is not None) == (folder == "z")
        assert folder == "z" or open(row.path.removeprefix("file:")).read() == folder
