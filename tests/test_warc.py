"""The archive scan over small WARC files built in the test.

The archives, hosts and bodies here are made up for the test; one record is
deliberately cut short to check that damage gives an error row, not a failure.
"""

from __future__ import annotations

import gzip
import io
import random

from robocount.schemas import WARC_ARCHIVES
from robocount.sources import warc_format
from robocount.sources.warc import read_warc, scan_archives


def warc_record(kind: str, uri: str, block: bytes, content_type: str, eol: bytes = b"\r\n") -> bytes:
    head = [
        b"WARC/1.0",
        b"WARC-Type: " + kind.encode(),
        b"WARC-Date: 2024-03-01T10:00:00Z",
        b"WARC-Record-ID: <urn:uuid:" + uri.encode() + b">",
        b"WARC-Target-URI: " + uri.encode(),
        b"Content-Type: " + content_type.encode(),
        b"Content-Length: " + str(len(block)).encode(),
    ]
    return eol.join(head) + eol + eol + block + eol + eol


HTTP_BLOCK = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\nUser-agent: *\nDisallow: /WARC/1.0\n"
RECORDS = [
    warc_record("warcinfo", "", b"software: test\r\n", "application/warc-fields"),
    warc_record("request", "http://a.test/robots.txt", b"GET /robots.txt HTTP/1.1\r\n\r\n", "application/http; msgtype=request"),
    warc_record("response", "http://a.test/robots.txt", HTTP_BLOCK, "application/http; msgtype=response"),
]


def _archives(spark, contents: dict):
    rows = [(f"/landing/{name}", name, len(data), None, data) for name, data in contents.items()]
    return spark.createDataFrame(rows, WARC_ARCHIVES)


def _scan(spark, contents: dict):
    return sorted(scan_archives(_archives(spark, contents)).collect(), key=lambda r: (r.file_name, r.record_index))


def test_all_framings_give_the_same_records(spark):
    per_record = b"".join(gzip.compress(r) for r in RECORDS)
    whole = gzip.compress(b"".join(RECORDS))
    plain = b"".join(RECORDS)
    lf = b"".join(
        warc_record("response", "http://b.test/robots.txt", HTTP_BLOCK, "application/http", eol=b"\n")
        for _ in range(1)
    )
    rows = _scan(spark, {"a.warc.gz": per_record, "b.warc.gz": whole, "c.warc": plain, "d.warc": lf})
    by_file = {}
    for row in rows:
        by_file.setdefault(row.file_name, []).append(row)
    for name in ("a.warc.gz", "b.warc.gz", "c.warc"):
        got = by_file[name]
        assert [r.record_index for r in got] == [0, 1, 2]
        assert [r.warc_headers["warc-type"] for r in got] == ["warcinfo", "request", "response"]
        assert all(r.error is None for r in got)
        response = got[2]
        assert response.http_head.startswith("HTTP/1.1 200 OK")
        assert bytes(response.body) == b"User-agent: *\nDisallow: /WARC/1.0\n"
        assert got[0].http_head is None
        assert bytes(got[0].body) == b"software: test\r\n"
    assert len(by_file["d.warc"]) == 1 and by_file["d.warc"][0].error is None


def test_cut_record_keeps_a_row_with_an_error(spark):
    whole = b"".join(RECORDS)
    cut = whole[: len(whole) - 40]
    rows = _scan(spark, {"cut.warc": cut})
    assert [r.record_index for r in rows] == [0, 1, 2]
    assert rows[0].error is None and rows[1].error is None
    assert rows[2].error is not None


def test_empty_archive_gives_no_rows(spark):
    assert _scan(spark, {"empty.warc.gz": gzip.compress(b"")}) == []


def _response(number: int) -> bytes:
    return warc_record("response", f"http://h{number}.test/robots.txt", HTTP_BLOCK, "application/http; msgtype=response")


def test_whole_records_survive_damage_between_them(spark):
    members = [gzip.compress(_response(n)) for n in range(4)]
    broken = bytearray(members[1])
    broken[12:40] = bytes(28)  # deliberately unreadable
    unchecked = bytearray(members[1])
    unchecked[-6] ^= 255  # deliberately wrong checksum
    damaged = {
        "member.warc.gz": [members[0], bytes(broken), *members[2:]],
        "checksum.warc.gz": [members[0], bytes(unchecked), *members[2:]],
        "stray.warc.gz": [*members[:2], b"??", *members[2:]],
        "cut.warc.gz": [members[0], members[1][:60], *members[2:]],
    }
    rows = _scan(spark, {name: b"".join(parts) for name, parts in damaged.items()})
    for name in damaged:
        own = [r for r in rows if r.file_name == name]
        whole = {r.warc_headers["warc-target-uri"] for r in own if r.error is None}
        expected = {f"http://h{n}.test/robots.txt" for n in range(4) if n != 1 or name == "stray.warc.gz"}
        assert whole == expected, name
        assert len([r for r in own if r.error]) == 1, name
        assert [r.record_index for r in own] == list(range(len(own)))


def _random_archive(pick):
    """An archive in one of several framings, some of them deliberately damaged."""
    def record(n):
        block = b"HTTP/1.1 200 OK\r\n\r\n" + pick.randbytes(pick.randint(0, 3000))
        return warc_record("response", f"http://h{n}.test/robots.txt", block, "application/http; msgtype=response")

    records = [record(n) for n in range(pick.randint(1, 12))]
    members = [gzip.compress(r) for r in records]
    kind = pick.choice(["sound", "broken", "cut", "one member", "plain"])
    if kind == "broken":
        middle = len(members) // 2
        members[middle] = members[middle][:12] + bytes(28) + members[middle][40:]
    whole = {"one member": gzip.compress(b"".join(records)), "plain": b"".join(records)}
    return whole.get(kind, b"".join(members)[: -20 if kind == "cut" else None])


def test_ranges_of_a_file_give_its_records_once(monkeypatch):
    pick = random.Random(1)
    for _ in range(60):
        monkeypatch.setattr(warc_format, "INPUT_PIECE", pick.choice([64, 1000, 1 << 20]))
        data, step, found = _random_archive(pick), pick.choice([50, 700, 3000, 10**6]), []
        for start in range(0, len(data), step):
            file = warc_format.FileBytes(io.BytesIO(data), len(data))
            found += [record[1:] for record in warc_format.frame_records(file, start, start + step)]
        assert found == [record[1:] for record in warc_format.frame_records(data)]


def test_a_large_archive_is_read_by_several_tasks(spark, tmp_path):
    for name, count in (("large", 300), ("small", 2)):
        (tmp_path / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(_response(n)) for n in range(count)))
    whole = read_warc(spark, str(tmp_path))
    ranged = read_warc(spark, str(tmp_path), range_bytes=10_000)
    assert ranged.where("file_name = 'large.warc.gz'").selectExpr("spark_partition_id() AS task").distinct().count() > 3
    key = lambda row: (row.file_name, row.record_index)
    assert sorted(ranged.collect(), key=key) == sorted(whole.collect(), key=key)
