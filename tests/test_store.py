"""The rule store: versions, date ranges, replaced archives and compaction."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from robocount.plans import history
from robocount.schemas import RULES
from robocount.session import scratch_dir
from robocount.sinks import store
from robocount.sources import partitions
from robocount.sources.rules import read_rules, stored_dates

DAYS = [None, dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]


def _rules(spark, names, days=DAYS, label="first", copies=3):
    rows = [
        (day and dt.datetime.combine(day, dt.time(n)), 200, "site.test", label, n, None, "20240401", name, n, "u", day)
        for name in names for day in days for n in range(copies)
    ]
    return spark.createDataFrame(rows, RULES)


def _rows(frame):
    return collections.Counter(map(tuple, frame.collect()))


def test_replaced_archives_and_dates(spark):
    path = scratch_dir(spark, "test-store")
    assert read_rules(spark, path).count() == 0
    first = _rules(spark, ["a", "b", "c"])
    store.write_rules(first, path)
    assert _rows(read_rules(spark, path)) == _rows(first)

    # One day of a is written again; b is replaced by less; c stays.
    again = _rules(spark, ["a"], DAYS[1:2], "again").unionByName(_rules(spark, ["b"], DAYS[3:], "again"))
    before = read_rules(spark, path)
    store.write_rules(again, path, replace_archives=spark.createDataFrame([("b",)], "file_name string"))
    kept = first.where("file_name = 'c' OR file_name = 'a' AND NOT fetch_date <=> DATE '2024-03-01'")
    assert _rows(read_rules(spark, path)) == _rows(kept.unionByName(again))
    assert _rows(before) == _rows(first)  # a reader that began earlier isn't disturbed

    one_day = read_rules(spark, path, "2024-03-02", "2024-03-02")
    assert _rows(one_day) == _rows(kept.where("fetch_date = DATE '2024-03-02'"))
    opened = [file for file in one_day.inputFiles() if "/data/" in file]
    assert opened and all("fetch_date=2024-03-02" in file for file in opened)
    assert read_rules(spark, path, "2024-03-03", "2024-03-02").count() == 0
    assert read_rules(spark, path, dates=[None]).count() == 6
    of_b = stored_dates(spark, path, spark.createDataFrame([("b",)], "file_name string"))
    assert [row.fetch_date for row in of_b.collect()] == [DAYS[3]]


def test_a_stopped_compaction_changes_nothing(spark, monkeypatch):
    path = scratch_dir(spark, "test-compaction")
    rules = _rules(spark, ["a"], copies=9).unionByName(_rules(spark, ["b"], copies=1))
    store.write_rules(rules, path, rows_per_file=2)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "_switch", stop)  # all rows are written, but not yet current
        store.compact_rules(spark, path)
    assert _rows(read_rules(spark, path)) == _rows(rules)

    assert store.compact_rules(spark, path) == len(DAYS)  # those of a
    assert _rows(read_rules(spark, path)) == _rows(rules)
    live = partitions.all_partitions(spark, path).where("live")
    assert live.agg(F.max("files")).first()[0] == 1
    assert live.where("file_name = 'b'").select("version").distinct().collect() == [(1,)]  # left alone
    assert store.compact_rules(spark, path) == 0
    assert partitions.replaced_folders(spark, path).count() == 0  # b still uses each date's folder


def test_files_to_compact_dont_grow_with_the_rows(spark, tmp_path):
    made = {"fetch_date": "date'2024-03-01'", "file_name": "'a'", "record_index": "id"}
    rows = spark.range(400).selectExpr(*[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in RULES.fields])
    rows.write.parquet(f"{tmp_path}/stored_rules.parquet")
    compacted = history.compact_rules(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert sorted(row["record_index"] for row in compacted.collect()) == list(range(400))
    files = {row["version"]: (row["files"], row["live"]) for row in partitions.all_partitions(spark, f"{tmp_path}/out").collect()}
    assert 1 < files[1][0] <= 2 * history.SMALL_FILES and files[2] == (1, True)


def test_rows_of_a_write_are_counted_once(spark, monkeypatch):
    found = []
    switch = store._switch
    monkeypatch.setattr(store, "_switch", lambda *args: (found.append(args[3]), switch(*args)))
    path = scratch_dir(spark, "test-counted")
    rows = spark.sql("SELECT DATE '2024-03-05' AS fetch_date, 'a' AS file_name, id AS record_index FROM range(5)")
    store.write_partitions(rows, path, rows_per_file=2)
    (added,) = found
    assert [(row["files"], row["rows"]) for row in added.collect()] == [(len(spark.read.parquet(f"{path}/data").inputFiles()), 5)]
    assert not [file for file in added.inputFiles() if "/data/" in file]  # using it again reads no stored rows
