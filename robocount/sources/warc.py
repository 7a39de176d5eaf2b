"""The archive scan: WARC files to one row per record.

Archives are read with Spark's ``binaryFile`` source (or any DataFrame with
``file_name`` and ``content``), and each archive is framed inside a task by
``mapInArrow``, which decompresses incrementally and emits bounded Arrow
batches. Larger archive files are cut into ranges at their gzip members, and
each range is a task of its own that reads only its part of the file.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from robocount.functions import archive_name, warc_header
from robocount.schemas import SCANNED_RECORDS
from robocount.sources import warc_format

cloudpickle.register_pickle_by_value(warc_format)

MODES = ("permissive", "failfast")
#: Archive files up to this size are read whole by one task.
RANGE_BYTES = 256 << 20


def named_archives(archives: DataFrame) -> DataFrame:
    """``file_name`` and ``content`` of archive rows; a ``binaryFile`` read is named by its paths."""
    if "file_name" not in archives.columns:
        archives = archives.withColumn("file_name", archive_name(F.col("path")))
    return archives.select("file_name", "content")


def scan_archives(
    archives: DataFrame,
    mode: str = "permissive",
    record_types=None,
) -> DataFrame:
    """Frame archive rows (``file_name`` or ``path``, and ``content``) into WARC records.

    ``mode="permissive"`` keeps a damaged record as a row with ``error`` set;
    ``"failfast"`` fails the task instead. ``record_types`` (for example
    ``["response"]``) drops other records inside the scan, before any row
    reaches Spark.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    body = partial(
        warc_format.scan_batches,
        failfast=mode == "failfast",
        record_types=tuple(record_types) if record_types else None,
    )
    return named_archives(archives).mapInArrow(body, SCANNED_RECORDS)


def read_warc(spark: SparkSession, paths, mode: str = "permissive", record_types=None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Scan gzipped (or plain) WARC archive files into one row per record.

    Files of more than ``range_bytes`` are read by range. Their records are
    numbered through, for which such files are read twice: the first time
    only to count.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    whole = scan_archives(files.where(F.col("length") <= range_bytes), mode, record_types)
    large = files.where(F.col("length") > range_bytes)
    if large.select("path").isEmpty():
        return whole
    return whole.unionByName(_scan_by_range(large.select("path", "length"), mode, record_types, range_bytes))


def _scan_by_range(files: DataFrame, mode: str, record_types, range_bytes: int) -> DataFrame:
    """Records of ``files`` (path, length), each range of a file in a task of its own."""
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(range_bytes).cast("bigint")))
    ranges = files.select("path", archive_name(F.col("path")).alias("file_name"), "length", start.alias("start"))
    ranges = ranges.withColumn("stop", F.col("start") + range_bytes)
    tasks = ranges.count()
    schema = ", ".join(f"{name} {kind}" for name, kind in ranges.dtypes)
    # Dealing by range gives each task its own, where a hash of few rows would leave tasks without any.
    counted = ranges.repartitionByRange(tasks, "path", "start").mapInArrow(warc_format.count_ranges, f"{schema}, records bigint")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("first", F.coalesce(F.sum("records").over(before), F.lit(0)))
    body = partial(warc_format.scan_ranges, failfast=mode == "failfast", record_types=tuple(record_types) if record_types else None)
    return numbered.repartitionByRange(tasks, "path", "start").mapInArrow(body, SCANNED_RECORDS)


def scanned_to_records(scanned: DataFrame) -> DataFrame:
    """Scanned records in the column layout of already framed records.

    Header values come from the record's header map; ``content_length`` is
    the declared length. ``error`` is kept so callers can set damaged
    records apart.
    """
    h = F.col("warc_headers")
    return scanned.select(
        "file_name",
        "record_index",
        warc_header(h, "WARC-Type").alias("warc_type"),
        warc_header(h, "WARC-Date").alias("warc_date"),
        warc_header(h, "WARC-Record-ID").alias("record_id"),
        warc_header(h, "WARC-Target-URI").alias("target_uri"),
        warc_header(h, "WARC-IP-Address").alias("ip_address"),
        warc_header(h, "Content-Length").try_cast("bigint").alias("content_length"),
        "http_head",
        F.col("body").alias("payload"),
        "error",
    )
