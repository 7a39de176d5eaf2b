"""The statistics ledger: CSV files of earlier runs' statistics.

The ledger doubles as the record of processed archives: an archive whose
name appears in it, under any run date, has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.schemas import STATISTICS, STATISTICS_COLUMNS, STATISTICS_TEXT

HEADER_MARK = "file_name"
TOTALS = ["total_errors", "total_ok", "total_distinct_ua", "total_allows", "total_disallows"]


def parse_statistics(text: DataFrame, run_date: str | None = None) -> DataFrame:
    """Typed ledger rows from rows of CSV text.

    A row whose ``file_name`` is the text ``file_name`` is a repeated header
    and is dropped. ``date`` is read as a calendar date, empty text giving
    null; the totals become 64-bit integers. Other rows are kept as they
    occur, repeats included.
    """
    rows = text.where(~F.col("file_name").eqNullSafe(F.lit(HEADER_MARK)))
    if run_date is not None:
        rows = rows.where(F.col("run_date") == run_date)
    return rows.select(
        F.nullif(F.trim("date"), F.lit("")).try_cast("date").alias("date"),
        "file_name",
        "run_date",
        *[F.trim(c).try_cast("bigint").alias(c) for c in TOTALS],
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ledger_partition(path: str, run_date: str) -> str:
    """Folder of one run date inside a ledger folder."""
    return f"{path.rstrip('/')}/p_run_date={run_date}"


def read_statistics(spark: SparkSession, path: str, run_date: str | None = None) -> DataFrame:
    """Read a ledger folder as typed rows; a missing ledger gives no rows.

    With ``run_date`` only that run date's folder is listed and read.
    """
    location = ledger_partition(path, run_date) if run_date else path
    if not path_exists(spark, location):
        return spark.createDataFrame([], STATISTICS)
    text = (
        spark.read.schema(STATISTICS_TEXT)
        .option("header", "true")
        .option("recursiveFileLookup", "true")
        .csv(location)
    )
    return parse_statistics(text, run_date).select(*STATISTICS_COLUMNS)


def processed_file_names(ledger: DataFrame, run_date: str | None = None) -> DataFrame:
    """Distinct archive names recorded in typed ledger rows."""
    if run_date is not None:
        ledger = ledger.where(F.col("run_date") == run_date)
    return ledger.select("file_name").where(F.col("file_name").isNotNull()).distinct()
