"""Names of processed archives, in one list that is as quick to read after thousands of runs as after one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from robocount.sources.ledger import processed_file_names, read_statistics
from robocount.sources.partitions import current_version, snapshot_path


def names_path(ledger: str) -> str:
    return f"{ledger.rstrip('/')}-names"


def processed_names(spark: SparkSession, ledger: str) -> DataFrame:
    """``file_name`` of every archive in the ledger at path ``ledger``, under any run date.

    They come from the list that the last write of statistics left, so the
    ledger's many small files aren't opened; a ledger without a list is read.
    """
    version = current_version(spark, names_path(ledger))
    if version is None:
        return processed_file_names(read_statistics(spark, ledger))
    return spark.read.schema("file_name string").parquet(snapshot_path(names_path(ledger), version))
