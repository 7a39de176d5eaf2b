"""Which files of a store are current.

A store keeps rows in folders ``data/version=V/fetch_date=D/file_name=A``. Every write adds a version and
never touches the ones before. ``snapshots/V`` then lists all partitions as of version V, with those that
it replaced marked. Spark ends a write with the file ``_SUCCESS``, and a snapshot counts from then on, so
readers see all of a write or nothing of it, on any file system. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from robocount.schemas import PARTITIONS, with_fields
from robocount.sources.ledger import path_exists

PARTITION_COLUMNS = ["fetch_date", "file_name"]
#: Folder value of a null partition column.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Partitions up to which their list is broadcast to pick rows; beyond it the join shuffles.
BROADCAST_PARTITIONS = 500_000


def data_path(path: str) -> str:
    return f"{path.rstrip('/')}/data"


def snapshot_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/snapshots/{version}"


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Versions that have a folder in ``folder``, the newest first."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop)] if fs.exists(hadoop) else []
    numbers = [name.removeprefix("version=") for name in names]
    return sorted((int(number) for number in numbers if number.isdigit()), reverse=True)


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest version with a finished snapshot; None for a store without one."""
    finished = (v for v in _versions(spark, f"{path.rstrip('/')}/snapshots") if path_exists(spark, f"{snapshot_path(path, v)}/_SUCCESS"))
    return next(finished, None)


def next_version(spark: SparkSession, path: str) -> int:
    """A version that no write, finished or not, has used."""
    used = _versions(spark, f"{path.rstrip('/')}/snapshots")[:1] + _versions(spark, data_path(path))[:1]
    return max(used, default=0) + 1


def all_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The newest snapshot: every partition with its version, files and rows, and whether it is ``live``."""
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], PARTITIONS)
    return spark.read.schema(PARTITIONS).parquet(snapshot_path(path, version))


def same_partition(left: DataFrame, right: DataFrame) -> Column:
    return left["fetch_date"].eqNullSafe(right["fetch_date"]) & left["file_name"].eqNullSafe(right["file_name"])


def read_partitions(spark: SparkSession, path: str, schema: StructType, listed: DataFrame, wanted: Column | None = None) -> DataFrame:
    """Rows of the partitions of ``listed`` that are ``wanted``, by default the live ones.

    Only the folders of their versions and dates are listed and opened. Where such a folder holds other
    partitions too, a join with the short list drops them.
    """
    wanted = F.col("live") if wanted is None else wanted
    folders = listed.groupBy("version", "fetch_date").agg(F.max(wanted).alias("used"), F.min(wanted).alias("whole"))
    opened = folders.where("used").collect()  # one row for each date that a write touched
    if not opened:
        return spark.createDataFrame([], schema)
    dates = {(row["version"], row["fetch_date"] or NULL_FOLDER) for row in opened}
    places = [f"{data_path(path)}/version={version}/fetch_date={date}" for version, date in sorted(dates, key=str)]
    rows = spark.read.schema(with_fields(schema, ("version", LongType()))).option("basePath", data_path(path)).parquet(*places)
    if not all(row["whole"] for row in opened):
        chosen = listed.where(wanted).select("version", *PARTITION_COLUMNS)
        if chosen.count() <= BROADCAST_PARTITIONS:
            chosen = F.broadcast(chosen)
        rows = rows.join(chosen, (rows["version"] == chosen["version"]) & same_partition(rows, chosen), "left_semi")
    return rows.select(*schema.names)


def replaced_folders(spark: SparkSession, path: str) -> DataFrame:
    """(version, fetch_date) of data folders that no longer hold a live partition.

    The library never deletes stored data. Once no reader uses an older snapshot, these folders may go.
    """
    return all_partitions(spark, path).groupBy("version", "fetch_date").agg(F.max("live").alias("live")).where("NOT live").drop("live")
