"""Archive listings: which archive files exist under a storage prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.functions import archive_name

ARCHIVE_SUFFIX = ".warc.gz"


def list_archives(spark: SparkSession, prefix: str) -> DataFrame:
    """Every archive file under ``prefix``, as (path, file_name, length).

    Uses the ``binaryFile`` source for the listing only: selecting ``path``
    and ``length`` never reads file contents.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(prefix)
    )
    return files.select("path", archive_name(F.col("path")).alias("file_name"), "length")


def valid_archives(listing: DataFrame) -> DataFrame:
    """Listing rows with a non-empty key, with the key's file name.

    Folder markers and non-archive keys stay; repeated rows are kept.
    """
    return listing.where(F.length("path") > 0).select(
        "path",
        archive_name(F.col("path")).alias("file_name"),
        "size_bytes",
        "last_modified",
        "storage_class",
    )


def listed_archives(listing: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct archive keys of a listing, as (path, file_name, length).

    Keeps non-empty keys ending in ``.warc.gz`` (and starting with
    ``prefix`` when given); a key listed on several pages appears once. The
    listing gives sizes as ``size_bytes``, or as ``length`` like
    :func:`list_archives`.
    """
    size = "length" if "length" in listing.columns else "size_bytes"
    keys = listing.select("path", archive_name(F.col("path")).alias("file_name"), F.col(size).alias("size_bytes"))
    keys = keys.where(F.col("path").endswith(ARCHIVE_SUFFIX))
    if prefix is not None:
        keys = keys.where(F.col("path").startswith(prefix))
    return keys.groupBy("path").agg(
        F.first("file_name").alias("file_name"),
        F.max("size_bytes").alias("length"),
    )
