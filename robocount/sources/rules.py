"""Reading the stored rule rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from robocount.schemas import DAMAGED_RECORDS, RULE_VALUES, RULES
from robocount.sources.partitions import all_partitions, read_partitions


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _read(spark: SparkSession, path: str, schema: StructType, start, end, dates: list | None = None) -> DataFrame:
    listed = all_partitions(spark, path)
    if start is not None:
        listed = listed.where(F.col("fetch_date") >= F.lit(_date(start)))
    if end is not None:
        listed = listed.where(F.col("fetch_date") <= F.lit(_date(end)))
    if dates is not None:
        listed = listed.where(on_dates(dates))
    return read_partitions(spark, path, schema, listed)


def read_rules(spark: SparkSession, path: str, start=None, end=None, dates: list | None = None) -> DataFrame:
    """Stored rule rows, optionally for an inclusive range of fetch dates or a list of them.

    The folders to open are looked up in the store's snapshot, so those of
    other dates are neither listed nor read. Rows with a null fetch date are
    returned when no range is given, or when ``dates`` has None.
    """
    return _read(spark, path, RULES, start, end, dates)


def stored_dates(spark: SparkSession, path: str, archives: DataFrame) -> DataFrame:
    """Fetch dates on which ``archives`` (a DataFrame of ``file_name``) have stored rows; no row is read."""
    live = all_partitions(spark, path).where("live")
    return live.join(archives.select("file_name"), "file_name", "left_semi").select("fetch_date").distinct()


def on_dates(dates: list) -> Column:
    """A filter for rows of the given fetch dates, which may include None."""
    condition = F.col("fetch_date").isin([d for d in dates if d is not None])
    return condition | F.col("fetch_date").isNull() if None in dates else condition


def read_rule_values(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Stored rule values, optionally for an inclusive range of fetch dates."""
    return _read(spark, path, RULE_VALUES, start, end)


def read_damaged_records(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Archive records that the jobs could not count, each with its error."""
    return _read(spark, path, DAMAGED_RECORDS, start, end)
