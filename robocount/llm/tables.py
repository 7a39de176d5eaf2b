"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from robocount.session import scratch_dir
from robocount.sources.tables import table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def saved(frame: DataFrame, label: str) -> DataFrame:
    """The frame written to the shared scratch folder and read back.

    Later stages read the files, so a lost executor costs no recomputation of what came before.
    """
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
