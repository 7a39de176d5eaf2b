"""Writing the rule store and the statistics ledger.

Rule rows are gzip Parquet in one folder for each fetch date and archive, so a
date-range read opens only its dates. Every write is a new version of the
store (see :mod:`robocount.sources.partitions`): readers see the old rows until
it is complete, then the new ones, and a rerun of an archive replaces that
archive's rows alone.

The ledger is CSV with one header per file, one folder per run date and one
file per archive inside it, so rewriting an archive's statistics for a run
date replaces them instead of appending a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from robocount.schemas import PARTITIONS, RULES, RULES_COLUMNS, STATISTICS_COLUMNS
from robocount.session import scratch_dir
from robocount.sources import partitions as stored
from robocount.sources.partitions import PARTITION_COLUMNS
from robocount.sources.processed import names_path, processed_names

LEDGER_PARTITIONS = ["p_run_date", "p_file_name"]
MAX_ROWS_PER_FILE = 5_000_000


def write_partitions(rows: DataFrame, path: str, archives: DataFrame | None = None, order=("record_index",), rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Add a version to the store at ``path`` that holds ``rows``.

    The rows replace the stored partitions of their fetch dates and archives,
    and all other partitions of ``archives`` (a DataFrame of ``file_name``).

    A rebalance on the partition columns lets adaptive execution split a
    large archive-date across tasks and merge small ones, so each partition
    gets few, large files.
    """
    spark = rows.sparkSession
    version = stored.next_version(spark, path)
    location = f"{stored.data_path(path)}/version={version}"
    (
        rows.hint("rebalance", *PARTITION_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS, *order)
        .write.mode("errorifexists")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(location)
    )
    written = spark.read.schema(rows.schema).parquet(location)  # only the files' row counts are read
    files = written.groupBy(*PARTITION_COLUMNS, "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"))
    added = files.groupBy(*PARTITION_COLUMNS).agg(
        F.lit(version).cast("long").alias("version"),
        F.count(F.lit(1)).alias("files"),
        F.sum("rows").alias("rows"),
        F.lit(True).alias("live"),
    )
    # Used twice below; from a file, the rows are counted once.
    counted = scratch_dir(spark, "added")
    added.write.parquet(counted)
    _switch(spark, path, version, spark.read.schema(added.schema).parquet(counted), archives)


def _switch(spark: SparkSession, path: str, version: int, added: DataFrame, archives: DataFrame | None) -> None:
    """Write the snapshot that makes the partitions ``added`` current."""
    before = stored.all_partitions(spark, path)
    new = added.select(*PARTITION_COLUMNS, F.lit(True).alias("renewed"))
    after = before.join(new, stored.same_partition(before, new), "left").select(before["*"], "renewed")
    if archives is not None:
        after = after.join(archives.select("file_name").distinct().withColumn("replaced", F.lit(True)), "file_name", "left")
        after = after.withColumn("renewed", F.coalesce("renewed", "replaced"))
    after = after.withColumn("live", F.col("live") & F.col("renewed").isNull())
    listed = after.select(*PARTITIONS.names).unionByName(added)
    listed.repartitionByRange("fetch_date").sortWithinPartitions("fetch_date").write.parquet(stored.snapshot_path(path, version))


def write_rules(rules: DataFrame, path: str, replace_archives: DataFrame | None = None, rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Store rule rows as gzip Parquet by fetch date and archive.

    Partitions present in ``rules`` are replaced, and with ``replace_archives``
    (a DataFrame of ``file_name``) every stored row of those archives is.
    """
    write_partitions(rules.select(*RULES_COLUMNS), path, replace_archives, rows_per_file=rows_per_file)


def write_rule_values(values: DataFrame, path: str) -> None:
    """Store rule values by fetch date and archive; those of other archives stay."""
    write_partitions(values, path, order=("record_index", "pos"))


def write_statistics(stats: DataFrame, path: str) -> None:
    """Write statistics rows into the ledger, one CSV file per run date and archive.

    All eight columns stay inside each file (the partition columns are
    copies), each file has exactly one header line, and writing an archive's
    rows for a run date again replaces them. The list of processed archives
    is renewed last, so a run that stops before it is done again.
    """
    rows = stats.select(*STATISTICS_COLUMNS).withColumns(
        {"p_run_date": F.col("run_date"), "p_file_name": F.col("file_name")}
    )
    (
        rows.repartition(*LEDGER_PARTITIONS)
        .sortWithinPartitions(*LEDGER_PARTITIONS, "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .partitionBy(*LEDGER_PARTITIONS)
        .csv(path)
    )
    names = processed_names(stats.sparkSession, path).unionByName(stats.select("file_name").where("file_name IS NOT NULL")).distinct()
    list_path = names_path(path)
    names.write.parquet(stored.snapshot_path(list_path, stored.next_version(stats.sparkSession, list_path)))


def compact_rules(spark: SparkSession, path: str, max_files: int = 1) -> int:
    """Rewrite partitions of more than ``max_files`` files into few files.

    Returns the number of partitions compacted. The others are neither read
    nor written. A compaction that is stopped leaves the store as it was, and
    readers that began before it ended go on with the old files.
    """
    needed = F.ceil(F.col("rows") / MAX_ROWS_PER_FILE)  # a large partition keeps several files
    crowded = F.col("live") & (F.col("files") > F.greatest(F.lit(max_files), needed))
    listed = stored.all_partitions(spark, path)
    count = listed.where(crowded).count()
    if count:
        write_partitions(stored.read_partitions(spark, path, RULES, listed, crowded), path)
    return count


__all__ = ["compact_rules", "write_partitions", "write_rule_values", "write_rules", "write_statistics"]
