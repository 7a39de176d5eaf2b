"""Landing archives named by URL on shared storage."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from robocount.sources import fetch_task

cloudpickle.register_pickle_by_value(fetch_task)

FETCH_RESULT = "url string, path string, file_name string, length bigint, error string"


def fetch_archives(urls: DataFrame, dest: str, timeout: float = 60.0, parallelism: int | None = None) -> DataFrame:
    """Copy each URL of ``urls`` (column ``url``) into a folder of its own in ``dest``.

    URLs are dealt over ``parallelism`` tasks (by default one per core), each
    downloading one at a time. Returns
    one row per URL: the landed ``path``, ``file_name`` and ``length``, or
    an ``error`` for a URL that could not be copied (such an archive is
    neither scanned nor entered in the ledger by the jobs).
    """
    rows = urls.select("url").repartition(parallelism or urls.sparkSession.sparkContext.defaultParallelism)
    body = partial(fetch_task.copy_batches, dest=dest, timeout=timeout)
    return rows.mapInArrow(body, FETCH_RESULT)
