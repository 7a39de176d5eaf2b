"""Per-URL copy of an archive to shared storage, run inside Spark tasks.

Pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import hashlib
import shutil
import urllib.request
import uuid

import pyarrow as pa
import pyarrow.fs as pafs

RESULT_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("path", pa.string()),
        ("file_name", pa.string()),
        ("length", pa.int64()),
        ("error", pa.string()),
    ]
)


def copy_one(url: str, dest: str, timeout: float):
    """Copy ``url`` to ``dest``/<digest of the URL>/<name>; returns (path, length, error).

    Archives of equal names thus land apart. The bytes go to a temporary name
    first and are renamed when complete, so a retried task never leaves a
    partial archive under the final name.
    """
    name = url.rstrip("/").rsplit("/", 1)[-1]
    dest = f"{dest.rstrip('/')}/{hashlib.sha256(url.encode()).hexdigest()[:32]}"
    fs, base = pafs.FileSystem.from_uri(dest)
    final = f"{base.rstrip('/')}/{name}"
    partial = f"{base.rstrip('/')}/.{name}.{uuid.uuid4().hex}.part"
    try:
        fs.create_dir(base, recursive=True)
        with urllib.request.urlopen(url, timeout=timeout) as response:
            with fs.open_output_stream(partial) as out:
                shutil.copyfileobj(response, out, 1 << 20)
        fs.move(partial, final)
        length = fs.get_file_info(final).size
        return f"{dest.rstrip('/')}/{name}", length, None
    except Exception as exc:
        info = fs.get_file_info(partial)
        if info.type != pafs.FileType.NotFound:
            fs.delete_file(partial)
        return None, None, f"{type(exc).__name__}: {exc}"


def copy_batches(batches, dest: str, timeout: float):
    """``mapInArrow`` body: URL rows to copy results."""
    for batch in batches:
        rows = []
        for url in batch.column("url").to_pylist():
            if url is None:
                continue
            path, length, error = copy_one(url, dest, timeout)
            rows.append((url, path, url.rstrip("/").rsplit("/", 1)[-1], length, error))
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), f.type) for c, f in zip(columns, RESULT_SCHEMA)], schema=RESULT_SCHEMA
        )
