"""Several tables that change together, kept as numbered versions of one folder.

A run reads the latest finished version, writes all its tables under the next
number and then marks that version as finished.  A run that stops in between
leaves an unmarked version, which nobody reads.  Earlier versions stay until
their owner deletes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_MARK = "_FINISHED"


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def _finished(spark: SparkSession, base: str) -> dict[int, str]:
    path, fs = _path(spark, base)
    if not fs.exists(path):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    versions = {n: int(n.split("-")[1]) for n in names if n.startswith("version-")}
    return {v: os.path.join(base, n) for n, v in versions.items() if fs.exists(_path(spark, os.path.join(base, n, _MARK))[0])}


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the latest finished version, null if there is none."""
    found = _finished(spark, base)
    return found[max(found)] if found else None


def new_version(spark: SparkSession, base: str) -> str:
    """An unused folder for the version after the latest finished one."""
    return os.path.join(base, f"version-{max(_finished(spark, base), default=0) + 1:06d}-{uuid.uuid4().hex[:8]}")


def finish_version(spark: SparkSession, folder: str) -> None:
    path, fs = _path(spark, os.path.join(folder, _MARK))
    fs.create(path, False).close()
