"""Session settings the jobs rely on, and where they put intermediate tables.

Jobs that write tables or cut long lineages use the shared folder named by
``spark.checkpoint.dir``.  It is read from the session; only a local session
(tests, a laptop) without one gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptalk-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's table."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written under the shared folder, for tables that are costly to compute and read several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Settings for large inputs.  Adaptive execution re-plans at run time: it
# coalesces small shuffle partitions, splits skewed ones in joins, and turns a
# join into a broadcast only when a side is measured to be small.  The
# shuffle partition count is an upper bound that adaptive execution coalesces
# down to about the advisory size per partition, so each task's share of a
# shuffle fits in executor memory.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def with_scale_settings(builder):
    """Apply :data:`SCALE_SETTINGS` to a session builder (explicit settings set
    later on the builder or at submit time still win)."""
    for key, value in SCALE_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
