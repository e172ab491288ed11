"""How streaming jobs keep their keyed state.

Spark opens, writes and commits every partition of the state in every micro-batch,
whether it gets rows or not.  State therefore has one partition for each core, not
one for each shuffle partition of the session.  It lives in RocksDB, which stores what a
micro-batch changes; the default store copies all keys seen so far every time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_PARTITIONS = "spark.sql.shuffle.partitions"


def start_stateful(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with these settings; other queries of the session keep theirs.

    A query that resumes keeps the partitions and the store of its checkpoint.
    """
    settings = {
        _PARTITIONS: str(min(int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism)),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
