"""Idempotent micro-batch sinks.

Every micro-batch is written to its own ``batch_id=N`` partition with dynamic
partition overwrite.  When a query restarts from its checkpoint and re-runs
the last unfinished batch, that batch replaces its own earlier partial output
instead of adding to it, so the sink is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import read_if_present


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark, path: str, ddl: str) -> DataFrame:
    """All batches written so far, ``batch_id`` included; empty when nothing was written yet."""
    return read_if_present(spark, path, f"{ddl}, batch_id bigint")


# Keeps stream state in RocksDB on executor disks, with incremental checkpoints,
# so state as large as a whole current table does not have to fit in memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_partitions(spark, state_partitions: int | None, start, state_store: str | None = ROCKSDB_STATE_STORE):
    """Call ``start()`` with the state layout a stateful query is created with.

    A stateful query fixes its number of state partitions (from
    ``spark.sql.shuffle.partitions``) and its state store when it first
    starts, and keeps both in the checkpoint for every restart.  The
    session's own settings are restored afterwards.
    """
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_store is not None:
        settings["spark.sql.streaming.stateStore.providerClass"] = state_store
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
