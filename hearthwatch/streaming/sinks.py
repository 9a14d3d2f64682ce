"""Stored tables kept current by running aggregates of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hearthwatch.sources import TableStore

# Keeps running aggregates on the executors' disks instead of in their memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer, available_now: bool) -> StreamingQuery:
    """Start a stream: over all that has arrived, or until it is stopped."""
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def keep_current(
    running: DataFrame,
    store: TableStore,
    name: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] = lambda table: table,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the stored table ``name`` equal to ``finish`` of a running aggregate.

    Spark's own state holds the aggregate, so a late row of any age updates its
    own key, and a restart on the same checkpoint goes on where it stopped. The
    stored table has one row per key. Each batch replaces it as a whole, and a
    batch that runs twice after a failure replaces it by the same rows.
    """
    writer = running.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return start(writer.foreachBatch(lambda table, _: store.write({name: finish(table)})), available_now)
