"""Shared streaming utilities for starting queries and writing their output to tables exactly once."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inkledger.sources.folders import create_marker, list_names
from inkledger.sources.table import Table
from inkledger.warehouse import Warehouse

# Changes can arrive weeks late and must not be dropped, so state has no watermark. Store it on disk, not on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    warehouse: Warehouse,
    name: str,
    writer: DataStreamWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint in the warehouse.

    With a ``trigger_interval`` such as "5 minutes", the query keeps running in the background. Without one, it
    processes all available data and this call blocks until it terminates.
    """
    conf = warehouse.spark.conf
    writer = writer.option("checkpointLocation", f"{warehouse.root}/streams/{name}")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config at startup, so these settings can be unset once it has started.
    missing_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, STATE_STORE_CONF[key])
    try:
        query = writer.start()
    finally:
        for key in missing_keys:
            conf.unset(key)
    if not trigger_interval:
        query.awaitTermination()
    return query


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(df, label)`` for every micro-batch.

    A micro-batch replayed after a restart gets the same label, which makes table commits idempotent. Batch IDs
    reset if the checkpoint is deleted, so labels also include a unique ID stored with the checkpoint.
    """
    identity_dir = f"{warehouse.root}/streams/{name}/identity"
    if not list_names(warehouse.spark, identity_dir):
        create_marker(warehouse.spark, f"{identity_dir}/{uuid.uuid4().hex[:12]}")
    prefix = f"{name}-{list_names(warehouse.spark, identity_dir)[0]}"
    writer = stream.writeStream.outputMode(output_mode)
    return start(
        warehouse,
        name,
        writer.foreachBatch(
            lambda df, batch_id: process_batch(df, f"{prefix}-{batch_id}")
        ),
        trigger_interval,
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that a stream can update without a full rewrite per micro-batch.

    Each micro-batch appends only its changes. Readers apply ``resolve`` to drop superseded rows, and the table is
    compacted once it has more than ``max_changes`` live commits.
    """

    table: Table
    resolve: Callable[[DataFrame], DataFrame]
    max_changes: int = 50

    def add(self, batch_df: DataFrame, label: str) -> None:
        """Append one micro-batch of changes. Rows within the batch must not supersede each other."""
        if self.table.has(label):
            # Force evaluation: Spark commits a micro-batch's state only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        self.table.append(batch_df, label)
        if len(self.table.live_commits()) > self.max_changes:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current rows, excluding superseded versions."""
        df = self.table.read()
        return self.resolve(df) if len(self.table.commits()) > 1 else df
