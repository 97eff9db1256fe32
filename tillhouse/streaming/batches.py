"""Shared streaming utilities: exactly-once publication and deduplication across micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import scratch
from tillhouse.session import overridden
from tillhouse.warehouse.store import Draft, Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and publishes its writes.

    The checkpoint is stored inside the warehouse under ``name``, so the two stay in sync. For a
    streaming aggregation, each micro-batch contains only the updated groups.
    """
    last_batch_key = f"streams.{name}.last_batch"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.state().marks.get(last_batch_key, -1):
            # Already published before a crash. Spark must still run it to rebuild its state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch.scope(warehouse.spark), warehouse.publication() as draft:
            process_batch(draft, batch)
            draft.marks[last_batch_key] = batch_id

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.location}/_streams/{name}")
        .foreachBatch(publish_batch)
    )
    # State never expires, so keep it on disk by default. A query copies the settings at startup.
    configured_provider = stream.sparkSession.conf.get(_STATE_STORE_SETTING, None)
    with overridden(
        stream.sparkSession, {} if configured_provider else _ROCKSDB_SETTINGS
    ):
        return writer.start()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit one row per key in each micro-batch, with ``is_new`` true only in the key's first batch.

    There is no watermark, so duplicates are detected however late they arrive. Unlike
    ``dropDuplicates``, this uses partial aggregation to combine duplicates before the shuffle.
    ``agg_exprs`` are additional aggregates. ``is_new`` relies on ``current_timestamp`` being
    constant within a micro-batch and its replays.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(expr("min(_batch_time) = max(_batch_time) AS is_new"), *agg_exprs)
    )
