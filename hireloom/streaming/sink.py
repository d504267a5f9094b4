"""Exactly-once streaming sink for the table store.

None of the streams uses a watermark, because duplicates and late rows must be handled however late they arrive. Keys
and totals are therefore retained indefinitely, in RocksDB or in the store's tables.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.session import is_local, session_defaults
from hireloom.sources.store import Change, TableStore
from hireloom.streaming.lookups import MAX_FOLDERS, compact_small_folders

# Default state store settings, applied unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LostCheckpointError(RuntimeError):
    """The store has rows from a stream whose checkpoint is missing or stale. Continuing would lose or duplicate rows."""

    def __init__(self, checkpoint: str):
        super().__init__(
            f"{checkpoint} does not match the stored tables. Restore it, or stream to a new location."
        )


def write_to_store(
    stream: DataFrame,
    location: str,
    name: str,
    apply_batch: Callable[[Change, DataFrame], None],
    output_mode: str = "append",
    interval: str | None = None,
    max_folders: int = MAX_FOLDERS,
    shed: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that commits one change per micro-batch, built by ``apply_batch``.

    Each commit records the query id and batch id, so a micro-batch replayed after a crash is not applied twice. The
    query triggers every ``interval``; without one it processes the available data and stops. When restarted with the
    same ``name``, it resumes from its checkpoint in the store. Tables are compacted to at most ``max_folders`` folders,
    and ``shed`` can prune outdated rows from the folders being compacted.
    """
    store = TableStore(stream.sparkSession, location)
    checkpoint = f"{location}/_checkpoints/{name}"
    query_id_key = f"{name}.query_id"
    metadata_path = f"{checkpoint}/metadata"

    def read_query_id() -> str | None:
        return (
            json.loads(store.files.read_text(metadata_path))["id"]
            if store.files.exists(metadata_path)
            else None
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        change = TableStore(batch.sparkSession, location).begin()
        last_committed_id = change.progress.get(name, -1)
        if batch_id not in (last_committed_id, last_committed_id + 1):
            raise LostCheckpointError(checkpoint)
        if batch_id == last_committed_id:
            # The batch is already committed, but it must still be evaluated to update the streaming state.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(change, batch)
        change.progress |= {name: batch_id, query_id_key: read_query_id()}
        compact_small_folders(change.commit().store, max_folders, shed)

    if store.snapshot().progress.get(query_id_key) not in (None, read_query_id()):
        raise LostCheckpointError(checkpoint)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with session_defaults(
        stream.sparkSession, _get_stream_settings(stream.sparkSession)
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def emit_new_keys(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each key only in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, this aggregates before the shuffle, so a hot key reaches the state store once per task.
    It relies on all rows of a micro-batch sharing the batch timestamp, even on replay.
    """
    timestamped = stream.withColumn("_arrived", F.current_timestamp())
    aggregated = timestamped.groupBy(*keys).agg(
        (F.min("_arrived") == F.max("_arrived")).alias("_new"), *aggregates
    )
    return aggregated.filter("_new").drop("_new")


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default partition count would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
