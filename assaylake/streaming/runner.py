"""Helpers for starting streaming queries that write through ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaylake.sources.lake import Lake
from assaylake.sources.scratch import Scratch
from assaylake.sources.versioned import VersionedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark may replay the last batch with the same ``token``."""

    rows: DataFrame
    token: str
    scratch: Scratch

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.last_source() == self.token


def start_stream(
    df: DataFrame,
    lake: Lake,
    stream_name: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the lake's ``stream_name`` stream, or resume it from its checkpoint.

    ``every`` is the trigger interval, such as ``1 minute``. Without it, the query processes all
    available data and stops. ``settings`` apply to this stream only.
    """
    checkpoint = lake.stream_checkpoint(stream_name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so the idempotency token also includes the checkpoint's query id.
        token = f"{stream_name}-{checkpoint.read_json('metadata')['id']}-{batch_id}"
        with Scratch(lake.spark) as scratch:
            process_batch(MicroBatch(batch_df, token, scratch))

    writer = df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf(lake.spark, settings or {}):
        return writer.option("checkpointLocation", checkpoint.path).start()


def make_upsert_writer(table: VersionedTable) -> Callable[[MicroBatch], None]:
    """Return an update-mode batch writer that commits one snapshot per batch and skips committed batches."""

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            # The batch must still be evaluated, because Spark commits its state only when the rows are consumed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            table.upsert(batch.rows, batch.token)

    return upsert_batch


def build_state_store_conf(
    spark: SparkSession, num_partitions: int | None = None, on_disk: bool = False
) -> dict[str, str]:
    """Build the state store settings for a stream. Spark fixes them when the stream first starts.

    Set ``on_disk`` for state that grows with the data. It selects RocksDB unless the session sets a provider.
    """
    settings = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    return settings | (
        _ROCKSDB_CONF
        if on_disk and spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        else {}
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
