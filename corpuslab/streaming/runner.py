"""Streaming query execution and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from corpuslab.session import FOLLOW_SECONDS, REPEAT_HOURS, is_local
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.tracking.store import MODEL_FOLDER, TrackingStore, save_model

CHECKPOINT_FOLDER = "checkpoint"

BatchWriter = Callable[[DataFrame, int], None]

# Duplicates can arrive arbitrarily late, so seen IDs stay in state. RocksDB keeps that state on
# disk and uploads only its changelog. Explicit session settings take precedence.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    defaults = dict(_STATE_STORE)
    if is_local(spark):
        # Each partition opens its own state stores; the default of 200 takes minutes on one node.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def deduplicate_locally(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication shuffles every copy of a key to the same task, so a producer that keeps
    resending one row would create a hot key and overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(list(keys)).to_pandas().duplicated()
            yield batch.filter(~is_duplicate.to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def deduplicate_stream(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by key.

    If duplicates arrive within a known delay, set ``REPEAT_HOURS`` to bound the state. The
    watermark uses processing time, so no row is ever dropped for being late.
    """
    rows, ttl_hours = deduplicate_locally(rows, keys), REPEAT_HOURS.of(
        rows.sparkSession
    )
    if not ttl_hours:
        return rows.dropDuplicates(list(keys))
    timestamped_df = rows.withColumn("_seen", current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_seen", f"{ttl_hours} hours")
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_seen")


def cached(write_batch: BatchWriter) -> BatchWriter:
    """Wrap a batch writer to cache its micro-batch, avoiding recomputation across actions."""

    def write_cached(batch_df: DataFrame, number: int) -> None:
        batch_df.persist()
        try:
            write_batch(batch_df, number)
        finally:
            batch_df.unpersist()

    return write_cached


def run_stream(
    rows: DataFrame,
    outputs: Outputs,
    write_batch: BatchWriter,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with each micro-batch and its ID, blocking until the query terminates.

    After a failure, the last batch is replayed with the same rows and batch ID.
    """
    seconds = FOLLOW_SECONDS.of(outputs.spark)
    trigger = (
        {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", outputs.path(CHECKPOINT_FOLDER))
        .trigger(**trigger)
    )
    with _state_store_defaults(outputs.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame, outputs: Outputs, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return its contents."""
    table = KeyedTable(outputs.folder(name), aggregated_df.schema, keys)
    run_stream(
        aggregated_df,
        outputs,
        lambda rows, number: table.upsert(rows, commit=number),
        "update",
    )
    return table.read()


def batch_partition_path(name: str, number: int) -> str:
    """Return the relative path of the table partition for a micro-batch."""
    return f"{name}/batch={number}"


def append_batch(outputs: Outputs, name: str, rows: DataFrame, number: int) -> None:
    """Write a micro-batch to its own table partition, which is overwritten on retry."""
    rows.write.mode("overwrite").parquet(
        outputs.path(batch_partition_path(name, number))
    )


def read_all_batches(outputs: Outputs, name: str, schema: StructType) -> DataFrame:
    """Read all batch partitions of a table."""
    return outputs.read(name, schema).select(*schema.names)


def load_pinned_model(
    outputs: Outputs,
    uri: str | None,
    store: str | None,
    fit_model: Callable[[], PipelineModel],
) -> PipelineModel:
    """Load the stream's own copy of its model, keeping predictions consistent across restarts.

    On first start, the model is copied from ``uri``: either a path or ``models:/<name>/<stage>``
    in the tracking store at ``store``. Without a ``uri``, it is trained by calling ``fit_model``.
    """
    if not outputs.has(CHECKPOINT_FOLDER):
        tracking_store = TrackingStore(
            Outputs(outputs.spark, store or outputs.location)
        )
        save_model(tracking_store.load_model(uri) if uri else fit_model(), outputs)
    return PipelineModel.load(outputs.path(MODEL_FOLDER))
