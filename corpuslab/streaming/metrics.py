"""Streaming jobs for metric events.

These jobs do not use event-time watermarks: clock skew could advance the watermark too far and
cause Spark to drop valid events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from corpuslab.operators import metrics
from corpuslab.operators.metrics import COUNTER_LABELS
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import stream_table
from corpuslab.streaming.runner import (
    append_batch,
    cached,
    deduplicate_stream,
    upsert_streaming_aggregate,
    run_stream,
)


def _stream_counter_events(
    spark: SparkSession, data_dir: str, extra_col: str
) -> DataFrame:
    events = metrics.select_counter_events(
        stream_table(spark, data_dir, "metric_events"), extra_col
    )
    return deduplicate_stream(events, "event_id")


def metric_counters_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``counters`` table of labelled counters per instance."""
    keys = ["instance_id", *COUNTER_LABELS]
    totals = (
        _stream_counter_events(spark, data_dir, "instance_id")
        .groupBy(*keys)
        .agg(count("*").alias("total"), F.max("event_time").alias("last_event_time"))
    )
    return upsert_streaming_aggregate(totals, Outputs(spark, output), "counters", keys)


def accuracy_gauge_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``gauges`` table of the latest accuracy per model and version."""
    gauges = metrics.latest_accuracies(stream_table(spark, data_dir, "metric_events"))
    return upsert_streaming_aggregate(
        gauges, Outputs(spark, output), "gauges", ["model_name", "version"]
    )


def interval_counters_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, seconds: int = 15
) -> DataFrame:
    """Maintain the ``windows`` table of event counts per event-time window.

    Events that arrive after the retention period are written to ``too_late``. Counts accumulate in
    the table, so old windows need no streaming state.
    """
    outputs = Outputs(spark, output)
    events = _stream_counter_events(spark, data_dir, "received_at")
    table = KeyedTable(
        outputs.folder("windows"),
        metrics.count_per_window(events, seconds).schema,
        ["window_start", *COUNTER_LABELS],
        accumulate={"n_events": F.sum},
    )

    @cached
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = metrics.is_expired_on_arrival()
        append_batch(outputs, "too_late", batch_df.filter(is_late), batch_id)
        table.upsert(
            metrics.count_per_window(batch_df.filter(~is_late), seconds),
            commit=batch_id,
        )

    run_stream(events, outputs, write_batch)
    return table.read()
