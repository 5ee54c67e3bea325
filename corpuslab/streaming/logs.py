"""Streaming jobs for raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpuslab.operators import log_records, log_reports
from corpuslab.operators.metrics import COUNTER_LABELS
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import stream_table
from corpuslab.streaming.runner import (
    append_batch,
    cached,
    deduplicate_stream,
    run_stream,
)

_START_SCHEMA = (
    "line_id bigint, instance_id bigint, function_name string, started_at timestamp"
)


def monitor_log_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``counters`` table from raw logs, writing rejected lines to ``quarantine``."""
    outputs = Outputs(spark, output)
    counters_table = KeyedTable(
        outputs.folder("counters"),
        "metric string, subject string, status string, total bigint, last_logged_at timestamp",
        COUNTER_LABELS,
        accumulate={"total": F.sum, "last_logged_at": F.max},
    )

    @cached
    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        rejected = parsed.dropna(subset="reason").select(
            "line_id", "instance_id", "reason", "line"
        )
        append_batch(outputs, "quarantine", rejected, batch_id)
        records = log_records.filter_valid_records(parsed)
        counters_table.upsert(log_reports.counters_from_log(records), commit=batch_id)

    lines = stream_table(spark, data_dir, "log_lines")
    parsed = log_records.parse_lines(lines, log_reports.COUNTER_FIELDS)
    run_stream(deduplicate_stream(parsed, "line_id"), outputs, write_batch)
    return counters_table.read()


def unfinished_invocations_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``unanswered`` table of invocations with no end event within the timeout.

    Start and end events may arrive out of order and arbitrarily late, which rules out a watermarked
    join. An unmatched start is inserted, then deleted if a matching end arrives later.
    """
    outputs = Outputs(spark, output)
    table = KeyedTable(
        outputs.folder("unanswered"),
        _START_SCHEMA,
        ["line_id"],
        bucket_by=["instance_id"],
    )

    @cached
    def write_batch(windows: DataFrame, batch_id: int) -> None:
        pending_starts = table.read(before=batch_id, near=windows)
        new_starts = (
            windows.dropna(subset="line_id").select(*pending_starts.columns).distinct()
        )
        inserts = log_reports.with_answered_flag(new_starts, windows).filter(
            ~col("answered")
        )
        deletes = log_reports.with_answered_flag(pending_starts, windows).filter(
            "answered"
        )
        table.upsert(
            inserts.unionByName(deletes), remove_if=col("answered"), commit=batch_id
        )

    lines = stream_table(spark, data_dir, "log_lines")
    run_stream(log_reports.invocation_windows(lines), outputs, write_batch, "update")
    return table.read()
