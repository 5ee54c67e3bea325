"""Streaming ingestion of model registry changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslab.plans.registry import open_registry
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import stream_table
from corpuslab.streaming.runner import run_stream


def merge_registry_changes_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge changes into the registry regardless of arrival order, and return all its versions.

    A late-arriving change can invalidate subsequent ones, so each version's history is required.
    It is kept in the registry's journal, where it can grow unbounded, rather than in a state store.
    """
    outputs = Outputs(spark, output)
    registry = open_registry(outputs, data_dir)
    changes = stream_table(spark, data_dir, "registry_changes")
    run_stream(changes, outputs, lambda batch_df, batch_id: registry.apply(batch_df))
    return registry.all_versions().select(
        "model_name", "version", "stage", "deleted", "updated_at"
    )
