"""Jobs that maintain and query the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, xxhash64

from corpuslab.operators import registry, runs
from corpuslab.operators.registry import DEFAULT_MODEL_NAME, PRODUCTION, VERSION_KEYS
from corpuslab.operators.skew import salted_join
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.storage import materialized
from corpuslab.sources.tables import read_table
from corpuslab.tracking.registry import ModelRegistry
from corpuslab.tracking.store import REGISTRY_SCHEME, TrackingStore


def open_registry(outputs: Outputs, data_dir: str) -> ModelRegistry:
    """Open the registry at the output location, initializing it from ``model_versions`` if new."""
    model_registry = TrackingStore(outputs).registry
    model_registry.start_from(read_table(outputs.spark, data_dir, "model_versions"))
    return model_registry


def _replay_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = read_table(spark, data_dir, "model_versions")
    return registry.replay_changes(
        versions, read_table(spark, data_dir, "registry_changes")
    )


def merge_registry_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply registrations, transitions and deletions to the registry and return active versions.

    Changes that cannot be applied are written to ``registry/rejected`` with a rejection reason.
    """
    model_registry = open_registry(Outputs(spark, output), data_dir)
    model_registry.apply(read_table(spark, data_dir, "registry_changes"))
    return model_registry.versions()


def register_run_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create and return model versions for unregistered runs that request registration.

    Version numbers reserved by pending registrations are not reused.
    """
    model_registry = open_registry(Outputs(spark, output), data_dir)
    changes = read_table(spark, data_dir, "registry_changes")
    reserved = changes.filter(col("action") == registry.REGISTER).select(
        *VERSION_KEYS, "run_id"
    )
    known_versions = reserved.unionByName(
        model_registry.all_versions().select(*reserved.columns)
    )
    requests = runs.registration_requests(read_table(spark, data_dir, "run_entries"))
    new_versions = materialized(registry.assign_next_versions(requests, known_versions))
    registrations = new_versions.withColumns(
        {
            "change_id": xxhash64(lit(registry.REGISTER), "run_id"),
            "changed_at": col("created_at"),
            "action": lit(registry.REGISTER),
            "stage": lit(None).cast("string"),
        }
    )
    model_registry.apply(registrations.select(*changes.columns))
    return new_versions


def stage_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each version's stages and their validity intervals to the ``stage_history`` table."""
    periods = registry.stage_periods(_replay_registry_changes(spark, data_dir))
    return Outputs(spark, output).table("stage_history", periods)


def list_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every model with its latest version in each stage."""
    return registry.model_summaries(read_table(spark, data_dir, "model_versions"))


def list_model_versions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL_NAME
) -> DataFrame:
    """List a model's versions, each with the accuracy of its source run."""
    versions = registry.rank_model_versions(
        read_table(spark, data_dir, "model_versions"), model_name
    )
    accuracies = runs.logged_accuracies(read_table(spark, data_dir, "run_entries"))
    return salted_join(versions, accuracies, ["run_id"], ["version"], "left").select(
        "version",
        "place",
        "status",
        "stage",
        "run_id",
        "created_at",
        "updated_at",
        "accuracy",
    )


def resolve_production(
    spark: SparkSession, data_dir: str, stage: str = PRODUCTION
) -> DataFrame:
    """Resolve each model name to its latest version in the given stage, with dataset lineage."""
    serving_versions = (
        read_table(spark, data_dir, "model_versions")
        .groupBy("model_name")
        .agg(registry.latest_version_in_stage(stage).alias("newest"))
        .select("model_name", "newest.*")
    )
    lineage = runs.get_run_lineage(read_table(spark, data_dir, "run_entries"))
    return salted_join(
        serving_versions, lineage, ["run_id"], ["model_name"], "left"
    ).select(
        "model_name",
        concat(lit(REGISTRY_SCHEME), "model_name", lit(f"/{stage}")).alias("model_uri"),
        col("version").isNotNull().alias("found"),
        "version",
        "run_id",
        "dataset_source",
        "accuracy",
    )
