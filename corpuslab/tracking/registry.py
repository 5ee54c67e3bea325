"""The persistent model registry."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from corpuslab.operators import registry
from corpuslab.operators.registry import VERSION_KEYS
from corpuslab.session import run_concurrently
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.storage import materialized
from corpuslab.sources.tables import SCHEMAS, create_local_dataframe
from corpuslab.tracking.ids import new_id
from corpuslab.tracking.journal import Journal

_CHANGE_SCHEMA = SCHEMAS["registry_changes"]


class RegistryError(LookupError):
    """Raised when a model version is not found or the registry rejects a change."""


class ModelRegistry:
    """A table of model versions, backed by a journal of changes.

    Applying changes appends them to the journal and replays the full history of only the affected
    versions. Late-arriving changes therefore correct the table, and duplicate changes are no-ops.
    """

    def __init__(self, folder: Outputs) -> None:
        self._folder = folder
        self._journal = Journal(folder, "registry_changes", "change_id", VERSION_KEYS)
        self._versions = KeyedTable(
            folder.folder("versions"),
            f"{SCHEMAS['model_versions']}, deleted boolean",
            VERSION_KEYS,
            bucket_by=VERSION_KEYS,
        )
        self._rejected = KeyedTable(
            folder.folder("rejected"), f"{_CHANGE_SCHEMA}, reason string", ["change_id"]
        )

    def start_from(self, versions: DataFrame) -> None:
        """Seed the registry with an initial snapshot of versions, unless it is already seeded.

        Seeding may happen late, e.g. after a training run. Raises ``RegistryError`` without
        modifying the registry if any of the version numbers has already been registered.
        """
        if self._versions.exists(before=1):
            return
        initial = versions.withColumn("deleted", lit(False))
        keys = list(VERSION_KEYS)
        if self._versions.exists():
            history = self._journal.read().join(versions, keys, "left_semi")
            if conflict := history.filter(col("action") == registry.REGISTER).first():
                raise RegistryError(
                    f"Version {conflict.version} of {conflict.model_name!r} is already registered at "
                    f"{self._folder.location}, so that registry cannot start from these versions"
                )
            self._replay(versions, history)
        # Commit the snapshot last, so that seeding can be retried after a partial failure.
        self._versions.upsert(initial, commit=0)

    def all_versions(self) -> DataFrame:
        """Return all versions, including deleted ones, with a ``deleted`` flag."""
        return self._versions.read()

    def versions(self) -> DataFrame:
        """Return the versions that have not been deleted."""
        return self.all_versions().filter(~col("deleted")).drop("deleted")

    def rejected_changes(self) -> DataFrame:
        """Return the rejected changes, each with its ``reason``."""
        return self._rejected.read()

    def revision(self) -> int | None:
        """Return the latest commit number, which increases whenever changes are applied."""
        return self._versions.last_commit()

    def timeline(self) -> DataFrame:
        """Replay the full journal and return when each version began serving, by model and stage."""
        initial = self._versions.read(before=1).drop("deleted")
        return registry.serving_timeline(
            registry.replay_changes(initial, self._journal.read())
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes with the ``registry_changes`` schema."""
        initial = self._versions.read(before=1, near=changes).drop("deleted")
        affected_keys = changes.select(*VERSION_KEYS).distinct()
        affected_versions = initial.join(affected_keys, list(VERSION_KEYS), "left_semi")
        self._replay(affected_versions, self._journal.add(changes))

    def register(
        self, model_name: str, run_id: int, description: str | None = None
    ) -> int:
        """Register a run's model and return its new version number. Numbers are never reused."""
        existing_versions = self.all_versions().filter(col("model_name") == model_name)
        version = (existing_versions.agg(F.max("version")).first()[0] or 0) + 1
        change = self._change(
            registry.REGISTER, model_name, version, None, run_id, description
        )
        # An unused version number has no history to replay.
        self._journal.append(change)
        self._store(registry.versions_from_registrations(change))
        return version

    def transition(self, model_name: str, version: int, stage: str) -> None:
        """Transition a version to a stage, leaving other versions unchanged."""
        self._insist_on(self._change(registry.TRANSITION, model_name, version, stage))

    def delete(self, model_name: str, version: int) -> None:
        """Permanently mark a version as deleted. Its run and saved model are retained."""
        self._insist_on(self._change(registry.DELETE, model_name, version))

    def resolve(self, model_name: str, stage: str = registry.PRODUCTION) -> Row:
        """Return the ``version`` and ``run_id`` of a model's highest version in a stage."""
        matches_model_and_stage = (col("model_name") == model_name) & (
            col("stage") == registry.normalize_stage(lit(stage))
        )
        candidates = (
            self.versions().filter(matches_model_and_stage).select("version", "run_id")
        )
        latest = candidates.orderBy(desc("version")).first()
        if latest is None:
            raise RegistryError(
                f"Model {model_name!r} has no version in stage {stage!r}"
            )
        return latest

    def _replay(self, initial: DataFrame, history: DataFrame) -> None:
        """Replay the versions' full history, then upsert their final state and rejected changes."""
        replayed = materialized(registry.replay_changes(initial, history))
        change_results = replayed.filter(col("change_id").isNotNull()).withColumn(
            "stage", col("typed_stage")
        )
        run_concurrently(
            self._folder.spark,
            lambda: self._store(registry.final_versions(replayed)),
            lambda: self._rejected.upsert(
                change_results, remove_if=col("reason").isNull()
            ),
        )

    def _store(self, versions: DataFrame) -> None:
        # Commit 0 is reserved for the initial snapshot.
        self._versions.upsert(versions, commit=None if self._versions.exists() else 1)

    def _change(
        self,
        action: str,
        model_name: str,
        version: int,
        stage: str | None = None,
        run_id: int | None = None,
        description: str | None = None,
    ) -> DataFrame:
        row = (
            new_id(),
            datetime.now(UTC),
            action,
            model_name,
            version,
            stage,
            run_id,
            description,
        )
        return create_local_dataframe(self._folder.spark, [row], _CHANGE_SCHEMA)

    def _insist_on(self, change: DataFrame) -> None:
        self.apply(change)
        rejected = self.rejected_changes().filter(
            col("change_id") == change.first().change_id
        )
        if rejection := rejected.first():
            raise RegistryError(
                f"Cannot {rejection.action} version {rejection.version} of {rejection.model_name!r}: "
                f"{rejection.reason}"
            )
