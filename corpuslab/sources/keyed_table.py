"""Upsert support for plain Parquet tables."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from corpuslab.sources import storage
from corpuslab.sources.buckets import (
    BUCKET_COLUMN,
    repartition_by_bucket,
    bucket_pruning_filter,
)
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import create_local_dataframe

COMMITS_PER_SNAPSHOT = 16

_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
# Manifest of the active commits as of the last compaction. Saves readers a directory listing.
_LAST_MERGE_FILE = "_last_merge"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only changed rows.

    Each commit is a numbered Parquet directory that becomes visible once Spark writes its
    ``_SUCCESS`` marker, so a failed write leaves the table unchanged. Regular commits are deltas,
    which readers merge by key. Periodically, a commit compacts all deltas since the base commit.
    Once the deltas reach half the size of the base, it writes a full snapshot as the new base.
    Concurrent writers are not supported. ``bucket_by`` enables bucket pruning on read; its columns
    must be immutable for a given key.

    The latest row per key replaces earlier ones, unless ``accumulate`` maps every non-key column
    to an aggregate function, such as a sum.
    """

    def __init__(
        self,
        folder: Outputs,
        schema: str | StructType,
        keys: Sequence[str],
        accumulate: Mapping[str, Callable[[str], Column]] | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._accumulate = accumulate
        self._bucket_by = list(bucket_by)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, optionally only among IDs lower than ``before``."""
        return bool(self._current_commits(before))

    def last_commit(self) -> int | None:
        """Return the latest commit ID, or None if there are no commits."""
        return max(map(_number, self._current_commits()), default=None)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to the commit ID ``before``.

        If ``near`` is given, scan only the buckets that its rows map to.
        """
        commits = self._current_commits(before)
        if not commits:
            return create_local_dataframe(self._folder.spark, [], self._schema)
        rows = self._scan(
            commits,
            None if near is None else bucket_pruning_filter(near, self._bucket_by),
        )
        if len(commits) > 1:
            rows = self._merged(rows)
        return rows.filter(~col("_removed")).select(*self._schema.names)

    def upsert(
        self,
        rows: DataFrame,
        remove_if: Column | None = None,
        commit: int | None = None,
    ) -> None:
        """Upsert rows with unique keys, deleting the keys of rows that match ``remove_if``.

        Streams pass their batch ID as ``commit`` for idempotency: a retried batch overwrites its
        previous attempt. Commit IDs must be consecutive.
        """
        prior_commits = self._current_commits(commit)
        if commit is None:
            commit = _number(prior_commits[-1]) + 1 if prior_commits else 0
        is_removed = lit(False) if remove_if is None else remove_if
        commit_col = lit(commit).cast("bigint").alias("_commit")
        commit_df = rows.select(
            *self._schema.names, is_removed.alias("_removed"), commit_col
        )
        kind = _CHANGES
        if len(prior_commits) >= COMMITS_PER_SNAPSHOT:
            base, *deltas = prior_commits
            kind = (
                _SNAPSHOT if 2 * self._size(deltas) >= self._size([base]) else _MERGED
            )
            existing_df = self._scan(prior_commits if kind == _SNAPSHOT else deltas)
            commit_df = self._merged(existing_df.unionByName(commit_df)).select(
                "*", commit_col
            )
            commit_df = (
                commit_df.filter(~col("_removed")) if kind == _SNAPSHOT else commit_df
            )

        name = f"{commit:010d}-{kind}"
        writer = commit_df.write
        if self._bucket_by:
            writer = repartition_by_bucket(
                commit_df, self._bucket_by
            ).write.partitionBy(BUCKET_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static")
        writer.parquet(self._folder.path(name), mode="overwrite")
        if kind != _CHANGES:
            manifest = " ".join(_active_commits_after(prior_commits, name))
            storage.write_text_file(
                self._folder.spark, self._folder.path(_LAST_MERGE_FILE), f"{manifest}\n"
            )

    def _current_commits(self, before: int | None = None) -> list[str]:
        """Return the active commits, listing the directory only if no complete manifest applies."""
        if before is not None and before <= 1:
            return list(filter(None, map(self._finished, range(before))))
        manifest = storage.read_text_file(
            self._folder.spark, self._folder.path(_LAST_MERGE_FILE)
        )
        manifest_commits = manifest.split() if manifest.endswith("\n") else []
        last_id = _number(manifest_commits[-1]) if manifest_commits else None
        if (
            manifest_commits
            and (before is None or last_id < before)
            and self._finished(last_id)
        ):
            newer_commits = map(self._finished, itertools.count(last_id + 1))
            names = [*manifest_commits, *itertools.takewhile(bool, newer_commits)]
        else:
            names = storage.finished_folders(self._folder.spark, self._folder.location)
        return reduce(
            _active_commits_after,
            (n for n in names if before is None or _number(n) < before),
            [],
        )

    def _finished(self, commit: int) -> str | None:
        names = (f"{commit:010d}-{kind}" for kind in (_CHANGES, _MERGED, _SNAPSHOT))
        return next(
            (name for name in names if self._folder.has(f"{name}/_SUCCESS")), None
        )

    def _size(self, commits: list[str]) -> int:
        return storage.size_in_bytes(
            self._folder.spark, *map(self._folder.path, commits)
        )

    def _scan(
        self, commits: list[str], bucket_filter: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_removed", "boolean")
            .add("_commit", "long")
        )
        spark = self._folder.spark
        paths = map(self._folder.path, commits)
        if not self._bucket_by:
            return spark.read.schema(schema).parquet(*paths)
        schema.add(BUCKET_COLUMN, "integer")
        rows = reduce(
            DataFrame.union, (spark.read.schema(schema).parquet(path) for path in paths)
        )
        return (rows if bucket_filter is None else rows.filter(bucket_filter)).drop(
            BUCKET_COLUMN
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy(*self._keys)
        if self._accumulate:
            agg_exprs = [
                agg_fn(name).alias(name) for name, agg_fn in self._accumulate.items()
            ]
            return grouped.agg(*agg_exprs, lit(False).alias("_removed"))
        value_cols = [name for name in self._schema.names if name not in self._keys]
        latest = max_by(struct(*value_cols, "_removed"), "_commit").alias("latest")
        return grouped.agg(latest).select(*self._keys, "latest.*")


def _active_commits_after(commits: list[str], name: str) -> list[str]:
    """Return the active commits after applying the commit ``name``."""
    n_retained = {_SNAPSHOT: 0, _MERGED: 1}.get(name.partition("-")[2], len(commits))
    return [*commits[:n_retained], name]


def _number(commit_name: str) -> int:
    return int(commit_name.partition("-")[0])
