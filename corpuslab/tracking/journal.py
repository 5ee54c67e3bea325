"""An append-only journal from which a derived table can always be rebuilt."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from corpuslab.operators.skew import salted_join
from corpuslab.sources.buckets import (
    BUCKET_COLUMN,
    repartition_by_bucket,
    bucket_pruning_filter,
)
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import SCHEMAS


class Journal:
    """The deduplicated history of all rows ingested from an input table.

    It is stored under the table's name, so jobs that read the table can use the folder as their
    data directory. Rows are bucketed by key, and each batch scans only the buckets for its keys.
    """

    def __init__(
        self, folder: Outputs, table: str, id_col: str, keys: Sequence[str]
    ) -> None:
        self._folder = folder
        self._name = f"{table}.parquet"
        self._schema = SCHEMAS[table]
        self._row_id, self._keys = id_col, keys

    def read(self, bucket_filter: Column | None = None) -> DataFrame:
        """Read all rows, or only the buckets that match ``bucket_filter``."""
        df = self._folder.read(self._name, f"{self._schema}, {BUCKET_COLUMN} int")
        return df.filter(lit(True) if bucket_filter is None else bucket_filter).drop(
            BUCKET_COLUMN
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure that they are new."""
        self._folder.append(
            self._name, repartition_by_bucket(df, self._keys), [BUCKET_COLUMN]
        )

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Append new rows and return the full history of each key in the batch.

        Keys with no new rows are also returned, because the run that appended their rows may have
        failed before processing them.
        """
        if not self._folder.has(self._name):
            self.append(batch_df.distinct())
            return self.read()
        bucket_filter = bucket_pruning_filter(batch_df, self._keys)
        existing_ids = self.read(bucket_filter).select(self._row_id)
        self.append(batch_df.distinct().join(existing_ids, self._row_id, "left_anti"))
        batch_keys = batch_df.select(*self._keys).distinct()
        return salted_join(
            self.read(bucket_filter), batch_keys, self._keys, [self._row_id], "inner"
        )
