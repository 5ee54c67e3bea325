"""Intermediate tables written to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from corpuslab.llm.columns import shuffle_partitions
from corpuslab.sources import storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 1024**2),
}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which are not needed after a table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _write_and_reload(df: DataFrame, location: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.options(**_WRITE_OPTIONS).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute rows once into a new table under ``spark.checkpoint.dir``, which stays there."""
    return _write_and_reload(df, storage.new_folder(df.sparkSession))


class ScratchSpace:
    """Context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = storage.new_folder(spark)
        self._in_catalog: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for name in self._in_catalog:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        file_system, path = storage.resolve(self._spark, self._folder)
        file_system.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table, truncating its lineage."""
        return _write_and_reload(df, storage.join(self._folder, uuid.uuid4().hex))

    def bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Materialize ``df`` bucketed by ``key``, so joins on that key need not shuffle it."""
        name = f"corpuslab_scratch_{uuid.uuid4().hex}"
        self._in_catalog.append(name)
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        writer = df.write.bucketBy(
            min(shuffle_partitions(self._spark), max_buckets), key
        ).sortBy(key)
        writer.options(**_WRITE_OPTIONS, path=storage.join(self._folder, name))
        with _shuffle_cleanup(self._spark):
            writer.saveAsTable(name, "parquet")
        return self._spark.table(name)
