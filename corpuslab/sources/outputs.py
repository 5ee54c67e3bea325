"""Readers and writers for job outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from corpuslab.sources import storage
from corpuslab.sources.csv_files import read_csv, write_csv
from corpuslab.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


class Outputs:
    """A job's output directory.

    Each output has a fixed subdirectory that is overwritten on rerun; other contents are left
    untouched. Writers return the output read back from storage so that downstream steps do not
    recompute it. The location defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        if location is None:
            location = storage.new_folder(spark)
            log.info("Writing outputs to %s", location)
        if not str(location).strip():
            raise ValueError("The output location is empty")
        self.spark = spark
        self.location = str(location)

    def path(self, name: str) -> str:
        return storage.join(self.location, name)

    def folder(self, name: str) -> Outputs:
        return Outputs(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read a Parquet output, or return an empty DataFrame if it does not exist yet."""
        if not self.has(name):
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write a Parquet table, using the session's compression codec by default."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(
            self.path(name), compression=compression
        )
        return self.read(name, df.schema).select(*df.columns)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a Parquet table."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def sorted_out(
        self, name: str, df: DataFrame, is_valid: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Write the tables ``<name>/set=valid`` and ``<name>/set=rejected`` in one pass."""
        tagged_df = df.withColumn("set", when(is_valid, "valid").otherwise("rejected"))
        written_df = self.table(name, tagged_df, ["set"])
        is_valid = col("set") == "valid"
        return written_df.filter(is_valid).drop("set"), written_df.filter(
            ~is_valid
        ).drop("set")

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with a header."""
        write_csv(df, self.path(name), mode="overwrite")
        return read_csv(self.spark, self.path(name), df.schema)

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON object per row."""
        df.write.mode("overwrite").json(self.path(name), ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(self.path(name), mode="FAILFAST")

    def text(self, name: str, lines: DataFrame) -> None:
        """Write a single string column as lines of text."""
        lines.write.mode("overwrite").text(self.path(name))

    def report(self, name: str, df: DataFrame) -> None:
        """Write a human-readable summary as JSON under ``reports/``."""
        df.write.mode("overwrite").json(
            self.path(f"reports/{name}"), ignoreNullFields=False
        )
        log.info("Wrote the report %s", self.path(f"reports/{name}"))
