"""Model persistence in the Spark ML directory layout, compatible with ``PipelineModel.load``."""

from __future__ import annotations

import json
import time
from abc import abstractmethod
from typing import Any, ClassVar

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from corpuslab.sources import storage
from corpuslab.sources.tables import create_local_dataframe

# Models are held entirely in memory. A forest with this many nodes uses 90 to 200 MB per task.
MAX_MODEL_ROWS = 7_000_000


def check_model_size(n_rows: int) -> None:
    """Raise ``ValueError`` if a model exceeds the size limit. Call before collecting it."""
    if n_rows > MAX_MODEL_ROWS:
        raise ValueError(
            f"A model of {n_rows} nodes exceeds the limit of {MAX_MODEL_ROWS}; "
            "lower max_training_rows, n_trees or max_depth"
        )


class TableModel(Model, MLReadable, MLWritable):
    """Base class for models persisted as JSON settings and one size-limited Parquet table."""

    SCHEMA: ClassVar[str]

    @abstractmethod
    def _parts(self, spark: SparkSession) -> tuple[dict[str, Any], DataFrame]:
        """Return the settings and model data to persist."""

    @classmethod
    @abstractmethod
    def _from_parts(cls, settings: dict[str, Any], model_df: DataFrame) -> TableModel:
        """Rebuild a model from its saved settings and data. Row order is not guaranteed."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: TableModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        settings, model_df = self._model._parts(spark)
        model_df.write.parquet(storage.join(path, "data"))
        # DefaultParamsWriter writes the same metadata, but runs one Python task per core to do so.
        metadata = {
            "class": f"{type(self._model).__module__}.{type(self._model).__name__}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": self._model.uid,
            "paramMap": {},
            "defaultParamMap": {},
            "settings": settings,
        }
        metadata_df = create_local_dataframe(
            spark, [(json.dumps(metadata),)], "value string"
        )
        metadata_df.write.text(storage.join(path, "metadata"))


class _Reader(MLReader):
    def __init__(self, model_class: type[TableModel]) -> None:
        super().__init__()
        self._model_class = model_class

    def load(self, path: str) -> TableModel:
        spark = self.sparkSession
        settings = DefaultParamsReader.loadMetadata(path, spark)["settings"]
        model_df = spark.read.schema(self._model_class.SCHEMA).parquet(
            storage.join(path, "data")
        )
        check_model_size(model_df.count())
        return self._model_class._from_parts(settings, model_df)
