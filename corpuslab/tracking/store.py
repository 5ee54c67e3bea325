"""A single store for run records, the model registry and training artifacts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from corpuslab.operators.registry import DEFAULT_MODEL_NAME, PRODUCTION, VERSION_KEYS
from corpuslab.sources.outputs import Outputs
from corpuslab.tracking.ledger import RunLedger
from corpuslab.tracking.registry import ModelRegistry

REGISTRY_SCHEME = "models:/"
MODEL_FOLDER = "model"


def save_model(model: PipelineModel, folder: Outputs) -> str:
    """Save a model to a folder, overwriting any existing model, and return its path."""
    model.write().overwrite().save(folder.path(MODEL_FOLDER))
    return folder.path(MODEL_FOLDER)


def model_name_of(uri: str | None) -> str:
    """Return the name in ``models:/<name>[/<stage>]``, or the default name for any other input."""
    if uri is None or not uri.startswith(REGISTRY_SCHEME):
        return DEFAULT_MODEL_NAME
    return uri.removeprefix(REGISTRY_SCHEME).partition("/")[0]


class TrackingStore:
    """Manages the ``ledger``, ``registry`` and ``runs/<run id>`` folders of an output location."""

    def __init__(self, folder: Outputs) -> None:
        self.folder = folder
        self.ledger = RunLedger(folder.folder("ledger"))
        self.registry = ModelRegistry(folder.folder("registry"))

    def artifacts(self, run_id: int) -> Outputs:
        """Return the artifact folder for a run's model, results and dataset."""
        return self.folder.folder(f"runs/{run_id}")

    def model_of_run(self, run_id: int) -> PipelineModel:
        """Load the model saved by a run."""
        return PipelineModel.load(self.artifacts(run_id).path(MODEL_FOLDER))

    def model_locations(self) -> DataFrame:
        """Return the model ``location`` of every version, deleted or not; null if it has no run."""
        run_id = col("run_id").cast("string")
        location = concat(
            lit(self.folder.path("runs/")), run_id, lit(f"/{MODEL_FOLDER}")
        )
        return self.registry.all_versions().select(
            *VERSION_KEYS, location.alias("location")
        )

    def load_model(self, uri: str) -> PipelineModel:
        """Load a model from a ``models:/<name>[/<stage>]`` registry URI or a storage path."""
        if not uri.startswith(REGISTRY_SCHEME):
            return PipelineModel.load(uri)
        name, _, stage = uri.removeprefix(REGISTRY_SCHEME).partition("/")
        return self.model_of_run(
            self.registry.resolve(name, stage or PRODUCTION).run_id
        )
