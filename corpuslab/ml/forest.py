"""A random forest classifier as a Spark ML stage."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.ml import Estimator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from corpuslab.functions.categories import N_CLASSES, is_valid_category
from corpuslab.ml import growing, kernels, trees
from corpuslab.ml.persistence import TableModel
from corpuslab.ml.shipping import broadcast_model
from corpuslab.operators.datasets import all_finite
from corpuslab.operators.sampling import SEED, sample_stratified

log = logging.getLogger(__name__)

# Node IDs double with each level and must fit in a bigint.
MAX_DEPTH = 60
MAX_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    The same parameters apply at any data volume. Only ``max_training_rows`` limits the training
    set, and therefore the model, which must fit in each task's memory. Larger inputs are reduced
    to a seeded stratified sample of that size. Split thresholds are chosen from ``max_bins``
    quantiles computed over all training rows.
    """

    n_trees: int = 100
    max_depth: int = MAX_DEPTH
    min_rows_to_split: int = 2
    seed: int = SEED
    max_training_rows: int = MAX_TRAINING_ROWS
    max_bins: int = 128

    def __post_init__(self) -> None:
        sizes = (self.n_trees, self.max_training_rows, self.max_bins)
        if min(sizes) < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"No such forest can be grown: {self}")

    def rules_for(self, n_features: int) -> kernels.TreeParams:
        return kernels.TreeParams(
            self.seed,
            n_features,
            N_CLASSES,
            self.max_depth,
            self.min_rows_to_split,
            self.max_bins,
        )


def _sparse_entries(df: DataFrame) -> tuple[Column, Column, Column]:
    """Return the size, non-zero indices and non-zero values of the ``features`` vector or array."""

    def to_sparse(values: Column) -> tuple[Column, Column, Column]:
        indices = array_compact(
            transform(values, lambda v, i: when(~v.eqNullSafe(0), i))
        )
        return array_size(values), indices, F.filter(values, lambda v: ~v.eqNullSafe(0))

    if not isinstance(df.schema["features"].dataType, VectorUDT):
        return to_sparse(col("features").cast("array<double>"))
    vector = unwrap_udt("features")
    n_stored, nonzero_positions, values = to_sparse(vector["values"])
    indices = transform(nonzero_positions, lambda i: coalesce(vector["indices"][i], i))
    return coalesce(vector["size"], n_stored), indices, values


class ForestClassifier(Estimator):
    """Fits a random forest on ``features``, a class code in ``label`` and a unique ``row_key``.

    Each tree is trained on a bootstrap sample, and each split minimizes Gini impurity over a random
    subset of sqrt(n_features) features. Training is deterministic for the same rows and settings.
    """

    def __init__(self, settings: ForestSettings | None = None) -> None:
        super().__init__()
        self.settings = settings or ForestSettings()

    def _fit(self, dataset: DataFrame) -> ForestModel:
        return self.fit_drawn(self.draw(dataset))

    def draw(self, dataset: DataFrame) -> DataFrame:
        """Return a stratified training sample. Requires only the key and label, not features."""
        settings = self.settings
        return sample_stratified(
            dataset, "row_key", "label", settings.max_training_rows, settings.seed
        )

    def fit_drawn(self, dataset: DataFrame) -> ForestModel:
        """Fit on all rows of an already sampled dataset."""
        width, indices, values = _sparse_entries(dataset)
        train_df = dataset.select(
            xxhash64(lit("forest"), "row_key").alias("key"),
            col("label").cast("int"),
            indices.alias("indices"),
            values.alias("values"),
            width.alias("width"),
        ).persist()
        try:
            return self._grow(train_df)
        finally:
            train_df.unpersist()

    def _grow(self, train_df: DataFrame) -> ForestModel:
        is_valid = (
            is_valid_category(col("label"))
            & all_finite(col("values"))
            & (col("width") > 0)
        )
        shape_counts = (
            train_df.groupBy(
                "width", size("values").alias("length"), is_valid.alias("is_sound")
            )
            .count()
            .collect()
        )
        if not shape_counts:
            raise ValueError("There are no rows to train on")
        if len({row.width for row in shape_counts}) > 1 or not all(
            row.is_sound for row in shape_counts
        ):
            raise ValueError(
                "Training rows need a class code and equally many finite features"
            )

        counts_by_length = {row.length: row["count"] for row in shape_counts}
        params = self.settings.rules_for(shape_counts[0].width)
        n_trees = self.settings.n_trees
        log.info("Fitting %d trees on %d rows", n_trees, sum(counts_by_length.values()))
        packed = growing.grow_forest(
            train_df.drop("width"), counts_by_length, n_trees, params
        )
        return ForestModel(packed, params.n_features)


class ForestModel(TableModel):
    """Adds ``probability`` per class, ``predicted_label`` and its ``confidence``.

    Probabilities are the class distributions of a row's leaves, averaged over the trees.
    All three columns are null if ``features`` is null or has the wrong size.
    """

    SCHEMA = trees.NODE_SCHEMA

    def __init__(self, packed_trees: Sequence[bytes], n_features: int) -> None:
        super().__init__()
        self._packed = list(packed_trees)
        self.n_features = n_features
        self._shipped: dict[SparkContext, Broadcast] = {}

    def _trees(self) -> Iterator[np.ndarray]:
        return (trees.unpack_tree(packed, N_CLASSES) for packed in self._packed)

    @property
    def nodes(self) -> np.ndarray:
        """All nodes in one array, at 56 bytes each. For a large forest, prefer ``node_table``."""
        return np.concatenate(list(self._trees()))

    def _parts(self, spark: SparkSession) -> tuple[dict[str, Any], DataFrame]:
        return {"n_features": self.n_features}, self.node_table(spark)

    @classmethod
    def _from_parts(cls, settings: dict[str, Any], model_df: DataFrame) -> ForestModel:
        return cls(trees.from_table(model_df, N_CLASSES), settings["n_features"])

    def _voters(self, spark: SparkSession) -> Broadcast:
        """Return the predictor, built and broadcast only once per SparkContext."""
        if spark.sparkContext not in self._shipped:
            predictor = kernels.ForestPredictor.of(
                self._trees(), self.n_features, N_CLASSES
            )
            self._shipped[spark.sparkContext] = broadcast_model(spark, predictor)
        return self._shipped[spark.sparkContext]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictor = self._voters(dataset.sparkSession)
        n_features = self.n_features

        @arrow_udf("array<double>")
        def predict_proba(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for indices, values in batches:
                probs = predictor.value.probabilities(
                    kernels.SparseMatrix.of(indices, values)
                )
                offsets = np.arange(len(probs) + 1, dtype=np.int32) * N_CLASSES
                yield pa.ListArray.from_arrays(offsets, probs.ravel())

        width, indices, values = _sparse_entries(dataset)
        is_valid = width == n_features
        confidence = array_max("probability")
        # Spark evaluates Python UDFs on every row, even inside when(), so mask the inputs too.
        probability = when(
            is_valid, predict_proba(when(is_valid, indices), when(is_valid, values))
        )
        return dataset.withColumn("probability", probability).withColumns(
            {
                "predicted_label": (array_position("probability", confidence) - 1).cast(
                    "int"
                ),
                "confidence": confidence,
            }
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. Node k routes values <= its threshold to 2k, others to 2k+1."""
        return trees.to_table(spark, self._packed, N_CLASSES)

    def pruned(self, n_trees: int, max_depth: int) -> ForestModel:
        """Return a pruned model, equal to refitting the same rows with fewer or shallower trees."""
        packed = []
        for tree in islice(self._trees(), n_trees):
            nodes = tree[tree["node_id"] < 2 ** (max_depth + 1)]
            at_max_depth = nodes["node_id"] >= 2**max_depth
            nodes["feature"][at_max_depth], nodes["threshold"][at_max_depth] = (
                kernels.LEAF,
                0.0,
            )
            packed.append(trees.pack(nodes))
        return ForestModel(packed, self.n_features)

    def importances(self) -> np.ndarray:
        """Return each feature's mean weighted decrease in Gini impurity, normalized per tree."""
        totals = np.zeros(self.n_features)
        for nodes in self._trees():
            counts = nodes["class_counts"].astype(float)
            purity = (counts**2).sum(axis=1) / counts.sum(axis=1).clip(1)
            is_split = nodes["feature"] != kernels.LEAF
            left = kernels.left_children(nodes)[is_split]
            gains = (purity[left] + purity[left + 1] - purity[is_split]).clip(0)
            if gains.any():
                np.add.at(
                    totals, nodes["feature"][is_split], gains / gains.cumsum()[-1]
                )
        return totals / (totals.sum() or 1.0)
