import tracemalloc

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import lit, xxhash64

from corpuslab.ml import kernels, persistence
from corpuslab.ml.forest import ForestClassifier, ForestSettings
from corpuslab.session import VALUES_PER_TASK
from corpuslab.sources.tables import create_local_dataframe

SCHEMA = "row_key bigint, label int, features array<double>"
SETTINGS = ForestSettings(n_trees=6, max_depth=5, min_rows_to_split=5)


def noisy_quadrants(n_rows, seed):
    """Generate noisy labels and signed features with ties and many zeros.

    Only the first two features are informative.
    """
    rng = np.random.default_rng(seed)
    values = rng.integers(-9, 10, (n_rows, 6)) * (rng.random((n_rows, 6)) < 0.7) / 2
    labels = 2 * (values[:, 0] > 0) + (values[:, 1] < 0)
    return values, np.where(
        rng.random(n_rows) < 0.1, rng.integers(0, 4, n_rows), labels
    )


def make_examples_df(spark, values, labels):
    return create_local_dataframe(
        spark, zip(range(len(labels)), labels, values, strict=True), SCHEMA
    )


@pytest.fixture(scope="module")
def data():
    return noisy_quadrants(400, seed=1)


@pytest.fixture(scope="module")
def examples(spark, data):
    return make_examples_df(spark, *data)


@pytest.fixture(scope="module")
def forest(examples):
    return ForestClassifier(SETTINGS).fit(examples)


@pytest.mark.parametrize("values_per_task", [1, 700])
def test_fit_is_independent_of_partitioning_and_task_size(
    examples, forest, configure, values_per_task
):
    configure(VALUES_PER_TASK, values_per_task)
    repartitioned_model = ForestClassifier(SETTINGS).fit(examples.repartition(3))
    assert np.array_equal(repartitioned_model.nodes, forest.nodes)


@pytest.mark.parametrize("min_rows_to_split", [2, 5])
def test_large_fit_preserves_bootstrap_and_split_rules(spark, min_rows_to_split):
    values, labels = noisy_quadrants(72_000, seed=3)
    # A value that occurs in only one row must still be a candidate split threshold.
    values[:, 5], values[-40:, 5], labels[-40:] = (
        0,
        np.arange(1, 41),
        np.arange(40) // 20,
    )
    examples = make_examples_df(spark, values, labels)
    settings = ForestSettings(n_trees=20, min_rows_to_split=min_rows_to_split)
    nodes = ForestClassifier(settings).fit(examples).nodes

    keys = examples.select(xxhash64(lit("forest"), "row_key")).toArrow()[0].to_numpy()
    root_counts = [
        np.bincount(labels, kernels.bootstrap_draws(keys, 42, tree))
        for tree in range(20)
    ]
    assert np.array_equal(nodes[nodes["node_id"] == 1]["class_counts"], root_counts)
    sizes = nodes["class_counts"].sum(axis=1)
    is_leaf = nodes["feature"] == kernels.LEAF
    assert (sizes[~is_leaf].min(), sizes[is_leaf].min()) == (min_rows_to_split, 1)
    assert 20 in nodes[nodes["feature"] == 5]["threshold"]


def test_max_training_rows_uses_stratified_sample(examples, data):
    classifier = ForestClassifier(ForestSettings(n_trees=3, max_training_rows=101))
    sample_df = classifier.draw(examples)
    counts = np.bincount([row.label for row in sample_df.collect()])
    assert (
        counts.sum() == 101
        and np.abs(counts - np.bincount(data[1]) * 101 / 400).max() < 1
    )
    uncapped_model = ForestClassifier(ForestSettings(n_trees=3)).fit(sample_df)
    assert np.array_equal(
        classifier.fit(examples.repartition(3)).nodes, uncapped_model.nodes
    )


def test_nodes_have_correct_class_counts_and_optimal_thresholds(examples, data, forest):
    values, labels = data
    keys = examples.select(xxhash64(lit("forest"), "row_key")).toArrow()[0].to_numpy()

    def purity(*child_weights):
        counts = [np.bincount(labels, row_weights, 4) for row_weights in child_weights]
        return sum((n**2).sum() / n.sum() for n in counts if n.any())

    node_weights = {
        (tree, 1): kernels.bootstrap_draws(keys, SETTINGS.seed, tree)
        for tree in range(6)
    }
    assert 0.3 < np.mean([weights == 0 for weights in node_weights.values()]) < 0.44
    for tree, node_id, feature, threshold, class_counts in forest.nodes:
        weights = node_weights.pop((tree, node_id))
        assert np.array_equal(class_counts, np.bincount(labels, weights, 4))
        if feature != kernels.LEAF:
            column = values[:, feature]
            left = weights * (column <= threshold)
            right = weights * (column > threshold)
            best = max(
                purity(weights * (column <= v), weights * (column > v))
                for v in set(column)
            )
            assert purity(left, right) == pytest.approx(best)
            assert weights.sum() >= 5 and node_id < 2**5 and left.any() and right.any()
            node_weights |= {(tree, 2 * node_id): left, (tree, 2 * node_id + 1): right}
    assert not node_weights


def test_probabilities_are_mean_of_leaf_class_distributions(examples, forest):
    nodes = {(node["tree"], node["node_id"]): node for node in forest.nodes}

    def predict_proba(tree, features, node_id=1):
        _, _, feature, threshold, counts = nodes[tree, node_id]
        if feature == kernels.LEAF:
            return counts / counts.sum()
        return predict_proba(
            tree, features, 2 * node_id + (features[feature] > threshold)
        )

    for row in forest.transform(examples).collect():
        expected = np.mean(
            [predict_proba(tree, row.features) for tree in range(6)], axis=0
        )
        assert row.probability == pytest.approx(expected)
        assert (
            row.confidence
            == row.probability[row.predicted_label]
            == max(row.probability)
        )


def test_holdout_accuracy_matches_spark_ml(spark, examples):
    holdout_df = make_examples_df(spark, *noisy_quadrants(1000, seed=2))
    train, test = (
        df.withColumn("features", array_to_vector("features"))
        for df in (examples, holdout_df)
    )
    scored_df = (
        ForestClassifier(ForestSettings(n_trees=30, max_depth=8))
        .fit(train)
        .transform(test)
    )
    baseline_df = (
        RandomForestClassifier(numTrees=30, maxDepth=8, seed=1)
        .fit(train)
        .transform(test)
    )
    n_correct = scored_df.filter("label = predicted_label").count()
    assert n_correct >= max(850, baseline_df.filter("label = prediction").count() - 30)


def test_sparse_vectors_give_the_same_forest_as_arrays(spark, data, forest):
    rows = [
        (
            i,
            int(label),
            SparseVector(6, {j: v for j, v in enumerate(values) if v or j == 2}),
        )
        for i, (values, label) in enumerate(zip(*data, strict=True))
    ]
    sparse_df = spark.createDataFrame(rows, ["row_key", "label", "features"])
    assert np.array_equal(ForestClassifier(SETTINGS).fit(sparse_df).nodes, forest.nodes)


def test_pruning_matches_fitting_a_smaller_forest(examples, forest):
    settings = ForestSettings(n_trees=2, max_depth=3, min_rows_to_split=5)
    assert np.array_equal(
        forest.pruned(2, 3).nodes, ForestClassifier(settings).fit(examples).nodes
    )


def test_oversized_model_is_rejected_not_pruned(
    examples, forest, tmp_path, monkeypatch
):
    PipelineModel([forest]).save(str(tmp_path / "model"))
    monkeypatch.setattr(persistence, "MAX_MODEL_ROWS", len(forest.nodes))
    assert np.array_equal(ForestClassifier(SETTINGS).fit(examples).nodes, forest.nodes)
    monkeypatch.setattr(persistence, "MAX_MODEL_ROWS", len(forest.nodes) - 1)
    with pytest.raises(ValueError, match="max_training_rows"):
        ForestClassifier(SETTINGS).fit(examples)
    with pytest.raises(ValueError, match="exceeds the limit"):
        PipelineModel.load(str(tmp_path / "model"))


def test_importances_rank_informative_features_highest(forest):
    importances = forest.importances()
    assert importances.sum() == pytest.approx(1) and importances.min() >= 0
    assert set(np.argsort(importances)[-2:]) == {0, 1}


def test_saved_forest_loads_unchanged(forest, tmp_path):
    PipelineModel([forest]).save(str(tmp_path / "model"))
    assert np.array_equal(
        PipelineModel.load(str(tmp_path / "model")).stages[0].nodes, forest.nodes
    )


def test_fit_save_load_and_transform_do_not_materialize_nodes_on_driver(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    examples = make_examples_df(spark, rng.random((8000, 4)), rng.integers(0, 4, 8000))
    tracemalloc.start()
    try:
        PipelineModel([ForestClassifier().fit(examples)]).save(str(tmp_path / "model"))
        loaded_model = PipelineModel.load(str(tmp_path / "model"))
        scored_df = loaded_model.transform(examples)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < loaded_model.stages[0].nodes.nbytes
    assert scored_df.filter("label = predicted_label").count() == 8000


def test_constant_features_predict_majority_class(spark):
    model = ForestClassifier().fit(
        make_examples_df(spark, np.zeros((4, 2)), [2, 2, 2, 1])
    )
    test_df = create_local_dataframe(
        spark, [(1, 0, [5.0, 0.0]), (2, 0, None), (3, 0, [1.0] * 3)], SCHEMA
    )
    assert [row.predicted_label for row in model.transform(test_df).collect()] == [
        2,
        None,
        None,
    ]
    assert not model.importances().any()


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 7, [1.0])],
        [(1, 0, [np.nan])],
        [(1, 0, None)],
        [(1, 0, [1.0]), (2, 1, [1.0, 2.0])],
    ],
)
def test_fit_rejects_invalid_training_rows(spark, rows):
    with pytest.raises(ValueError, match="rows"):
        ForestClassifier().fit(create_local_dataframe(spark, rows, SCHEMA))
