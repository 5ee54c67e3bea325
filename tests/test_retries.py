"""Results are deterministic when failed tasks are retried with a different row order."""

import numpy as np
import pytest
from pyspark import TaskContext

from corpuslab.ml.forest import ForestClassifier, ForestSettings
from corpuslab.operators import ordered, sampling
from corpuslab.session import VALUES_PER_TASK
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def steady(spark):
    return spark.range(300, numPartitions=2).selectExpr(
        "id AS row_key",
        "int(id % 4) AS label",
        "array(id % 4 + sin(id), cos(id)) AS features",
    )


@pytest.fixture(scope="module")
def flaky(steady):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    return steady.mapInArrow(reorder_and_fail_first_attempt, steady.schema)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sampling.with_split(df, "row_key", "label"),
        lambda df: sampling.shuffled(df, "row_key"),
        lambda df: ordered.scan_groups(
            df, ["label"], ["row_key"], n=ordered.row_number()
        ),
    ],
    ids=["split", "shuffle", "scan"],
)
def test_operators_are_deterministic_under_task_retries(
    steady, flaky, tiny_slices, operator
):
    assert_same_rows(operator(flaky), operator(steady).toArrow())


def test_forest_fit_is_deterministic_under_task_retries(steady, flaky, configure):
    classifier = ForestClassifier(ForestSettings(n_trees=3, max_depth=4))
    expected = classifier.fit(steady).nodes
    configure(VALUES_PER_TASK, 600)
    assert np.array_equal(classifier.fit(flaky).nodes, expected)
