"""A deterministic decision tree with exact splits: no binning or floating-point error."""

from __future__ import annotations

from fractions import Fraction
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from corpuslab.functions.categories import N_CLASSES
from corpuslab.functions.numbers import integer_divide
from corpuslab.functions.reuse import prevent_inlining
from corpuslab.ml.persistence import TableModel
from corpuslab.operators.ordered import running_sum, scan_groups
from corpuslab.operators.sampling import class_sizes
from corpuslab.sources.storage import materialized
from corpuslab.sources.tables import create_local_dataframe

_RULE_SCHEMA = """
    node_id int, depth int, n_rows bigint, majority_label int, feature string, threshold double"""
# Each level's nodes are inlined in the query plan and broadcast, so keep the tree shallow.
MAX_DEPTH = 10
# Distinct purities over n rows differ by at least 16 / n**4, so 52 digits suffice for 10**12 rows.
_DIGIT_GROUPS, _GROUP_BASE = 4, 10**13
_ROUNDING_TOLERANCE = 1e-13


def fit_exact_tree(
    train_df: DataFrame,
    feature_names: list[str],
    max_depth: int,
    min_rows_to_split: int,
) -> DataFrame:
    """Fit a Gini tree on ``features`` and ``label``, one level per pass, and return its nodes.

    Every value of every feature is a candidate threshold. Rows at or below it go from node k to
    node 2k, the others to 2k + 1. Ties are broken by lowest feature index, then lowest threshold.
    """
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(f"max_depth must lie between 0 and {MAX_DEPTH}")
    root_counts = dict(class_sizes(train_df, "label").collect())
    level = (
        {1: [root_counts.get(label, 0) for label in range(N_CLASSES)]}
        if root_counts
        else {}
    )
    routed_df = train_df.withColumn("node_id", lit(1))
    nodes = []

    for depth in range(max_depth + 1):
        splittable = {
            node_id: counts
            for node_id, counts in level.items()
            if depth < max_depth
            and max(counts) < sum(counts)
            and sum(counts) >= min_rows_to_split
        }
        children, conditions, routing_exprs = {}, {}, []
        for split in (
            _find_best_splits(_candidate_splits(routed_df, splittable))
            if splittable
            else []
        ):
            if _purity(split.left) + _purity(split.right) > _purity(
                level[split.node_id]
            ):
                children |= {
                    2 * split.node_id: split.left,
                    2 * split.node_id + 1: split.right,
                }
                conditions[split.node_id] = (feature_names[split.feature], split.value)
                side = (col("features")[split.feature] > split.value).cast("int")
                routing_exprs.append(
                    when(col("node_id") == split.node_id, 2 * split.node_id + side)
                )
        nodes += [
            (
                node_id,
                depth,
                sum(n),
                n.index(max(n)),
                *conditions.get(node_id, (None, None)),
            )
            for node_id, n in level.items()
        ]
        if not children:
            break
        routed_df, level = (
            routed_df.withColumn("node_id", prevent_inlining(coalesce(*routing_exprs))),
            children,
        )
    return create_local_dataframe(train_df.sparkSession, sorted(nodes), _RULE_SCHEMA)


class TreeModel(TableModel):
    """Evaluates a tree from ``fit_exact_tree`` as a single SQL expression.

    Adds ``predicted_label``: the majority label of the row's leaf, or null if the feature count is
    wrong. Nodes do not store class probabilities, so ``confidence`` is always null.
    """

    SCHEMA = _RULE_SCHEMA

    def __init__(self, rules: pa.Table, feature_names: list[str]) -> None:
        super().__init__()
        if rules.num_rows == 0:
            raise ValueError("There are no rows to train on")
        self.rules = rules
        self.feature_names = feature_names
        self.n_features = len(feature_names)

    def _parts(self, spark: SparkSession) -> tuple[dict[str, Any], DataFrame]:
        return {"feature_names": self.feature_names}, spark.createDataFrame(
            self.rules
        ).coalesce(1)

    @classmethod
    def _from_parts(cls, settings: dict[str, Any], model_df: DataFrame) -> TreeModel:
        return cls(model_df.toArrow(), settings["feature_names"])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        nodes = {node["node_id"]: node for node in self.rules.to_pylist()}

        def build_subtree_expr(node_id: int) -> Column:
            node = nodes[node_id]
            if node["feature"] is None:
                return lit(node["majority_label"])
            value = get("features", self.feature_names.index(node["feature"]))
            left = build_subtree_expr(2 * node_id)
            right = build_subtree_expr(2 * node_id + 1)
            return when(value <= node["threshold"], left).otherwise(right)

        label = when(array_size("features") == self.n_features, build_subtree_expr(1))
        return dataset.withColumns(
            {"predicted_label": label, "confidence": lit(None).cast("double")}
        )


def _purity(counts: list[int]) -> Fraction:
    """Return a node's purity score: row count * (1 - Gini impurity)."""
    return Fraction(sum(n * n for n in counts), sum(counts))


def _candidate_splits(df: DataFrame, counts_by_node: dict[int, list[int]]) -> DataFrame:
    """Return each ``feature`` and ``value`` that splits a node, with left/right class counts."""
    classes = range(N_CLASSES)
    counts_df = (
        df.filter(col("node_id").isin(*counts_by_node))
        .select("node_id", "label", posexplode("features").alias("feature", "value"))
        .groupBy("node_id", "feature", "value")
        .agg(
            *(count_if(col("label") == label).alias(f"n_{label}") for label in classes)
        )
    )
    sums = {f"left_{label}": running_sum(col(f"n_{label}")) for label in classes}
    cumulative_df = scan_groups(
        materialized(counts_df), ["node_id", "feature"], ["value"], **sums
    )
    totals_df = create_local_dataframe(
        df.sparkSession, counts_by_node.items(), "node_id int, totals array<bigint>"
    )
    right = array(*(col("totals")[label] - col(f"left_{label}") for label in classes))
    return (
        cumulative_df.join(broadcast(totals_df), "node_id")
        .select(
            "node_id",
            "feature",
            "value",
            array(*sums).alias("left"),
            right.alias("right"),
        )
        .filter(array_max("right") > 0)
    )


def _summed_purity(numeric_type: str) -> tuple[Column, Column]:
    """Return the sum of the left and right purity scores as (numerator, denominator)."""
    left, right = (
        [col(side)[label].cast(numeric_type) for label in range(N_CLASSES)]
        for side in ("left", "right")
    )
    left_squares = sum(n * n for n in left)
    right_squares = sum(n * n for n in right)
    return left_squares * sum(right) + right_squares * sum(left), sum(left) * sum(right)


def _find_best_splits(splits_df: DataFrame) -> list[Row]:
    """Return each node's highest-purity split, prefiltering with doubles before exact ranking."""
    scored_df = materialized(
        splits_df.withColumn("estimate", try_divide(*_summed_purity("double")))
    )
    max_scores_df = scored_df.groupBy("node_id").agg(F.max("estimate").alias("highest"))
    candidates_df = (
        scored_df.join(broadcast(max_scores_df), "node_id")
        .filter(col("estimate") >= col("highest") * (1 - _ROUNDING_TOLERANCE))
        .withColumns(
            dict(
                zip(["rest", "divisor"], _summed_purity("decimal(38, 0)"), strict=True)
            )
        )
    )
    # Long division expands the fraction into digit groups that preserve its exact sort order.
    digit_cols = [f"digits_{i}" for i in range(_DIGIT_GROUPS + 1)]
    remainder = col("rest")
    divisor = col("divisor")
    for name in digit_cols:
        candidates_df = candidates_df.withColumns(
            {
                name: integer_divide(remainder, divisor),
                "rest": remainder % divisor * _GROUP_BASE,
            }
        )
    sort_key = struct(*digit_cols, -col("feature"), -col("value"))
    best = max_by(struct("feature", "value", "left", "right"), sort_key).alias("best")
    return (
        candidates_df.groupBy("node_id").agg(best).select("node_id", "best.*").collect()
    )
