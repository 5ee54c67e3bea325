"""Compute classification metrics from pairs of true and predicted labels.

Pairs are first aggregated into confusion matrix cells, one row per run and label pair. Metrics are
derived from those cells, so even a run with a third of all pairs does not cause data skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline_outer,
    lit,
    max_by,
    struct,
    when,
)

from corpuslab.functions.categories import category_name
from corpuslab.functions.numbers import descending_sort_key, ratio_or_zero
from corpuslab.operators.ordered import top_k
from corpuslab.operators.skew import salted_join

CELL_KEYS = ("run_id", "true_label", "predicted_label")
SCORES = ("precision_score", "recall_score", "f1_score")


def is_correct() -> Column:
    """Return whether the true and predicted labels match, or null if either is null."""
    return col("true_label") == col("predicted_label")


def with_result_columns(pairs: DataFrame) -> DataFrame:
    """Add the true and predicted class names and a non-null ``correct`` flag."""
    return pairs.withColumns(
        {
            "true_category": category_name(col("true_label")),
            "predicted_category": category_name(col("predicted_label")),
            "correct": coalesce(is_correct(), lit(False)),
        }
    )


def filter_complete_pairs(label_pairs: DataFrame) -> DataFrame:
    """Return pairs where both labels are non-null, keeping duplicates."""
    return label_pairs.filter(
        col("true_label").isNotNull() & col("predicted_label").isNotNull()
    )


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """Count each observed label pair per run as ``n_pairs``."""
    return pairs.groupBy(*CELL_KEYS).agg(count("*").alias("n_pairs"))


def accuracy(cells: DataFrame) -> DataFrame:
    """Return each run's pair count, correct prediction count and accuracy."""
    n_pairs = F.sum("n_pairs")
    n_correct = F.sum(when(is_correct(), col("n_pairs")).otherwise(0))
    return cells.groupBy("run_id").agg(
        n_pairs.alias("n_pairs"),
        n_correct.alias("n_correct"),
        (n_correct / n_pairs).alias("accuracy"),
    )


def label_scores(cells: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for every true or predicted label in each run."""
    n_pairs, label = col("n_pairs"), col("label")
    n_correct = col("n_correct")
    support = col("support")
    n_predicted = col("n_predicted")

    def count_pairs_if(condition: Column) -> Column:
        return F.sum(when(condition, n_pairs).otherwise(0))

    cell_labels = array_distinct(array("true_label", "predicted_label"))
    return (
        cells.withColumn("label", explode(cell_labels))
        .groupBy("run_id", "label")
        .agg(
            count_pairs_if(is_correct()).alias("n_correct"),
            count_pairs_if(label == col("true_label")).alias("support"),
            count_pairs_if(label == col("predicted_label")).alias("n_predicted"),
        )
        .withColumns(
            {
                "precision_score": ratio_or_zero(n_correct, n_predicted),
                "recall_score": ratio_or_zero(n_correct, support),
                "f1_score": 2 * n_correct / (support + n_predicted),
            }
        )
    )


def classification_report(cells: DataFrame) -> DataFrame:
    """Return each run's per-label scores plus ``accuracy``, ``macro avg`` and ``weighted avg``."""
    scores = label_scores(cells)
    n_pairs = F.sum("support")
    aggregations = {
        "accuracy": lambda score: F.sum("n_correct") / n_pairs,
        "macro avg": avg,
        "weighted avg": lambda score: F.sum(col(score) * col("support")) / n_pairs,
    }
    summary_rows = (
        struct(
            lit(name).alias("row_name"),
            *(aggregate(score).alias(score) for score in SCORES),
            n_pairs.alias("support"),
        )
        for name, aggregate in aggregations.items()
    )
    overall = scores.groupBy("run_id").agg(array(*summary_rows).alias("rows"))
    per_label = scores.select(
        "run_id", col("label").cast("string").alias("row_name"), *SCORES, "support"
    )
    return per_label.unionByName(overall.select("run_id", inline_outer("rows")))


def summary_scores(cells: DataFrame) -> DataFrame:
    """Return each run's pair count, accuracy and macro F1."""
    return (
        label_scores(cells)
        .groupBy("run_id")
        .agg(
            F.sum("support").alias("n_pairs"),
            (F.sum("n_correct") / F.sum("support")).alias("accuracy"),
            avg("f1_score").alias("macro_f1"),
        )
    )


def dense_confusion_matrix(cells: DataFrame) -> DataFrame:
    """Zero-fill missing cells to form a square confusion matrix over each run's distinct labels."""
    labels = cells.groupBy("run_id").agg(
        array_union(collect_set("true_label"), collect_set("predicted_label")).alias(
            "labels"
        )
    )
    zero_cells = labels.withColumn("true_label", explode("labels")).select(
        "run_id",
        "true_label",
        explode("labels").alias("predicted_label"),
        lit(0).alias("n_pairs"),
    )
    return (
        cells.unionByName(zero_cells)
        .groupBy(*CELL_KEYS)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )


def accuracy_per_feed(pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute accuracy per feed and true label across all runs."""
    feeds = articles.select("article_id", "feed")
    return (
        salted_join(pairs, feeds, ["article_id"], ["run_id"], "left")
        .groupBy("feed", "true_label")
        .agg(
            count("*").alias("n_pairs"),
            count_distinct("article_id").alias("n_articles"),
            count_distinct("run_id").alias("n_runs"),
            avg(is_correct().cast("int")).alias("accuracy"),
        )
    )


def get_most_misclassified(pairs: DataFrame, articles: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` articles misclassified by the most runs, with their most common wrong label."""
    prediction_counts = pairs.groupBy("article_id", "predicted_label").agg(
        count("*").alias("n_runs"), count_if(~is_correct()).alias("n_wrong")
    )
    sort_key = struct("n_wrong", descending_sort_key(col("predicted_label")))
    misclassified = (
        prediction_counts.groupBy("article_id")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            F.sum("n_wrong").alias("n_wrong"),
            max_by("predicted_label", sort_key).alias("usual_mistake"),
        )
        .filter(col("n_wrong") > 0)
    )
    top_misclassified = top_k(
        misclassified, [desc("n_wrong"), "n_runs", "article_id"], k
    )
    # An outer join cannot broadcast its preserved side, so fetch the k headlines first.
    top_misclassified = pairs.sparkSession.createDataFrame(top_misclassified.toArrow())
    headlines = articles.select("article_id", "headline").join(
        broadcast(top_misclassified), "article_id", "left_semi"
    )
    return top_misclassified.join(broadcast(headlines), "article_id", "left").select(
        "article_id", "place", "n_runs", "n_wrong", "usual_mistake", "headline"
    )


def compare_run_pairs(pairs: DataFrame, run_pairs: DataFrame) -> DataFrame:
    """Compare each ``challenger`` run with its champion (``holder``) on their shared articles."""
    results = pairs.select("run_id", "article_id", is_correct().alias("is_right"))
    challengers = results.toDF("challenger", "article_id", "challenger_right")
    champions = results.toDF("holder", "article_id", "holder_right")
    distinct_run_pairs = run_pairs.select("challenger", "holder").distinct()
    challenger_correct = col("challenger_right")
    champion_correct = col("holder_right")
    return (
        salted_join(
            challengers, distinct_run_pairs, ["challenger"], ["article_id"], "inner"
        )
        .join(champions, ["holder", "article_id"])
        .groupBy("challenger", "holder")
        .agg(
            count("*").alias("n_shared"),
            count_if(challenger_correct & ~champion_correct).alias(
                "only_challenger_right"
            ),
            count_if(champion_correct & ~challenger_correct).alias("only_holder_right"),
            avg(challenger_correct.cast("int")).alias("challenger_accuracy"),
            avg(champion_correct.cast("int")).alias("holder_accuracy"),
        )
    )
