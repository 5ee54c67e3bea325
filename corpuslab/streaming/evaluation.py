"""Streaming evaluation of labelled predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslab.operators import evaluation
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import stream_table
from corpuslab.streaming.runner import cached, deduplicate_stream, run_stream


def evaluation_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ``scores`` table of accuracy and macro F1 per run.

    The stream aggregates confusion matrix counts. Each batch rescores only the affected runs.
    """
    outputs = Outputs(spark, output)
    pairs = evaluation.filter_complete_pairs(
        stream_table(spark, data_dir, "label_pairs")
    )
    counts = evaluation.confusion_counts(
        deduplicate_stream(pairs, "run_id", "article_id")
    )
    confusion_table = KeyedTable(
        outputs.folder("cells"),
        counts.schema,
        evaluation.CELL_KEYS,
        bucket_by=["run_id"],
    )
    scores_table = KeyedTable(
        outputs.folder("scores"),
        "run_id bigint, n_pairs bigint, accuracy double, macro_f1 double",
        ["run_id"],
    )

    @cached
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        confusion_table.upsert(batch_df, commit=batch_id)
        run_counts = confusion_table.read(near=batch_df).join(
            batch_df, "run_id", "left_semi"
        )
        scores_table.upsert(evaluation.summary_scores(run_counts), commit=batch_id)

    run_stream(counts, outputs, write_batch, "update")
    return scores_table.read()
