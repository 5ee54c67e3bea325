"""Pipeline stages that turn raw documents into packed training sequences, and their runner.

Each stage takes a session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns, including extra ones. Null ids, sources and texts pass through
every stage, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, lit, octet_length, struct, when

from corpuslab.llm import jobs
from corpuslab.llm.columns import row_struct
from corpuslab.llm.jaccard import drop_near_duplicates
from corpuslab.llm.mixing import expand_mix_plan, plan_mix, with_size_and_quality
from corpuslab.llm.packing import tokenize_into_pieces, pack_pieces
from corpuslab.llm.repeats import remove_repeats
from corpuslab.llm.scratch import ScratchSpace, materialize
from corpuslab.llm.toxicity import train_toxicity_model
from corpuslab.sources.tables import ensure_min_partitions

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents predicted to be toxic."""
    model = train_toxicity_model(docs, jobs.read_input(spark, data_dir, "labels"))
    return model.without_toxic(ensure_min_partitions(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicated substrings of at least 200 bytes.

    Modified documents have ``n_chars`` recomputed and are dropped if no text remains.
    """
    original_size = octet_length("text").alias("n_bytes")
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_repeats(
        docs.select(metadata, "doc_id", "text", original_size), min_bytes=200
    )
    is_unchanged = octet_length("text").eqNullSafe(col("n_bytes"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(char_length("text"))
        row = row.withField("n_chars", n_chars)
    return (
        deduped_df.filter(is_unchanged | (col("text") != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero, one or two times."""
    scored_df = with_size_and_quality(
        docs.select(row_struct(), "doc_id", "source", "text")
    )
    plan_df = plan_mix(
        scored_df.drop("text"),
        jobs.SOURCE_WEIGHTS,
        budget=jobs.MIX_BUDGET,
        max_epochs=jobs.MAX_EPOCHS,
        keys=("doc_id", "row.text"),
    )
    return expand_mix_plan(plan_df).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence and position."""
    capacity = jobs.SEQUENCE_TOKENS
    pieces_df = tokenize_into_pieces(
        ensure_min_partitions(docs),
        jobs.default_tokenizer(),
        jobs.SEQUENCE_END_ID,
        capacity,
    )
    return pack_pieces(pieces_df, capacity, keys=("doc_id", "piece", "ids"))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each output as Parquet.

    The final table persists under ``spark.checkpoint.dir``. Each intermediate table is deleted once
    the next one is written.
    """
    docs = jobs.read_input(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(ScratchSpace(spark)).table(
                    stage(spark, docs, data_dir)
                )
        return materialize(final_stage(spark, docs, data_dir))
