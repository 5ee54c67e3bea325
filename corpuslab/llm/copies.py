"""Exact deduplication, so that each distinct text is processed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, monotonically_increasing_id

from corpuslab.llm.batches import configure_arrow_batch_size
from corpuslab.llm.columns import null_to_empty, text_digest, row_struct
from corpuslab.llm.scratch import ScratchSpace
from corpuslab.operators.skew import salted_join


def distinct_texts(documents_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Deduplicate ``text``, adding ``text_id``, ``digest``, ``copies`` and ``first_id`` (min ID).

    Null text is treated as empty. Duplicates are pre-aggregated before the shuffle to avoid skew.
    Text IDs are compact and unique, and materializing the table keeps them stable. The table is
    bucketed by digest, so the texts never need to be shuffled again.
    """
    configure_arrow_batch_size(documents_df.sparkSession)
    distinct_df = documents_df.groupBy(text_digest("text").alias("digest")).agg(
        first(null_to_empty("text")).alias("text"),
        count("*").alias("copies"),
        F.min(col("doc_id").cast("bigint")).alias("first_id"),
    )
    return scratch.bucketed(
        distinct_df.withColumn("text_id", monotonically_increasing_id()), "digest"
    )


def key_by_digest(df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Replace ``text_id`` with the matching ``digest`` from the distinct texts."""
    return df.join(texts_df.select("text_id", "digest"), "text_id").drop("text_id")


def join_text_results(documents_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and left join the per-text results on ``digest``."""
    keyed_df = documents_df.select(
        row_struct(), "doc_id", text_digest("text").alias("digest")
    )
    return salted_join(keyed_df, results_df, ["digest"], ["doc_id"], "left")
