"""Jobs that deterministically split, sample and shuffle the articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpuslab.operators import sampling
from corpuslab.operators.sampling import SEED
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the labelled articles 80/20 into train and test sets, stratified by class.

    Writes ``articles/split=train`` and ``articles/split=test``.
    """
    articles = read_table(spark, data_dir, "articles")
    split = sampling.with_split(articles, "article_id", "category", seed)
    stored = Outputs(spark, output).table("articles", split, partition_by=["split"])
    return stored.select("article_id", "category", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of train and test articles per class."""
    return sampling.split_quotas(read_table(spark, data_dir, "articles"), "category")


def balanced_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Draw a sample of the given size with an equal number of articles per class."""
    articles = read_table(spark, data_dir, "articles")
    return sampling.sample_balanced(
        articles, "article_id", "category", size, seed
    ).select(
        "category", col("draw_no").cast("int"), "article_id", "headline", "content"
    )


def seeded_shuffle(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write all articles to ``shuffled`` in seeded random order; file names sort in that order."""
    shuffled = sampling.shuffled(
        read_table(spark, data_dir, "articles"), "article_id", seed
    )
    stored = Outputs(spark, output).table("shuffled", shuffled)
    return stored.select("article_id", "category", "shuffle_position")
