"""Build the labelled corpus and its numeric dataset from raw articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    char_length,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from corpuslab.functions import text
from corpuslab.functions.categories import (
    N_CLASSES,
    category_code,
    category_name,
    is_valid_category,
)
from corpuslab.sources.tables import create_local_dataframe

# Article features, ordered by their index in the numeric dataset.
TEXT_FEATURES = (
    "headline_length",
    "content_length",
    "text_length",
    "headline_word_count",
    "content_word_count",
    "text_word_count",
    "avg_word_length",
    "capital_ratio",
    "punctuation_count",
)
CORPUS_COLUMNS = (
    "category",
    "category_name",
    "headline",
    "content",
    "text",
    *TEXT_FEATURES,
)


def article_text() -> Column:
    """Concatenate an article's headline and content."""
    return text.combined_text(col("headline"), col("content"))


def with_text(articles: DataFrame) -> DataFrame:
    """Add a ``text`` column combining the headline and content."""
    return articles.withColumn("text", article_text())


def filter_labelled(articles: DataFrame) -> DataFrame:
    """Return articles with a valid category."""
    return articles.filter(is_valid_category(col("category")))


def unlabelled(articles: DataFrame) -> DataFrame:
    """Return articles with a missing or unknown category, with a rejection ``reason``."""
    reason = when(col("category").isNull(), "missing_category").otherwise(
        "unknown_category"
    )
    return articles.filter(~is_valid_category(col("category"))).withColumn(
        "reason", reason
    )


def build_feature_corpus(articles: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return labelled articles with class name, text, ``TEXT_FEATURES`` and ``extra_columns``."""
    full_text = col("text")
    # Headline and content are joined by a space, so summing their counts avoids re-tokenizing.
    n_words = col("headline_word_count") + col("content_word_count")
    return (
        with_text(filter_labelled(articles))
        .withColumns(
            {
                "category_name": category_name(col("category")),
                "headline_length": char_length("headline"),
                "content_length": char_length("content"),
                "text_length": char_length(full_text),
                "headline_word_count": text.word_count(col("headline")),
                "content_word_count": text.word_count(col("content")),
                "capital_ratio": text.capital_ratio(full_text),
                "punctuation_count": text.punctuation_count(full_text),
            }
        )
        .withColumns(
            {
                "text_word_count": n_words,
                "avg_word_length": text.mean_word_length(full_text, n_words),
            }
        )
        .select("article_id", *CORPUS_COLUMNS, *extra_columns)
    )


def to_numeric_dataset(corpus: DataFrame) -> DataFrame:
    """Project a feature corpus to ``article_id``, ``target`` and ``feature_0`` to ``feature_8``."""
    features = (col(name).alias(f"feature_{i}") for i, name in enumerate(TEXT_FEATURES))
    return corpus.select("article_id", col("category").alias("target"), *features)


def class_aggregates() -> tuple[Column, Column]:
    """Return ``sizes`` and ``first_ids`` metrics to observe on a corpus, indexed by class code."""
    class_filters = [col("category") == code for code in range(N_CLASSES)]
    sizes = [count_if(in_class) for in_class in class_filters]
    first_ids = [F.min(when(in_class, col("article_id"))) for in_class in class_filters]
    return array(sizes).alias("sizes"), array(first_ids).alias("first_ids")


def class_counts(articles: DataFrame, sizes: Sequence[int] | None = None) -> DataFrame:
    """Return each category's article count, share of the total and rank by count.

    Pass ``sizes`` from ``class_aggregates`` to avoid rescanning the corpus.
    """
    n_articles = col("n_articles")
    if sizes is None:
        counts = (
            articles.filter(col("category").isNotNull())
            .groupBy("category")
            .agg(count("*").alias("n_articles"))
        )
    else:
        rows = [(code, size) for code, size in enumerate(sizes) if size]
        counts = create_local_dataframe(
            articles.sparkSession, rows, "category int, n_articles bigint"
        )
    # Unpartitioned windows are safe here because there is only one row per category code.
    return counts.select(
        "category",
        category_name(col("category")).alias("category_name"),
        n_articles,
        (n_articles / F.sum(n_articles).over(Window.partitionBy())).alias("share"),
        row_number().over(Window.orderBy(n_articles.desc(), "category")).alias("place"),
    )


def first_article_per_class(
    articles: DataFrame, first_ids: Sequence[int | None] | None = None
) -> DataFrame:
    """Return the article with the lowest ID in each class, with a content preview.

    Pass ``first_ids`` from ``class_aggregates`` to enable data skipping in the scan.
    """
    if first_ids is None:
        min_ids = (
            filter_labelled(articles)
            .groupBy("category")
            .agg(F.min("article_id").alias("article_id"))
        )
    else:
        ids = {
            code: first_id
            for code, first_id in enumerate(first_ids)
            if first_id is not None
        }
        min_ids = create_local_dataframe(
            articles.sparkSession, ids.items(), "category int, article_id bigint"
        )
        articles = articles.filter(col("article_id").isin(list(ids.values())))
    # Aggregate only IDs and broadcast at most one per class to avoid sorting text columns.
    return articles.join(broadcast(min_ids), ["category", "article_id"]).select(
        "category",
        category_name(col("category")).alias("category_name"),
        "article_id",
        "headline",
        text.preview(col("content")).alias("preview"),
    )


def filter_by_class(articles: DataFrame, name: str) -> DataFrame:
    """Return articles in the named class, filtering on its code to allow predicate pushdown."""
    return articles.filter(col("category") == lit(category_code(name))).select(
        "article_id",
        lit(name).alias("category_name"),
        "headline",
        article_text().alias("text"),
    )


def describe_shape(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return one row with a dataset's row count, ``<rows>x<columns>`` shape and column names.

    The rows are counted only if ``n_rows`` is not given.
    """
    if n_rows is None:
        count_df = df.agg(count("*").alias("n_rows"))
    else:
        count_df = create_local_dataframe(df.sparkSession, [(n_rows,)], "n_rows bigint")
    return count_df.select(
        "n_rows",
        concat_ws("x", "n_rows", lit(len(df.columns))).alias("shape"),
        lit(df.columns).alias("column_names"),
    )
