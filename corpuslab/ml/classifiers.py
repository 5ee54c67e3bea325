"""Random forest pipelines for ``text`` (via TF-IDF) and for numeric ``features``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from corpuslab.ml.forest import MAX_TRAINING_ROWS, ForestClassifier, ForestSettings
from corpuslab.ml.tfidf import TfidfVectorizer
from corpuslab.operators import corpus, datasets

TEXT_FOREST = ForestSettings(n_trees=200, max_depth=20, min_rows_to_split=5)
FEATURE_FOREST = ForestSettings(n_trees=100)


class _TextPipeline(Pipeline):
    """Fits the vocabulary on all texts, but vectorizes only the forest's training sample."""

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        vectorizer, forest = self.getStages()
        tfidf_model = vectorizer.fit(dataset)
        training_df = tfidf_model.transform(forest.draw(dataset))
        return PipelineModel([tfidf_model, forest.fit_drawn(training_df)])


def text_classifier(
    stop_words: Sequence[str], max_training_rows: int = MAX_TRAINING_ROWS
) -> Pipeline:
    """Build a TF-IDF and random forest pipeline.

    Text cleaning is part of the model, so preprocessing is identical in training and scoring.
    """
    forest = ForestClassifier(replace(TEXT_FOREST, max_training_rows=max_training_rows))
    return _TextPipeline(stages=[TfidfVectorizer(stop_words), forest])


def feature_classifier(max_training_rows: int = MAX_TRAINING_ROWS) -> Pipeline:
    """Build a pipeline that fits a random forest directly on feature vectors."""
    forest = ForestClassifier(
        replace(FEATURE_FOREST, max_training_rows=max_training_rows)
    )
    return Pipeline(stages=[forest])


def article_examples(articles: DataFrame) -> DataFrame:
    """Return the labelled articles as ``row_key``, ``label`` and ``text``."""
    return corpus.filter_labelled(articles).select(
        col("article_id").alias("row_key"),
        col("category").alias("label"),
        corpus.article_text().alias("text"),
    )


def feature_examples(dataset: DataFrame, key: str = "row_id") -> DataFrame:
    """Return the usable rows of a numeric dataset as ``row_key``, ``label`` and ``features``."""
    return (
        datasets.with_feature_vector(dataset)
        .filter("usable")
        .select(col(key).alias("row_key"), col("target").alias("label"), "features")
    )


def required_feature_count(model: PipelineModel) -> int:
    """Return the number of features the model expects in a scoring request."""
    if len(model.stages) > 1:
        raise ValueError(
            "A text model cannot score feature vectors; use classify_articles"
        )
    return model.stages[0].n_features
