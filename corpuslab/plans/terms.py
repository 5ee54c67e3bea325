"""Jobs for tokenization, term statistics, vocabulary fitting and TF-IDF weighting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, unwrap_udt

from corpuslab.functions.terms import unicode_token_count
from corpuslab.functions.text import strip_accents
from corpuslab.ml.tfidf import TfidfModel, TfidfVectorizer
from corpuslab.operators import corpus, terms
from corpuslab.operators.ordered import top_per_group
from corpuslab.operators.sampling import class_sizes
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_stop_words, read_table, ensure_min_partitions


def _read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.with_text(
        ensure_min_partitions(read_table(spark, data_dir, "articles"))
    )


def _read_tokenized_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.with_tokens(
        _read_article_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )


def _fit_vectorizer(texts: DataFrame, data_dir: str) -> TfidfModel:
    stop_words = read_stop_words(texts.sparkSession, data_dir)
    return TfidfVectorizer(stop_words).fit(corpus.filter_labelled(texts))


def _save_vectorizer(vectorizer: TfidfModel, outputs: Outputs) -> str:
    vectorizer.write().overwrite().save(outputs.path("vocabulary"))
    return outputs.path("vocabulary")


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase multilingual documents and strip accents, preserving all other characters."""
    documents = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    normalized = documents.select("doc_id", strip_accents(col("text")).alias("folded"))
    return normalized.withColumn("n_tokens", unicode_token_count(col("folded")))


def tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each article and count the stop words removed."""
    return _read_tokenized_articles(spark, data_dir).select(
        "article_id", "tokens", "n_stopped"
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each article."""
    return terms.term_counts(_read_tokenized_articles(spark, data_dir), "article_id")


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all terms in the labelled articles that are eligible for the vocabulary."""
    n_documents = corpus.filter_labelled(
        read_table(spark, data_dir, "articles")
    ).count()
    texts = corpus.filter_labelled(_read_article_texts(spark, data_dir))
    statistics = terms.corpus_statistics(texts, read_stop_words(spark, data_dir))
    return terms.eligible_terms(statistics, n_documents)


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the vocabulary on the labelled articles and save it for ``TfidfModel.load``."""
    vectorizer = _fit_vectorizer(_read_article_texts(spark, data_dir), data_dir)
    _save_vectorizer(vectorizer, Outputs(spark, output))
    return vectorizer.vocabulary(spark)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF matrix of the labelled articles, with one row per non-zero entry."""
    texts = _read_article_texts(spark, data_dir)
    return _fit_vectorizer(texts, data_dir).weights(
        corpus.filter_labelled(texts), "article_id"
    )


def tfidf_unseen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Vectorize the unlabelled articles using a saved vocabulary fitted on the labelled ones."""
    texts = _read_article_texts(spark, data_dir)
    vectorizer = TfidfModel.load(
        _save_vectorizer(_fit_vectorizer(texts, data_dir), Outputs(spark, output))
    )
    vector = unwrap_udt("features")
    return vectorizer.transform(corpus.unlabelled(texts)).select(
        "article_id",
        vector["indices"].alias("term_indexes"),
        vector["values"].alias("weights"),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vocabulary coverage for each feed."""
    texts = _read_article_texts(spark, data_dir)
    coverage = _fit_vectorizer(texts, data_dir).coverage(texts, "feed")
    return coverage.withColumnRenamed("n_documents", "n_articles")


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """List the terms with the highest mean TF-IDF weight in each class."""
    texts = _read_article_texts(spark, data_dir)
    # One row per class, so it is small enough to broadcast.
    class_counts = class_sizes(read_table(spark, data_dir, "articles"), "category")
    mean_weights = (
        _fit_vectorizer(texts, data_dir)
        .weights(corpus.filter_labelled(texts), "category")
        .groupBy("category", "term")
        .agg(count("*").alias("n_articles"), F.sum("weight").alias("weight"))
        .join(broadcast(class_counts), "category")
        .withColumn("mean_weight", col("weight") / col("n_rows"))
    )
    # Round to nine decimals so floating-point summation order does not affect tie-breaking.
    top_terms = top_per_group(
        mean_weights, ["category"], [F.round("mean_weight", 9).desc(), "term"], k
    )
    return top_terms.select("category", "term", "place", "n_articles", "mean_weight")


def frequent_terms_approx(
    spark: SparkSession, data_dir: str, k: int = 200
) -> DataFrame:
    """Estimate the most frequent terms across all articles without counting every term."""
    return terms.frequent_terms(_read_tokenized_articles(spark, data_dir), k)


def distinct_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per class and n-gram length."""
    return terms.distinct_terms(
        corpus.filter_labelled(_read_tokenized_articles(spark, data_dir)), "category"
    )
