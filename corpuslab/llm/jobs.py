"""Jobs that run each operator on a full table in a data directory, using production settings.

The jobs return compact reports, with checksums in place of texts and token ids. To get the texts
and ids themselves, call the operators directly.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from corpuslab.llm.columns import null_to_empty
from corpuslab.llm.embedding_dedup import cluster_by_embedding
from corpuslab.llm.jaccard import cluster_by_jaccard
from corpuslab.llm.language import train_language_model
from corpuslab.llm.mixing import plan_mix, with_size_and_quality
from corpuslab.llm.neighbours import build_index
from corpuslab.llm.packing import tokenize_into_pieces, pack_pieces
from corpuslab.llm.repeats import find_repeats, remove_spans
from corpuslab.llm.scratch import materialize
from corpuslab.llm.sharding import assign_shards
from corpuslab.llm.token_files import read_token_files, write_token_files
from corpuslab.llm.toxicity import train_toxicity_model
from corpuslab.sources import storage
from corpuslab.sources.tables import ensure_min_partitions

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 2


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(storage.join(data_dir, f"{table_name}.parquet"))


def default_tokenizer() -> str:
    """Return the path to the production tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def default_tokenizer_path(n_folds: int) -> Column:
    """Assign each document to one of ``n_folds`` folds by hashing ``doc_id``.

    A null id gives a null fold, which excludes the document from both training and holdout sets.
    """
    return crc32(col("doc_id").cast("string")) % n_folds


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    text = null_to_empty("text")
    metadata = read_input(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), n_shards, keys=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove every passage that occurs more than once and report per-document statistics."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    spans = col("spans")
    n_removed = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeats(documents, min_bytes=min_bytes).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size(spans).cast("bigint").alias("n_spans"),
        sha2(remove_spans(col("text"), spans), 256).alias("kept_sha256"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to seekable token files, then read back a summary of each document."""
    output_dir = output or storage.new_folder(spark)
    documents = read_input(spark, data_dir, "documents")
    write_token_files(
        documents, output_dir, tokenizer_file or default_tokenizer(), FILE_END_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three of four folds and predict on all documents."""
    documents = read_input(spark, data_dir, "documents")
    model = train_language_model(documents.filter(default_tokenizer_path(4) != 2))
    return model.predict(
        ensure_min_partitions(documents.select("doc_id", "text"))
    ).select(
        "doc_id",
        default_tokenizer_path(4).eqNullSafe(2).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Index all embeddings and run a k-NN query for each one whose id is divisible by 50."""
    vectors = read_input(spark, data_dir, "embeddings")
    return build_index(vectors, k=k).search(vectors.filter(col("vec_id") % 50 == 0), k)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    budget: float = MIX_BUDGET,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Report the word count sampled from each document, with source weights cycling 3, 1, 2."""
    documents = with_size_and_quality(read_input(spark, data_dir, "documents"))
    text_hash = xxhash64("text").alias("text_hash")
    metadata = materialize(
        documents.select("doc_id", "source", "size", "quality", text_hash)
    )
    # Include the text hash in the key so that documents sharing an id are sampled independently and
    # spread across tasks.
    keys = ("doc_id", "text_hash")
    plan = plan_mix(
        metadata, SOURCE_WEIGHTS, budget=budget, max_epochs=max_epochs, keys=keys
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on four of five folds of the labels and score all documents."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = read_input(spark, data_dir, "labels").filter(
        default_tokenizer_path(5) != 0
    )
    scored = train_toxicity_model(documents, train_labels).predict(
        ensure_min_partitions(documents)
    )
    return scored.select(
        "doc_id",
        default_tokenizer_path(5).eqNullSafe(0).alias("held_out"),
        "score",
        "predicted",
    )


def link_similar_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster embeddings by cosine similarity within each label and flag one to keep per cluster."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    components = cluster_by_embedding(vectors, threshold=threshold, within="label")
    return components.select("vec_id", "n_links", "component_id", "kept")


def link_similar_documents(
    spark: SparkSession, data_dir: str, n_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""
    documents = read_input(spark, data_dir, "documents").select("doc_id", "text")
    components = cluster_by_jaccard(documents, n_words=n_words, threshold=threshold)
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the documents and pack them into as few training sequences as possible."""
    documents = ensure_min_partitions(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file or default_tokenizer(), SEQUENCE_END_ID, capacity
    )
    metadata = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(metadata, capacity, keys=("doc_id", "piece", "ids_crc32"))


_assign_fold = (
    shard_documents,
    remove_repeated_passages,
    export_token_files,
    identify_languages,
    find_nearest_neighbours,
    mix_sources,
    score_toxicity,
    link_similar_embeddings,
    link_similar_documents,
    pack_documents,
)
