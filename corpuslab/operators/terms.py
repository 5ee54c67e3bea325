"""Term frequency statistics for documents (rows with a raw or cleaned ``text`` column)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    ln,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from corpuslab.functions import terms
from corpuslab.functions.reuse import prevent_inlining
from corpuslab.operators.ordered import top_k
from corpuslab.operators.skew import MAX_LANDMARKS
from corpuslab.session import ROWS_PER_SLICE, TEXT_BYTES_PER_TASK
from corpuslab.sources.csv_files import column_named
from corpuslab.sources.tables import create_local_dataframe

VOCABULARY_SIZE = 10_000
# Document frequency bounds for eligible terms: a minimum count and a maximum percentage.
MIN_DOCUMENTS = 2
MAX_DOCUMENT_PERCENT = 95

_COUNT_COLUMNS = ("doc_freq", "total_count")
# Sentinel appended so that a document's last bigram also prefixes a trigram. No token contains it.
_END_TOKEN = "."
# Up to this many slices, the shuffle is too small to justify searching for hot bigrams.
_SMALL_CORPUS_SLICES = 8
# Expected count, in the hot bigram sample, of a bigram frequent enough to fill a slice of rows.
_SAMPLE_HITS = 20
# Number of candidate terms per vocabulary entry.
_SHORTLIST_FACTOR = 4
# A frequent-items sketch of 2**17 slots is off by at most 3.5 / 2**17 of all occurrences.
_SKETCH_ITEMS = 98_000
_SKETCH_MERGE_GROUPS = 256
# A HyperLogLog sketch of 2**15 registers has a standard error under 0.6%.
_REGISTER_BITS = 15


def with_tokens(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``tokens``, in text order, and ``n_stopped``, the number of stop words removed."""
    return (
        documents.withColumn("_words", prevent_inlining(terms.words(col("text"))))
        .withColumn(
            "tokens",
            prevent_inlining(terms.remove_stop_words(col("_words"), stop_words)),
        )
        .withColumn("n_stopped", F.size("_words") - F.size("tokens"))
        .drop("_words")
    )


def term_counts(tokenized: DataFrame, key: str) -> DataFrame:
    """Count the occurrences of each term in each document.

    Each document's terms are sorted and run-length encoded, so no shuffle is needed.
    """
    sorted_terms = col("ordered")
    run_starts = col("starts")
    run_starts_expr = array_compact(
        transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
        )
    )
    term = sorted_terms[col("start")]
    run_end = coalesce(get(run_starts, col("run") + 1), F.size(sorted_terms))
    sorted_terms_expr = sort_array(terms.all_terms(col("tokens")))
    return (
        tokenized.select(key, sorted_terms_expr.alias("ordered"))
        .withColumn("starts", run_starts_expr)
        .select("*", posexplode_outer(run_starts).alias("run", "start"))
        .filter(col("start").isNotNull())
        .select(
            key,
            term.alias("term"),
            terms.term_word_count(term).alias("n_words"),
            (run_end - col("start")).cast("bigint").alias("term_count"),
        )
    )


def term_statistics(
    tokenized: DataFrame, *groups: str, only: DataFrame | None = None
) -> DataFrame:
    """Compute the document frequency and total count per group and term.

    Each document emits its distinct terms followed by all its terms, so one pre-aggregated shuffle
    yields both counts. ``only`` optionally restricts counting to a small table of terms. If the
    input has a ``_pairs`` column, only the bigrams listed there are counted.
    """
    position = col("position")
    n_distinct = col("n_distinct")
    bigrams = col("_pairs") if "_pairs" in tokenized.columns else None
    exploded_terms = posexplode(concat("distinct", "terms")).alias("position", "term")
    occurrences = (
        tokenized.select(
            *groups, terms.all_terms(col("tokens"), bigrams).alias("terms")
        )
        .withColumn("distinct", array_distinct("terms"))
        .withColumn("n_distinct", F.size("distinct"))
        .select(*groups, n_distinct, exploded_terms)
    )
    if only is not None:
        occurrences = occurrences.join(broadcast(only), "term", "left_semi")
    return occurrences.groupBy(*groups, "term").agg(
        count_if(position < n_distinct).alias("doc_freq"),
        count_if(position >= n_distinct).alias("total_count"),
    )


def corpus_statistics(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute ``term_statistics`` for a corpus of any size with bounded memory per task.

    Most multi-word terms are rare, so a task's aggregation hash table grows with its input. The
    input partitioning and the session's shuffle partitions are used only if granular enough.
    """
    spark = documents.sparkSession
    n_slices, partitions_fit = _estimate_slice_count(documents)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_slices > n_partitions or (
        n_slices > _SMALL_CORPUS_SLICES and not partitions_fit
    ):
        n_slices = max(n_slices, spark.sparkContext.defaultParallelism)
        # These tasks hold two hash tables each, so use two of them per regular task.
        n_tasks = max(n_slices, 2 * min(n_slices, n_partitions))
        hot_bigrams = _find_hot_bigrams(documents, stop_words)
        return _merge_slice_counts(
            _counts_per_slice(documents, stop_words, n_tasks, hot_bigrams),
            n_tasks,
            hot_bigrams,
        )
    partitioned_df = (
        documents if partitions_fit else _repartition_by_slice(documents, n_slices)
    )
    return term_statistics(with_tokens(partitioned_df, stop_words))


def _estimate_slice_count(documents: DataFrame) -> tuple[int, bool]:
    """Return the number of tasks needed and whether every partition is within the task limit."""
    max_task_bytes = TEXT_BYTES_PER_TASK.of(documents.sparkSession)
    partition_sizes = documents.groupBy(spark_partition_id()).agg(
        F.sum(octet_length("text")).alias("n")
    )
    total_bytes, max_partition_bytes = partition_sizes.agg(
        zeroifnull(F.sum("n")), zeroifnull(F.max("n"))
    ).first()
    return (
        max(math.ceil(total_bytes / max_task_bytes), 1),
        max_partition_bytes <= max_task_bytes,
    )


def _repartition_by_slice(documents: DataFrame, n_slices: int) -> DataFrame:
    """Hash documents into one partition per ``_slice``, using bigint ids to spread duplicates."""
    id_columns = [
        column_named(name)
        for name, data_type in documents.dtypes
        if data_type == "bigint"
    ]
    n_slices = max(n_slices, documents.sparkSession.sparkContext.defaultParallelism)
    slice_id = pmod(xxhash64("text", *id_columns), lit(n_slices)).cast("int")
    return documents.withColumn("_slice", slice_id).repartitionById(n_slices, "_slice")


def _find_hot_bigrams(documents: DataFrame, stop_words: Sequence[str]) -> list[str]:
    """Find bigrams that may prefix too many trigrams for a single task.

    The result only affects load balancing, not the final counts.
    """
    rows_per_slice = ROWS_PER_SLICE.of(documents.sparkSession)
    min_hits = min(_SAMPLE_HITS, rows_per_slice)
    hot_bigrams_df = (
        with_tokens(
            documents.select("text").sample(min_hits / rows_per_slice, seed=0),
            stop_words,
        )
        .select(explode(terms.ngrams(col("tokens"), 2)).alias("pair"))
        .groupBy("pair")
        .count()
        .filter(col("count") >= min_hits)
    )
    return [
        row.pair for row in hot_bigrams_df.orderBy(desc("count")).take(MAX_LANDMARKS)
    ]


def _counts_per_slice(
    documents: DataFrame,
    stop_words: Sequence[str],
    n_slices: int,
    hot_bigrams: list[str],
) -> DataFrame:
    """Compute per-slice term statistics, omitting bigrams that can be derived from trigrams.

    A bigram's total count equals that of the trigrams it prefixes, and so does its document
    frequency unless a document repeats it. It is therefore counted directly only in documents
    that repeat it, or in all documents if it is a hot bigram.
    """
    bigrams = col("_pairs")

    def needs_direct_count(bigram: Column, i: Column) -> Column:
        is_repeated = (bigram == get(bigrams, i - 1)) | (bigram == get(bigrams, i + 1))
        return is_repeated | bigram.isin(hot_bigrams)

    tokenized = (
        with_tokens(_repartition_by_slice(documents, n_slices), stop_words)
        .withColumn("_pairs", sort_array(terms.ngrams(col("tokens"), 2)))
        .withColumn("_pairs", F.filter(bigrams, needs_direct_count))
        .withColumn("tokens", array_append("tokens", _END_TOKEN))
    )
    return term_statistics(tokenized, "_slice")


def _merge_slice_counts(
    counts: DataFrame, n_tasks: int, hot_bigrams: list[str]
) -> DataFrame:
    """Merge the partial counts from ``_counts_per_slice`` into statistics for all terms.

    The ``home`` column is the partition key. A trigram is partitioned by its bigram prefix and
    counts towards both terms. All other terms are their own partition key, as are trigrams with a
    hot prefix, to avoid skew.
    """
    term = col("term")
    partition_key = col("home")
    total_count = col("total_count")
    prefix = substring_index(term, " ", 2)
    partition_key_expr = when(prefix.isin(hot_bigrams), term).otherwise(prefix)
    target_terms = when(term == partition_key, array(term)).otherwise(
        array(term, partition_key)
    )
    # Each trigram occurrence adds one to its prefix's document frequency. For documents that repeat
    # the bigram, the bigram's own row subtracts those occurrences and adds the true counts.
    doc_freq = when(col("counted") == term, col("doc_freq")).otherwise(total_count)
    is_repeated_bigram = (
        (term == partition_key)
        & (terms.term_word_count(term) == 2)
        & ~term.isin(hot_bigrams)
    )
    overcount = when(is_repeated_bigram, total_count).otherwise(0)
    return (
        counts.repartition(n_tasks, F.hash(partition_key_expr))
        .withColumns(
            {"home": partition_key_expr, "home_hash": F.hash(partition_key_expr)}
        )
        .withColumn("counted", explode(target_terms))
        .filter(~col("counted").endswith(_END_TOKEN))
        .withColumns(
            {"doc_freq": doc_freq - overcount, "total_count": total_count - overcount}
        )
        .groupBy("home_hash", col("counted").alias("term"))
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .drop("home_hash")
    )


def eligible_terms(statistics: DataFrame, n_documents: int) -> DataFrame:
    """Filter out terms that are too rare or too common to distinguish documents."""
    max_doc_freq = n_documents * MAX_DOCUMENT_PERCENT // 100
    return statistics.filter(col("doc_freq").between(MIN_DOCUMENTS, max_doc_freq))


def inverse_document_frequency(n_documents: int) -> Column:
    """Return the smoothed IDF of ``doc_freq``. A term present in every document has weight 1."""
    return ln((1 + n_documents) / (1 + col("doc_freq"))) + 1


def build_vocabulary(
    documents: DataFrame, stop_words: Sequence[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent eligible terms with their IDF, indexed in code point order.

    The result is exact. For a large corpus, candidate terms are counted first. If too few of them
    are guaranteed to outnumber every non-candidate, this falls back to counting all terms.
    """
    n_documents = documents.count()

    def select_top_terms(statistics: DataFrame) -> DataFrame:
        eligible_df = eligible_terms(statistics, n_documents)
        return eligible_df.orderBy(desc("total_count"), "term").limit(size)

    vocabulary_df = None
    if candidate_result := _find_candidate_terms(documents, stop_words, size):
        candidates_df, max_excluded_count = candidate_result
        statistics = term_statistics(
            with_tokens(documents, stop_words), only=candidates_df
        )
        confirmed_terms = select_top_terms(
            statistics.filter(col("total_count") > max_excluded_count)
        ).toArrow()
        if confirmed_terms.num_rows == size:
            vocabulary_df = documents.sparkSession.createDataFrame(confirmed_terms)
    if vocabulary_df is None:
        vocabulary_df = select_top_terms(corpus_statistics(documents, stop_words))
    return vocabulary_df.select(
        "term",
        (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
        "doc_freq",
        "total_count",
        inverse_document_frequency(n_documents).alias("idf"),
    )


def _find_candidate_terms(
    documents: DataFrame, stop_words: Sequence[str], size: int
) -> tuple[DataFrame, int] | None:
    """Return at least ``size`` frequent terms and an upper bound on any other term's count.

    A term's count is at most one per slice plus its repeats within slices, so the many terms with
    no repeats are never shuffled. Returns ``None`` if the corpus is small or too few terms repeat.
    """
    spark = documents.sparkSession
    max_candidates = _SHORTLIST_FACTOR * size
    n_slices, _ = _estimate_slice_count(documents)
    if n_slices <= spark.sparkContext.defaultParallelism:
        return None
    repeated_terms = (
        with_tokens(_repartition_by_slice(documents, n_slices), stop_words)
        .select("_slice", explode(terms.all_terms(col("tokens"))).alias("term"))
        .groupBy("_slice", "term")
        .agg((count("*") - 1).alias("repeats"))
        .filter(col("repeats") > 0)
        .repartition(n_slices, "term")
        .groupBy("term")
        .agg(F.sum("repeats").alias("repeats"))
        .orderBy(desc("repeats"), "term")
        .limit(max_candidates + 1)
        .toArrow()
    )
    if repeated_terms.num_rows < size:
        return None
    max_excluded_repeats = sum(repeated_terms["repeats"][max_candidates:].to_pylist())
    return (
        spark.createDataFrame(repeated_terms[:max_candidates].select(["term"])),
        n_slices + max_excluded_repeats,
    )


def frequent_terms(tokenized: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` terms by estimated count, shuffling sketches instead of terms.

    Sketches are merged in two stages so that no task receives one from every partition. They only
    report terms above their error bound; if there are too few, this falls back to exact counts.
    """
    occurrences = tokenized.select(
        explode(terms.all_terms(col("tokens"))).alias("term")
    )
    max_items_tracked = lit(_SKETCH_ITEMS)
    partial_sketches = occurrences.groupBy(
        pmod(spark_partition_id(), lit(_SKETCH_MERGE_GROUPS))
    ).agg(
        call_function("approx_top_k_accumulate", "term", max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n"),
    )
    estimate = call_function("approx_top_k_estimate", "sketch", lit(k))
    top_terms, n_occurrences = merged_sketch.select(estimate, "n").first() or ([], 0)
    if len(top_terms) == k:
        counts = create_local_dataframe(
            tokenized.sparkSession, top_terms, "term string, estimated_count bigint"
        )
    else:
        counts = occurrences.groupBy("term").agg(count("*").alias("estimated_count"))
    return top_k(counts, [desc("estimated_count"), "term"], k).select(
        "place",
        "term",
        "estimated_count",
        lit(n_occurrences).cast("bigint").alias("all_occurrences"),
    )


def distinct_terms(tokenized: DataFrame, group: str) -> DataFrame:
    """Return exact occurrence counts and approximate distinct counts per group and n-gram size."""
    ngrams_by_size = array(
        *(
            struct(
                lit(n).alias("n_words"), terms.ngrams(col("tokens"), n).alias("terms")
            )
            for n in range(1, terms.MAX_TERM_WORDS + 1)
        )
    )
    return (
        tokenized.select(group, inline(ngrams_by_size))
        .select(group, "n_words", explode_outer("terms").alias("term"))
        .groupBy(group, "n_words")
        .agg(
            count("term").alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg("term", _REGISTER_BITS)).alias(
                "distinct_terms"
            ),
        )
        .filter(col("occurrences") > 0)
    )
