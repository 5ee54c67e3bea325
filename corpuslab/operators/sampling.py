"""Deterministic splits, folds, samples and shuffles.

Randomness is a seeded hash of a row's unique bigint key, so the same rows are selected regardless
of input order, partitioning or task retries. Labels must be class codes, which bounds the size of
everything this module collects or broadcasts.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    shiftright,
    when,
    xxhash64,
)

from corpuslab.functions.categories import N_CLASSES, is_valid_category
from corpuslab.functions.numbers import integer_divide, to_wide_decimal
from corpuslab.operators.ordered import row_number, scan_groups
from corpuslab.sources.tables import create_local_dataframe

SEED = 42
# One row in this many is held out for testing.
TEST_SIZE_DIVISOR = 5
# Hashes are grouped into 2**16 buckets by their leading bits.
_BUCKET_SHIFT = 64 - 16


class CannotSplit(ValueError):
    """Raised when there are too few rows for every class to appear in both train and test sets."""


def lot(key: str, seed: int) -> Column:
    """Return a seeded random sort key. The hash is one-to-one on bigints, so there are no ties."""
    return xxhash64(lit(seed), col(key))


def _hash_bucket(row_hash: Column) -> Column:
    return shiftright(row_hash, _BUCKET_SHIFT)


def holdout_size(n_rows: Column) -> Column:
    """Return the test set size: one fifth of the rows, rounded up."""
    return integer_divide(n_rows + TEST_SIZE_DIVISOR - 1, lit(TEST_SIZE_DIVISOR))


def check_split_feasibility(
    n_rows: Column, n_classes: Column, min_class_size: Column
) -> Column:
    """Return ``ok``, or the first reason why a stratified split is impossible."""
    n_test = holdout_size(n_rows)
    return (
        when(n_rows == 0, "no_rows")
        .when(min_class_size == 1, "class_too_small")
        .when(least(n_test, n_rows - n_test) < n_classes, "side_too_small")
        .otherwise("ok")
    )


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, ``n_rows``, of each class present."""
    return (
        df.filter(is_valid_category(col(label)))
        .groupBy(label)
        .agg(count("*").alias("n_rows"))
    )


def split_quotas(df: DataFrame, label: str) -> DataFrame:
    """Allocate proportional train and test sizes per class by the largest remainder method."""
    global_window = Window.partitionBy()
    total = col("total")
    train_size = col("training_samples")
    quota_numerator = to_wide_decimal(col("n_rows")) * train_size
    remainder_window = Window.orderBy((quota_numerator % total).desc(), label)
    n_unallocated = train_size - F.sum("whole").over(global_window)
    extra_row = (F.row_number().over(remainder_window) <= n_unallocated).cast("int")
    return (
        class_sizes(df, label)
        .withColumn("total", F.sum("n_rows").over(global_window))
        .withColumn("training_samples", total - holdout_size(total))
        .withColumn("whole", integer_divide(quota_numerator, total))
        .withColumn("n_train", col("whole") + extra_row)
        .select(
            label,
            "n_rows",
            "n_train",
            (col("n_rows") - col("n_train")).alias("n_test"),
            train_size,
            (total - train_size).alias("test_samples"),
            count("*").over(global_window).cast("int").alias("n_classes"),
        )
    )


def _part_number(
    df: DataFrame,
    key: str,
    label: str,
    cutoff_ranks: Mapping[int, Sequence[int]],
    seed: int,
) -> Column:
    """Return an expression for the zero-based index of the subset each row belongs to.

    Rows are ordered by hash within each class, and a subset ends after each rank in
    ``cutoff_ranks[class]``. To avoid a large sort or shuffle, per-bucket counts locate the bucket
    containing each cutoff, and only those buckets are ranked to find the cutoff hash.
    """
    hashes_df = df.select(
        col(label).alias("class"), lot(key, seed).alias("lot")
    ).withColumn("bucket", _hash_bucket(col("lot")))
    ranks_df = create_local_dataframe(
        df.sparkSession,
        sorted(
            {(code, rank) for code, ranks in cutoff_ranks.items() for rank in ranks}
        ),
        "class int, rank bigint",
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("class").orderBy("bucket")
    ) - col("count")
    cutoff_buckets_df = (
        hashes_df.groupBy("class", "bucket")
        .count()
        .withColumn("before", bucket_offset)
        .join(broadcast(ranks_df), "class")
        .filter((col("rank") - col("before")).between(1, col("count")))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("class", "rank").orderBy("lot")
    )
    cutoffs_df = (
        hashes_df.join(broadcast(cutoff_buckets_df), ["class", "bucket"])
        .withColumn("own_rank", col("before") + rank_in_bucket)
        .filter(col("own_rank") == col("rank"))
    )
    cutoff_hashes = {
        (row["class"], row["rank"]): row["lot"] for row in cutoffs_df.collect()
    }

    subset_index = lit(0)
    for code, ranks in cutoff_ranks.items():
        for rank in ranks:
            is_past_cutoff = (
                lot(key, seed) > cutoff_hashes[code, rank] if rank else lit(True)
            )
            subset_index += ((col(label) == code) & is_past_cutoff).cast("int")
    return subset_index


def with_split(df: DataFrame, key: str, label: str, seed: int = SEED) -> DataFrame:
    """Return labelled rows with a train/test ``split`` column, sized exactly by ``split_quotas``.

    Raises ``CannotSplit`` if a class has a single row or either set has fewer rows than
    there are classes.
    """
    df = df.filter(is_valid_category(col(label)))
    total = col("training_samples") + col("test_samples")
    feasibility = check_split_feasibility(total, col("n_classes"), col("n_rows"))
    quotas = split_quotas(df, label).withColumn("verdict", feasibility).collect()
    errors = {quota.verdict for quota in quotas} - {"ok"} if quotas else {"no_rows"}
    if errors:
        sizes = dict(sorted((quota[label], quota.n_rows) for quota in quotas))
        raise CannotSplit(
            f"No stratified split is possible ({min(errors)}): class sizes {sizes}"
        )
    subset_index = _part_number(
        df, key, label, {q[label]: [q.n_train] for q in quotas}, seed
    )
    return df.withColumn("split", when(subset_index == 0, "train").otherwise("test"))


def with_fold(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Return labelled rows with a one-based ``fold``. Per-class fold sizes differ by at most 1."""
    df = df.filter(is_valid_category(col(label)))
    # Offset by the class code so that classes put their remainder rows in different folds.
    cutoff_ranks = {
        code: [(size * fold + code % n_folds) // n_folds for fold in range(1, n_folds)]
        for code, size in class_sizes(df, label).collect()
    }
    return df.withColumn("fold", _part_number(df, key, label, cutoff_ranks, seed) + 1)


def sample_balanced(
    df: DataFrame, key: str, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` rows split evenly across classes, numbered per class in ``draw_no``.

    Any remainder goes to random classes. A class smaller than its quota contributes all its rows.
    """
    if size < 0:
        raise ValueError(f"Cannot draw {size} rows")
    df = df.filter(is_valid_category(col(label)))
    extra_counts = Counter(
        random.Random(seed).choices(range(N_CLASSES), k=size % N_CLASSES)
    )
    cutoff_ranks = {
        code: [min(class_size, size // N_CLASSES + extra_counts[code])]
        for code, class_size in class_sizes(df, label).collect()
    }
    sampled_df = df.filter(_part_number(df, key, label, cutoff_ranks, seed) == 0)
    return scan_groups(sampled_df, [label], [lot(key, seed)], draw_no=row_number())


def sample_stratified(
    df: DataFrame, key: str, label: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample ``size`` labelled rows, preserving class proportions.

    The input is returned unchanged if it has at most ``size`` labelled rows.
    """
    class_counts = sorted(class_sizes(df, label).collect())
    total = sum(n_rows for _, n_rows in class_counts)
    if total <= size:
        return df
    by_remainder = sorted(class_counts, key=lambda row: -(row.n_rows * size % total))
    n_unallocated = size - sum(n_rows * size // total for _, n_rows in class_counts)
    cutoff_ranks = {
        code: [n_rows * size // total + (rank < n_unallocated)]
        for rank, (code, n_rows) in enumerate(by_remainder)
    }
    df = df.filter(is_valid_category(col(label)))
    return df.filter(_part_number(df, key, label, cutoff_ranks, seed) == 0)


def shuffled(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Return rows in a global random order across partitions, numbered in ``shuffle_position``.

    Bucket offsets are computed from a scan of the keys, so full rows are shuffled only once.
    """
    bucketed_df = df.withColumn("_lot", lot(key, seed)).withColumn(
        "_bucket", _hash_bucket(col("_lot"))
    )
    bucket_offset = F.sum("count").over(Window.orderBy("_bucket")) - col("count")
    offsets_df = (
        bucketed_df.groupBy("_bucket")
        .count()
        .select("_bucket", bucket_offset.alias("_before"))
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy("_lot"))
    return (
        bucketed_df.repartitionByRange("_bucket")
        .join(broadcast(offsets_df), "_bucket")
        .select(
            *df.columns, (col("_before") + rank_in_bucket).alias("shuffle_position")
        )
    )
