"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from corpuslab.session import ROWS_PER_SLICE

# Limit on the sampled keys that are collected and broadcast. They only affect load balancing.
MAX_LANDMARKS = 2**16 - 1


def sample_by_hash(rows: DataFrame, row_hash: Column, *columns: str) -> pa.Table:
    """Sample about one row per slice by hash and collect the given columns.

    Keys are sampled in proportion to their row counts, so hot keys appear often and small keys
    rarely. The sample is capped at ``MAX_LANDMARKS`` rows; beyond that, the slices get larger.
    """
    threshold = (2**64 - 1) // ROWS_PER_SLICE.of(rows.sparkSession) - 2**63
    sampled_df = rows.select(row_hash.alias("_hash"), *columns).filter(
        col("_hash") <= threshold
    )
    return sampled_df.orderBy("_hash").limit(MAX_LANDMARKS).drop("_hash").toArrow()


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str,
    hint: str | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys in ``rows`` to spread them across tasks.

    The salt is derived from ``salt_columns``, which must distinguish rows that share a key. Only
    the hot keys' rows in ``other`` are replicated for each salt value; other keys join as usual.
    ``hint`` sets the join strategy and applies only when ``rows`` is large enough to be salted.
    """
    row_hash = xxhash64(*keys, *salt_columns)
    sampled_keys = sample_by_hash(rows, row_hash, *keys)
    if sampled_keys.num_rows == 0:
        return rows.join(other, list(keys), how)
    salt_counts_df = broadcast(
        rows.sparkSession.createDataFrame(sampled_keys)
        .groupBy(*keys)
        .agg(count("*").alias("_shares"))
    )
    n_salts = coalesce("_shares", lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = array_contains(array(*(isnull(key) for key in keys)), True)
    salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, n_salts))
    salted_df = rows.join(salt_counts_df, list(keys), "left").withColumn("_salt", salt)
    replicated_df = other.join(salt_counts_df, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    if hint:
        salted_df = salted_df.hint(hint)
    return (
        salted_df.drop("_shares")
        .join(replicated_df.drop("_shares"), [*keys, "_salt"], how)
        .drop("_salt")
    )
