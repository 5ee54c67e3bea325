"""Hash partitioning by key, so that key lookups scan only part of a table.

A bucket id is a leading 1 bit followed by the most significant bits of the hash. The id therefore
encodes its own bit width, so ``BUCKET_BITS`` can change between writes to the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright, shiftrightunsigned, xxhash64

from corpuslab.session import BUCKET_BITS

BUCKET_COLUMN = "key_bucket"
_MAX_BUCKET_BITS = 12


def _bucket(keys: Sequence[str], n_bits: int) -> Column:
    full_width_id = (
        shiftrightunsigned(xxhash64(*keys), 64 - _MAX_BUCKET_BITS) + 2**_MAX_BUCKET_BITS
    )
    return shiftright(full_width_id, _MAX_BUCKET_BITS - n_bits).cast("int")


def repartition_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and rebalance on it so each bucket gets reasonably sized files."""
    n_bits = min(BUCKET_BITS.of(df.sparkSession), _MAX_BUCKET_BITS)
    return df.withColumn(BUCKET_COLUMN, _bucket(keys, n_bits)).hint(
        "rebalance", BUCKET_COLUMN
    )


def bucket_pruning_filter(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a partition filter for the buckets that may contain the keys in ``lookup_df``."""
    full_width_ids = (
        lookup_df.select(_bucket(keys, _MAX_BUCKET_BITS))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    buckets = {0} | {
        bucket >> shift
        for bucket in full_width_ids
        for shift in range(_MAX_BUCKET_BITS + 1)
    }
    # Use a SQL string to pass thousands of literals to the JVM in a single call.
    return expr(f"{BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})")
