"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text for use as a join key. Null is treated as empty."""
    return unhex(sha2(null_to_empty(text), 256))


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a hash-based pseudorandom number in (0, 1) that is stable across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2.0**52


def row_struct() -> Column:
    """Wrap all input columns in a ``row`` struct to avoid column name collisions."""
    return struct("*").alias("row")


def row_tiebreak() -> Column:
    """Return a tie-breaking sort key that makes order deterministic except for identical rows."""
    return xxhash64(F.col("row").cast("string"))


def unwrap_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append result columns, replacing any with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names),
        *(col.alias(name) for name, col in result_cols.items()),
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
