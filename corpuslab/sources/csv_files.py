"""Read and write CSV files with a header, without corrupting text values.

Spark's defaults would escape quotes with a backslash, trim values on write and end a record at
a line break inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from corpuslab.functions.csv_text import null_if_missing

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}


def column_named(name: str) -> Column:
    """Reference a column by its quoted name, since headers may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def write_csv(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write a directory of CSV files, each with a header. Nulls are written as empty fields."""
    df.write.mode(mode).options(
        **_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).csv(location)


def read_csv(
    spark: SparkSession, location: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV files with the same header, converting missing-value markers to null.

    Without a schema, all columns are strings. Because a record may span lines, each file is read
    by a single task, so large datasets should be split across many files, as ``write_csv`` does.
    """
    # If unset, charToEscapeQuoteEscaping is NUL, which drops NUL characters from text values.
    reader = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False, charToEscapeQuoteEscaping='"'
    )
    df = reader.csv(str(location), schema=schema)
    return df.select(
        *(
            (
                null_if_missing(column_named(name)).alias(name)
                if data_type == "string"
                else column_named(name)
            )
            for name, data_type in df.dtypes
        )
    )
