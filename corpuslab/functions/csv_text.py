"""CSV parsing for string columns in which each value is a whole file with its own header.

Fields are comma-delimited. Double-quoted fields may contain commas, line breaks and doubled quotes;
backslashes are literal. Records end with LF or CRLF. A leading byte order mark and empty lines are
ignored. Spark's CSV reader cannot be used here: it requires one schema for all files and repairs
malformed quoting instead of reporting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    char_length,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Field values treated as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear in time and avoid stack growth on large files.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",\r\n]*+'
_FILE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN})(?:,|\r?\n))*+(?:{_FIELD_PATTERN})\z"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def split_csv_records(content: Column) -> Column:
    """Split a file into records, header first. Bad quoting or line endings yield an empty array."""
    text = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    records = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    return when(text.rlike(_FILE_PATTERN), records).otherwise(array())


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), char_length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a well-formed record into unquoted fields."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~field.isin(*MISSING_MARKERS), field)
