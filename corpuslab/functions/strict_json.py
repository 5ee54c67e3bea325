"""Strict JSON parsing with exact field types, built on Spark's VARIANT type.

``from_json`` is too permissive for validation: it ignores trailing text, reads any value as a
string, and cannot distinguish a missing field from a type mismatch. The VARIANT parser limits
nesting depth and the length of numbers and keys. The rare inputs that approach a limit are first
validated and pruned in Python, without those limits; all other inputs stay in the JVM.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    regexp_count,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from corpuslab.functions.numbers import finite_or_null
from corpuslab.functions.reuse import prevent_inlining

# Safely under the parser's limits: 1,000 levels, numbers of 1,000 digits and keys of 50,000 bytes.
_MAX_SAFE_COUNT = 400
_MAX_SAFE_BYTES = 40_000
_MAX_INTEGER_LENGTH = len(str(-(2**63)))
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++|.', re.DOTALL)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_double(digits: str) -> float | bool:
    """Parse a double. On overflow return ``True``, which every typed accessor reads as null."""
    return float(digits) if math.isfinite(float(digits)) else True


def _parse_integer(digits: str) -> float | bool:
    return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else _parse_double(digits)


def _prune_json(text: str, keys: Collection[str]) -> str:
    """Prune JSON to the given top-level keys, or return an empty string if it is invalid.

    Containers nested more than two levels deep are validated as soon as they close and replaced
    with an empty array, so deep nesting needs no recursion.
    """
    parse = json.JSONDecoder(
        parse_float=_parse_double,
        parse_int=_parse_integer,
        parse_constant=_reject_constant,
    ).decode
    tokens, open_indices = [], []
    try:
        for token in _JSON_TOKEN_PATTERN.findall(text):
            tokens.append(token)
            if token in ("[", "{"):
                open_indices.append(len(tokens) - 1)
            elif token in ("]", "}") and open_indices:
                start = open_indices.pop()
                if len(open_indices) >= 2:
                    parse("".join(tokens[start:]))
                    tokens[start:] = ["[]"]
        value = parse("" if open_indices else "".join(tokens))
    except ValueError:
        return ""
    fields = value if isinstance(value, dict) else {}
    return json.dumps(
        {k: {} if isinstance(v, dict) else v for k, v in fields.items() if k in keys}
    )


def _prune_if_oversized(text: Column, keys: Collection[str]) -> Column:
    """Prune JSON to the given keys only if it might exceed the VARIANT parser's limits."""

    @arrow_udf("string")
    def prune_batch(texts: pa.Array) -> pa.Array:
        pruned = [
            _prune_json(data.decode(errors="replace"), keys)
            for data in texts.drop_null().tolist()
        ]
        nulls = pa.nulls(len(texts), pa.string())
        return pc.replace_with_mask(
            nulls, texts.is_valid(), pa.array(pruned, pa.string())
        )

    size = octet_length(text)
    is_deep = regexp_count(text, lit(r"[\[{]")) > _MAX_SAFE_COUNT
    has_long_number = text.rlike(rf"(?<![-+0-9.eE])[-+0-9.eE]{{{_MAX_SAFE_COUNT}}}")
    is_near_limit = (size > _MAX_SAFE_COUNT) & (
        (size > _MAX_SAFE_BYTES) | is_deep | has_long_number
    )
    return coalesce(prune_batch(when(is_near_limit, text).cast("binary")), text)


def with_json_fields(df: DataFrame, text_column: str, keys: Iterable[str]) -> DataFrame:
    """Add an ``is_json`` flag (the text is exactly one JSON value) and a ``fields`` struct.

    For a JSON object, the struct holds a VARIANT for each requested key present at the top level.
    Duplicate keys resolve to the last value; Spark supports this only through a session setting,
    which this function enables. ``fields`` is undefined for invalid JSON.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keys, text = list(keys), col("_text")
    # The parser stops after the first value. To detect trailing content, wrap the text in an array
    # with its hash as a sentinel: it was fully consumed only if the second element is that hash.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    fields_ddl = ", ".join(f"`{key}`: variant" for key in keys)
    result = struct(
        try_variant_get("_sealed", "$[1]", "bigint")
        .eqNullSafe(sentinel)
        .alias("is_json"),
        try_variant_get("_sealed", "$[0]", f"struct<{fields_ddl}>").alias("fields"),
    )
    pruned_df = df.withColumn("_text", _prune_if_oversized(col(text_column), keys))
    parsed_df = pruned_df.withColumn(
        "_sealed", prevent_inlining(try_parse_json(wrapped))
    )
    return parsed_df.select(*df.columns, inline(array(result)))


def _scalar_type(value: Column) -> Column:
    """Return the type of a scalar VARIANT, else null. Schema inference fails on some arrays."""
    is_array = value.try_cast("array<variant>").isNotNull()
    is_object = value.try_cast("map<string, variant>").isNotNull()
    return when(~(is_array | is_object), schema_of_variant(value))


def json_string(value: Column) -> Column:
    """Return the value if it is a string, else null."""
    return when(_scalar_type(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a 64-bit integer with no fraction or exponent, else null."""
    return when(_scalar_type(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Return the value if it is a number that casts to a finite double, else null."""
    is_number = ~_scalar_type(value).isin("STRING", "BOOLEAN")
    return when(is_number, finite_or_null(value.try_cast("double")))
