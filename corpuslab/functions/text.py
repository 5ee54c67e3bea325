"""Text cleaning and text statistics. Lengths are measured in code points."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_count,
    regexp_replace,
    substring,
    trim,
    when,
)

# Unicode whitespace and the four information separators, for use inside a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Punctuation preserved by cleaning and counted by the punctuation feature.
PUNCTUATION = ".,!?;:"
# An explicit character class is a single table lookup in Java; ranges benchmarked far slower.
LETTERS_AND_DIGITS = string.ascii_lowercase + string.digits
PREVIEW_LENGTH = 100


def combined_text(headline: Column, content: Column) -> Column:
    """Concatenate headline and content with a space. Return null if either is null."""
    return concat(headline, lit(" "), content)


def cleaned(text: Column) -> Column:
    """Lowercase text, collapse whitespace and keep only a-z, digits, spaces and basic punctuation.

    Characters are removed after whitespace is collapsed, so ``a & b`` keeps two spaces. Accented
    letters are removed, not folded. Null becomes an empty string.
    """
    lowered = lower(coalesce(text, lit("")))
    collapsed = regexp_replace(lowered, f"[{WHITE_SPACE}]+", " ")
    return trim(regexp_replace(collapsed, f"[^{LETTERS_AND_DIGITS} {PUNCTUATION}]", ""))


def remove_digits(clean_text: Column) -> Column:
    """Remove digits from cleaned text and trim the result."""
    return trim(regexp_replace(clean_text, "[0-9]+", ""))


def _count_chars(text: Column, char_class: str) -> Column:
    return char_length(regexp_replace(text, f"[^{char_class}]+", ""))


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words. The pattern tries visible ASCII first."""
    return regexp_count(text, lit(f"[!-~[^{WHITE_SPACE}]]+"))


def mean_word_length(text: Column, n_words: Column) -> Column:
    """Return the mean length of the ``n_words`` words: 0 for empty text, NaN if only whitespace."""
    n_word_chars = char_length(text) - _count_chars(text, WHITE_SPACE)
    return (
        when(text == "", 0.0)
        .when(n_words == 0, float("nan"))
        .otherwise(n_word_chars / n_words)
    )


def capital_ratio(text: Column) -> Column:
    """Return the fraction of characters with the Unicode Uppercase property; 0 for empty text."""
    n_uppercase = _count_chars(text, r"\p{IsUppercase}")
    return when(text == "", 0.0).otherwise(n_uppercase / char_length(text))


def punctuation_count(text: Column) -> Column:
    """Count basic punctuation marks."""
    return _count_chars(text, PUNCTUATION)


def preview(text: Column) -> Column:
    """Truncate text for display and append an ellipsis."""
    return concat(substring(text, 1, PREVIEW_LENGTH), lit("..."))


def _fold_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text.lower())
    for mark in filter(unicodedata.combining, set(decomposed)):
        decomposed = decomposed.replace(mark, "")
    return decomposed


def strip_accents(text: Column) -> Column:
    """Lowercase text, apply NFKD normalization and remove combining marks.

    Spark has no Unicode normalization, so non-ASCII text is sent to Python in Arrow batches.
    """

    @pandas_udf("string")
    def fold_accents_batch(texts: pd.Series) -> pd.Series:
        return texts.map(_fold_accents, na_action="ignore")

    is_ascii = octet_length(text) == char_length(text)
    return coalesce(fold_accents_batch(when(~is_ascii, text)), lower(text))
