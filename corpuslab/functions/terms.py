"""Tokenization and term extraction (unigrams, bigrams and trigrams)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    transform,
)

from corpuslab.functions.text import LETTERS_AND_DIGITS, PUNCTUATION, WHITE_SPACE

MAX_TERM_WORDS = 3


def words(text: Column) -> Column:
    """Clean text and split it into alphanumeric tokens of two or more characters, in order.

    Raw and already cleaned text yield the same tokens. Collapsing and trimming whitespace cannot
    change the result, so those cleaning steps are skipped.
    """
    lowered = lower(coalesce(text, lit("")))
    clean_text = regexp_replace(
        lowered, f"[^[{LETTERS_AND_DIGITS} {PUNCTUATION}]{WHITE_SPACE}]", ""
    )
    return F.filter(
        split(clean_text, f"[^{LETTERS_AND_DIGITS}]"),
        lambda token: octet_length(token) > 1,
    )


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words, preserving token order."""
    return F.filter(tokens, lambda token: ~token.isin(list(stop_words)))


def ngrams(tokens: Column, n: int) -> Column:
    """Build space-separated n-grams. ``tokens`` should be a plain column reference."""
    if n == 1:
        return tokens

    def build_ngram(last_token: Column, start: Column) -> Column:
        prefix = (part for i in range(n - 1) for part in (tokens[start + i], lit(" ")))
        return concat(*prefix, last_token)

    return transform(F.slice(tokens, n, size(tokens)), build_ngram)


def all_terms(tokens: Column, bigrams: Column | None = None) -> Column:
    """Return terms of all lengths, with duplicates. ``bigrams`` overrides the two-token terms."""
    ngrams_by_length = {n: ngrams(tokens, n) for n in range(1, MAX_TERM_WORDS + 1)}
    if bigrams is not None:
        ngrams_by_length[2] = bigrams
    return concat(*ngrams_by_length.values())


def term_word_count(term: Column) -> Column:
    """Count the tokens in a term."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1


def unicode_token_count(text: Column) -> Column:
    """Count tokens of two or more Unicode letters, numbers or underscores."""
    return coalesce(regexp_count(text, lit(r"[\p{L}\p{N}_]{2,}")), lit(0))
