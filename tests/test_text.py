import math
import random
import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from corpuslab.functions import numbers, terms, text, times
from corpuslab.operators.terms import term_counts, term_statistics, with_tokens
from corpuslab.plans.terms import fold_accents
from corpuslab.sources.tables import create_local_dataframe
from tests.odd_rows import TEXTS
from tests.support import at, collect_rows, read_table_rows


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


@pytest.fixture(scope="module")
def texts():
    # Random strings of characters that engines tend to handle differently.
    rng = random.Random(1)
    alphabet = (
        "aZ09 .,;'-\t\n\x0b\x1c\x1f\x85\xa0 \u200b\u3000éİKßΣⅠ\U0001d400\U0001f680"
    )
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)
    ]
    return [*filter(None, TEXTS), *random_texts]


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        (None, ""),
        ("a € b", "a  b"),
        ("Café", "caf"),
        ("\xa0team's co-op\n", "teams coop"),
    ],
)
def test_cleaning(spark, raw, clean):
    assert evaluate_column_function(spark, text.cleaned, [raw]) == [clean]


def test_cleaning_matches_python(spark, texts):
    allowed_chars = set("abcdefghijklmnopqrstuvwxyz0123456789 .,!?;:")
    expected = [
        "".join(c for c in " ".join(t.lower().split()) if c in allowed_chars).strip()
        for t in texts
    ]
    assert evaluate_column_function(spark, text.cleaned, texts) == expected
    assert evaluate_column_function(spark, terms.words, texts) == [
        re.findall(r"\w\w+", t) for t in expected
    ]


def test_text_statistics_match_python(spark, texts):
    def mean_length(column):
        return text.mean_word_length(column, text.word_count(column))

    def expected_length(t):
        return (
            len("".join(t.split())) / len(t.split())
            if t.split()
            else math.nan if t else 0.0
        )

    assert evaluate_column_function(spark, text.word_count, texts) == [
        len(t.split()) for t in texts
    ]
    assert evaluate_column_function(spark, text.capital_ratio, texts) == [
        sum(map(str.isupper, t)) / max(len(t), 1) for t in texts
    ]
    assert evaluate_column_function(spark, mean_length, texts) == pytest.approx(
        list(map(expected_length, texts)), nan_ok=True
    )


def test_counts_all_terms_in_very_long_article(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    tokenized_df = with_tokens(
        create_local_dataframe(spark, [(1, long_text)], "id int, text string"), []
    )
    assert (
        term_counts(tokenized_df, "id").count()
        == term_statistics(tokenized_df).count()
        == 299_997
    )


def test_very_long_text_is_not_truncated(spark):
    long_text = "Word  " * 200_000 + "END"
    assert evaluate_column_function(spark, text.cleaned, [long_text]) == [
        "word " * 200_000 + "end"
    ]
    assert evaluate_column_function(spark, text.word_count, [long_text]) == [200_001]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_accents_are_folded(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows_by_doc_id = {
        row["doc_id"]: row for row in collect_rows(fold_accents(spark, data_dir))
    }
    for document in read_table_rows(data_dir, "documents"):
        decomposed = unicodedata.normalize("NFKD", (document["text"] or "").lower())
        folded = "".join(c for c in decomposed if not unicodedata.combining(c))
        row = rows_by_doc_id.pop(document["doc_id"])
        assert row["folded"] == (None if document["text"] is None else folded)
        assert row["n_tokens"] == len(re.findall(r"\w\w+", folded))
    assert not rows_by_doc_id


def test_four_decimal_rounding_uses_exact_input_digits(spark):
    cases = {
        "0.12345": "0.1235",
        "0.12344999999999999999": "0.1234",
        "-.00005": "-0.0001",
        "99995e-5": "1.0000",
        "1e-999999999": "0.0000",
        "1e40": "1" + "0" * 40 + ".0000",
        "nan": None,
    }
    assert evaluate_column_function(spark, numbers.with_four_decimals, cases) == list(
        cases.values()
    )


def test_iso_timestamps_round_trip_across_session_time_zone_dst_gap(spark):
    instants = [at(8 * 86_400 + minutes * 60 + 0.25) for minutes in range(0, 600, 30)]
    formatted = evaluate_column_function(
        spark, times.format_iso_time, instants, "timestamp"
    )
    assert formatted == [f"{instant:%Y-%m-%dT%H:%M:%S.%f}Z" for instant in instants]
    assert evaluate_column_function(spark, times.parse_iso_time, formatted) == instants
