from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.llm import jobs, language
from corpuslab.llm.language import train_language_model
from tests.llm.samples import (
    edge_case_documents,
    documents,
    make_document_rows,
    random_text,
)
from tests.support import collect_rows, read_table_rows

_TRAINING_TEXTS = {
    "x": ["abracadabra", "ab", random_text(1, 300, "abcdé")],
    "y": ["a", random_text(2, 300, "cdefgh")],
}


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, with escape method C and full exclusion."""
    counts_by_context = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for position, byte in enumerate(data):
            for length in range(min(order, position) + 1):
                counts_by_context[data[position - length : position]][byte] += 1
    bits, data = 0.0, text.encode()
    for position, byte in enumerate(data):
        excluded = set()
        for length in reversed(range(min(order, position) + 1)):
            if not (counts := counts_by_context[data[position - length : position]]):
                continue
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train_sample_model(spark, **options):
    rows = [
        (0, text, lang, "web")
        for lang, texts in _TRAINING_TEXTS.items()
        for text in texts
    ]
    invalid_rows = [(1, "zzz", None, "web"), (2, None, "z", "web"), (3, "", "z", "web")]
    return train_language_model(
        documents(spark, rows + rows + invalid_rows, "rate"), **options
    )


@pytest.mark.parametrize("order", [0, 2, 5])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    model = train_sample_model(spark, order=order)
    monkeypatch.setattr(language, "_STRETCH_BYTES", 50)
    texts = [
        "abracadabra",
        "",
        "a",
        "q",
        "ab",
        "漢字 abra",
        random_text(3, 80, "abcdefé"),
        "\0\0",
    ]
    expected = [
        [reference_ppm_bits(corpus, text, order) for corpus in _TRAINING_TEXTS.values()]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_next_byte_probabilities_sum_to_one(spark):
    tree = train_sample_model(spark).trees["x"]
    for context in (b"", b"abra", b"zzab", b"zzzz"):
        paths = np.array(
            [int.from_bytes(b"\1" + context + bytes([byte])) for byte in range(256)]
        )
        assert np.exp2(-tree.code_lengths(paths)).sum() == pytest.approx(1)


def test_predict_handles_edge_cases(spark):
    model = train_sample_model(spark)
    rows = edge_case_documents() + make_document_rows([random_text(4, 9, "abcdé")])
    predictions = collect_rows(
        model.predict(documents(spark, rows, "score", "best", "row"))
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (_TRAINING_TEXTS if has_letter else ["und"])
        assert 0.5 <= row["score"] <= 1 if has_letter else row["score"] == 0
    assert [row["lang_pred"] for row in predictions if row["doc_id"] == 0] == ["x"]
    assert model.predict(documents(spark, [])).count() == 0


def test_predict_handles_ties_and_empty_model(spark):
    same_text_df = documents(spark, [(1, "same", "b", "web"), (2, "same", "a", "web")])
    tied_predictions = train_language_model(same_text_df).predict(same_text_df)
    assert set(tied_predictions.select("lang_pred", "score").collect()) == {("a", 0.5)}
    empty_model_predictions = train_language_model(documents(spark, [])).predict(
        same_text_df
    )
    assert set(empty_model_predictions.select("lang_pred", "score").collect()) == {
        ("und", 0.0)
    }


def test_training_byte_limit_keeps_at_least_one_text_per_language(spark):
    assert list(train_sample_model(spark, bytes_per_language=1).trees) == ["x", "y"]


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = collect_rows(jobs.identify_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.97
    )
