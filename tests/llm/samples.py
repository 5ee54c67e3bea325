"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corpuslab.sources.tables import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (9001, random_text(9001, 90), "en", "web")
    return [
        duplicate_row,
        duplicate_row,
        (9002, random_text(9002, 60), "en", "web"),
        (9002, random_text(9003, 70), "de", "books"),
        (None, random_text(9004, 80), "en", "web"),
        (None, None, None, None),
        (9005, None, "en", "web"),
        (9006, "", "en", None),
        (9007, " \t\r\n\x0b\x0c", None, ""),
        (9008, "12 + 34 = 46!", "en", "Web"),
        (9009, "Ünïcödé ΣΊΣΥΦΟΣ 漢字 🙂 é J̌ \x00 it's <|endoftext|>", "fr", "é"),
        (-9010, random_text(9010, 60_000), "en", "books"),
        (2**63 - 1, "one", "en", "web"),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows from the texts, with sequential ids starting at 0."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], *extra_columns: str
) -> DataFrame:
    """Create a documents DataFrame, with optional extra string columns to test name collisions."""
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_dataframe(
        spark, [(*row, *extra_columns) for row in rows], schema
    )


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def embeddings_table(vectors: np.ndarray) -> pa.Table:
    ids = np.arange(len(vectors))
    embedding = pa.array(list(vectors.astype(np.float32)))
    return pa.table(
        {"vec_id": ids, "embedding": embedding, "label": (ids % 2).astype(np.int32)}
    )


def brute_force_components(
    ids: Sequence[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return each row's id, degree and the minimum id in its connected component, by brute force."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachability = (adjacency | np.eye(len(ids), dtype=bool)).astype(np.float32)
    for _ in range(len(ids).bit_length()):
        reachability = np.minimum(reachability @ reachability, 1)
    components = (
        [ids[i] for i in np.flatnonzero(row) if ids[i] is not None]
        for row in reachability
    )
    component_ids = [min(member_ids, default=None) for member_ids in components]
    return list(zip(ids, adjacency.sum(axis=1).tolist(), component_ids, strict=True))
