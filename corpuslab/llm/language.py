"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A text is assigned to the language
whose static tree would compress it into the fewest bits.

A node is packed into one integer: a leading sentinel 1, then the bytes of its path, most recent
last. So ``node >> 8`` is the context of the node's last byte, and the root is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    octet_length,
    try_divide,
    when,
)

from corpuslab.llm.batches import (
    to_flat_buffer,
    is_run_start,
    configure_arrow_batch_size,
    split_batches,
    iter_text_chunks,
)
from corpuslab.llm.columns import deterministic_uniform, unwrap_row, row_struct
from corpuslab.llm.scratch import ScratchSpace
from corpuslab.ml.shipping import broadcast_model
from corpuslab.sources.tables import create_local_dataframe

UNDETERMINED = "und"
# A model that exceeds these limits is rejected before it is collected to the driver.
MAX_LANGUAGES = 1_000
MAX_LEAVES = 5_000_000

_ROOT = 1
_STRETCH_BYTES = 2**21


@dataclass(frozen=True)
class ContextTree:
    """PPM code lengths, using escape method C with full exclusion.

    In a context with ``n`` observations of ``d`` distinct bytes, a byte seen ``c`` times has
    probability ``c / (n + d)``. The model escapes to the next shorter context with probability
    ``d / (n + d)``, and there excludes the bytes seen in the longer one. This exclusion depends
    only on the context, so it is precomputed into ``escape_bits``.
    """

    nodes: np.ndarray
    byte_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_leaves(cls, leaves: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build the tree from the counts of each byte in its longest context."""
        levels = []
        while len(leaves):
            levels.append(_sum_counts_by_node(leaves, counts))
            leaves, counts = levels[-1]
            has_context = leaves >> 8 != _ROOT
            leaves = _drop_oldest_byte(leaves[has_context])
            counts = counts[has_context]
        nodes, counts = _sum_counts_by_node(
            *map(np.concatenate, zip(*levels, strict=True))
        )

        contexts, context_idx, n_distinct = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        total = np.bincount(context_idx, counts) + n_distinct
        escape_prob = n_distinct / total
        # After escaping from the root, all bytes unseen in this language are equally likely.
        escape_prob[0] /= max(256 - n_distinct[0], 1)
        is_higher_order = context_idx > 0
        backoff_counts = counts[
            np.searchsorted(nodes, _drop_oldest_byte(nodes[is_higher_order]))
        ]
        excluded_counts = np.bincount(
            context_idx[is_higher_order], backoff_counts, len(contexts)
        )[1:]
        backoff_total = total[
            np.searchsorted(contexts, _drop_oldest_byte(contexts[1:]))
        ]
        escape_prob[1:] *= backoff_total / (backoff_total - excluded_counts)
        return cls(
            nodes,
            -np.log2(counts / total[context_idx]),
            contexts,
            -np.log2(escape_prob),
        )

    def code_lengths(self, paths: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each path's last byte, given the preceding bytes."""
        bits = np.zeros(len(paths))
        pending = np.arange(len(paths))
        while len(pending):
            is_seen, indices = _search_sorted(self.nodes, paths)
            bits[pending[is_seen]] += self.byte_bits[indices[is_seen]]
            pending = pending[~is_seen]
            paths = paths[~is_seen]
            is_known_context, indices = _search_sorted(self.contexts, paths >> 8)
            bits[pending[is_known_context]] += self.escape_bits[
                indices[is_known_context]
            ]
            has_context = paths >> 8 != _ROOT
            pending = pending[has_context]
            paths = _drop_oldest_byte(paths[has_context])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (rows) and language (columns).

        ``texts`` must not contain nulls.
        """
        bits = np.zeros((len(texts), len(self.trees)))
        for paths, rows in _iter_context_paths(texts, self.order):
            encoded = pa.array(paths).dictionary_encode()
            unique_paths = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy().astype(int)
            sort_order = np.argsort(unique_paths)
            run_starts = np.flatnonzero(is_run_start(rows))
            path_bits = np.empty(len(unique_paths))
            for lang_idx, tree in enumerate(self.trees.values()):
                path_bits[sort_order] = tree.code_lengths(unique_paths[sort_order])
                bits[rows[run_starts], lang_idx] += np.add.reduceat(
                    path_bits[inverse], run_starts
                )
        return bits

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on the full ``text``.

        The score is the predicted language's posterior probability under a uniform prior. Ties are
        broken alphabetically. Texts that are null or have no letters get ``und``, a score of 0 and
        null ``bits_per_byte``, as do all texts if the model has no languages. All rows and columns
        are preserved, except that the three output columns replace any of the same name.
        """
        configure_arrow_batch_size(documents.sparkSession)
        model_broadcast = broadcast_model(documents.sparkSession, self)

        @arrow_udf("lang string, score double, bits double")
        def predict_language(texts: pa.Array) -> pa.Array:
            bits = model_broadcast.value.code_lengths(texts)
            min_bits = bits.min(axis=1)
            score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            lang = pa.array(list(model_broadcast.value.trees)).take(bits.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [lang, score, min_bits], ["lang", "score", "bits"]
            )

        text = coalesce(when(col("text").rlike(r"\p{L}"), col("text")), lit(""))
        prediction = (
            predict_language(text)
            if self.trees
            else lit(None).cast(predict_language.returnType)
        )
        scored = documents.select(
            row_struct(), when(text != "", prediction).alias("best")
        )
        return unwrap_row(
            scored,
            lang_pred=coalesce("best.lang", lit(UNDETERMINED)),
            score=coalesce("best.score", lit(0.0)),
            bits_per_byte=try_divide("best.bits", octet_length("row.text")),
        )


def train_language_model(
    documents: DataFrame,
    *,
    order: int = 4,
    bytes_per_language: int | None = 2**23,
    seed: int = 42,
) -> LanguageModel:
    """Train a PPM model on the ``text`` of each ``lang``, with contexts of up to ``order`` bytes.

    Languages that exceed ``bytes_per_language`` are downsampled to about that size, using a seeded
    sample of whole texts; ``None`` disables sampling. Duplicate texts within a language count once.
    Rows with a null ``lang`` or a null or empty ``text`` are ignored. Empty input gives a model
    with no languages.
    """
    if not 0 <= order <= 5:
        raise ValueError("The order must be from 0 to 5")
    examples = documents.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & (col("text") != "")
    )
    if bytes_per_language is not None:
        examples = _sample_per_language(examples, bytes_per_language, seed)

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 4 * _STRETCH_BYTES):
            for lang in batch["lang"].unique():
                for paths, _ in _iter_context_paths(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    leaves, counts = np.unique(paths, return_counts=True)
                    columns = [pa.repeat(lang, len(leaves)), leaves, counts]
                    yield pa.record_batch(columns, ["lang", "leaf", "n"])

    partial_counts = examples.distinct().mapInArrow(
        count_leaves, "lang string, leaf bigint, n bigint"
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        leaves = scratch.table(
            partial_counts.groupBy("lang", "leaf").agg(F.sum("n").alias("n"))
        )
        n_leaves, n_languages = leaves.agg(count("*"), count_distinct("lang")).first()
        _check_language_count(n_languages)
        if n_leaves > MAX_LEAVES:
            raise ValueError(
                f"{n_leaves} contexts are too many; lower order or bytes_per_language"
            )
        leaf_counts = leaves.toArrow()

    trees = {}
    for lang in sorted(leaf_counts["lang"].unique().to_pylist()):
        lang_counts = leaf_counts.filter(pc.equal(leaf_counts["lang"], lang))
        trees[lang] = ContextTree.from_leaves(
            lang_counts["leaf"].to_numpy(), lang_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def _check_language_count(n_languages: int) -> None:
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"A model may have at most {MAX_LANGUAGES} languages")


def _sample_per_language(
    examples: DataFrame, bytes_per_language: int, seed: int
) -> DataFrame:
    """Downsample each language to about ``bytes_per_language``, keeping at least one whole text."""
    random_value = deterministic_uniform(seed, "text")
    rate = greatest(
        bytes_per_language / F.sum(octet_length("text")), F.min(random_value)
    )
    rates = examples.groupBy("lang").agg(rate).take(MAX_LANGUAGES + 1)
    _check_language_count(len(rates))
    rates_df = create_local_dataframe(
        examples.sparkSession, rates, "lang string, rate double"
    )
    return (
        examples.join(broadcast(rates_df), "lang")
        .filter(random_value <= col("rate"))
        .drop("rate")
    )


def _iter_context_paths(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the packed path and row index of every byte, in chunks.

    A path holds the byte and up to ``order`` preceding bytes from the same text.
    """
    data, offsets = to_flat_buffer(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start, _, rows in iter_text_chunks(data, offsets, 1, _STRETCH_BYTES):
        paths = np.full(len(rows), _ROOT, np.int64)
        for byte_idx in range(order + 1):
            paths <<= 8
            paths |= padded[start + byte_idx : start + byte_idx + len(rows)]
        for context_length in reversed(range(order)):
            positions = offsets[rows[0] : rows[-1] + 1] + context_length - start
            positions = positions[(positions >= 0) & (positions < len(paths))]
            sentinel = 256 ** (context_length + 1)
            paths[positions] = paths[positions] % sentinel + sentinel
        yield paths, rows


def _drop_oldest_byte(nodes: np.ndarray) -> np.ndarray:
    """Drop the oldest byte of each node, backing off to the next shorter context."""
    sentinel = np.int64(1) << (np.frexp(nodes)[1] - 9)
    return nodes & (sentinel - 1) | sentinel


def _sum_counts_by_node(
    nodes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    return unique_nodes, np.bincount(inverse, counts)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[indices] == values, indices
