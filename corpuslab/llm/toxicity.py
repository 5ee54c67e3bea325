"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Features are binary indicators of hashed n-grams that ignore frequency and position, so a single
insult is not diluted in a long text. Each feature is scaled by its log-count ratio between toxic
and clean texts, which regularizes discriminative n-grams lightly and the rest heavily
(Wang and Manning, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    make_valid_utf8,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from corpuslab.llm.batches import (
    lengths_to_offsets,
    to_flat_buffer,
    configure_arrow_batch_size,
    split_batches,
    sorted_distinct,
    iter_text_chunks,
)
from corpuslab.llm.columns import (
    null_to_empty,
    deterministic_uniform,
    unwrap_row,
    row_struct,
)
from corpuslab.llm.scratch import ScratchSpace
from corpuslab.ml.shipping import broadcast_model

_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STRETCH_CHARACTERS = 2**16
# The best of m uninformative n-grams gains about ln(m) in log-likelihood by chance. A feature must
# exceed this fraction of that gain; regularization handles the few false positives.
_MIN_GAIN = 0.6
# Keep at least this many n-grams, even with too few examples for any of them to be significant.
_MIN_FEATURES = 64
_EXAMPLES_PER_TASK = 4_000
_COUNT_BATCHES = 32


@dataclass(frozen=True)
class NgramFeatures:
    """Binary features for the hashed n-grams in ``hashes``, or for all n-grams if it is None."""

    sizes: tuple[int, ...]
    hashes: np.ndarray | None = None

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(2**_HASH_BITS, bool)
        mask[slice(None) if self.hashes is None else self.hashes] = True
        return mask

    def present(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row index, feature index) pairs found in non-null texts."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
        max_size = max(self.sizes)
        # Append padding as a separate row so that the last text's final n-grams have a full window.
        joined = to_flat_buffer(padded)[0].tobytes().decode() + " " * (max_size - 1)
        codepoints = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.append(pc.utf8_length(padded), max_size - 1))

        chunk_pairs = [np.empty(0, np.int64)]
        for _, chunk, rows in iter_text_chunks(
            codepoints, offsets, max_size, _STRETCH_CHARACTERS
        ):
            n_windows = len(chunk) - max_size + 1
            chunk = np.maximum(chunk, ord(" "))
            state, pairs = np.zeros(n_windows, np.uint32), []
            for i in range(max_size):
                state = (
                    state ^ (state >> 15) ^ chunk[i : i + n_windows]
                ) * _HASH_MULTIPLIER
                if i + 1 in self.sizes:
                    hashes = state >> (32 - _HASH_BITS)
                    starts = np.flatnonzero(self._is_feature.take(hashes))
                    starts = starts[rows[starts] == rows[starts + i]]
                    pairs.append(
                        rows[starts].astype(np.int64) << _HASH_BITS | hashes[starts]
                    )
            chunk_pairs.append(sorted_distinct(np.concatenate(pairs)))
        rows, hashes = np.divmod(
            sorted_distinct(np.concatenate(chunk_pairs)), 2**_HASH_BITS
        )
        return rows, (
            hashes if self.hashes is None else np.searchsorted(self.hashes, hashes)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted linear model whose weights are premultiplied by the naive Bayes ratios."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts must be non-null."""
        weight_sums = [np.empty(0)]
        for batch in split_batches([pa.record_batch({"text": texts})], "text"):
            rows, feature_idx = self.features.present(batch["text"])
            weight_sums.append(
                np.bincount(rows, self.weights[feature_idx], batch.num_rows)
            )
        return np.exp(-np.logaddexp(0, -(np.concatenate(weight_sums) + self.intercept)))

    def predict(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a toxicity ``score`` and a ``predicted`` label, which is 1 if ``score >= threshold``.

        The score depends only on ``text``, which is scored in full. Null text is treated as empty
        and scores the same as a text with no selected n-grams. Existing ``score`` and ``predicted``
        columns are replaced; all rows and other columns are preserved.
        """
        scored_df = documents.select(
            row_struct(), self._score(documents).alias("score")
        )
        score = col("score")
        return unwrap_row(
            scored_df, score=score, predicted=(score >= threshold).cast("int")
        )

    def without_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below ``threshold``, unchanged."""
        return documents.where(self._score(documents) < threshold)

    def _score(self, documents: DataFrame) -> Column:
        configure_arrow_batch_size(documents.sparkSession)
        model_broadcast = broadcast_model(documents.sparkSession, self)

        @arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(model_broadcast.value.probabilities(texts))

        return score_toxicity(_valid_utf8_text())


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sizes: Sequence[int] = (3, 5, 7),
    max_training_rows: int = 40_000,
    max_features: int = 2**14,
    penalty: float = 5.0,
    seed: int = 42,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Labelled ids are downsampled to at most ``max_training_rows`` using ``seed``. The features are
    up to ``max_features`` n-grams of the given ``sizes`` whose frequencies differ significantly
    between the classes. ``penalty`` is the L2 regularization strength: the coefficient on half the
    sum of squared weights, relative to the summed loss.

    Other label values and null ids are ignored, and null text is treated as empty. Examples are
    deduplicated by id and by text, and labelled toxic if a majority of their labels are. If either
    class has no examples, the model returns a constant score, which is below 0.5 unless all
    examples are toxic.
    """
    configure_arrow_batch_size(documents.sparkSession)
    all_ngrams = NgramFeatures(tuple(sizes))
    with ScratchSpace(documents.sparkSession) as scratch:
        sampled_labels_df = _sample_labels(labels, max_training_rows, seed)
        examples = scratch.table(
            documents.select("doc_id", _valid_utf8_text().alias("text"))
            .join(broadcast(sampled_labels_df), "doc_id")
            .groupBy("text")
            .agg(_majority_label("label"))
        )
        n_examples, n_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        n_clean = n_examples - n_toxic
        examples = examples.coalesce(n_examples // _EXAMPLES_PER_TASK + 2)
        hashes, ratios = np.empty(0, np.int64), np.empty(0)
        if n_toxic and n_clean:
            counts_df = scratch.table(_document_frequencies(examples, all_ngrams))
            hashes, ratios = _select_ngrams(counts_df, n_toxic, n_clean, max_features)
        features = NgramFeatures(all_ngrams.sizes, hashes)
        if not len(hashes):
            return ToxicityModel(
                features, ratios, math.log((n_toxic + 0.5) / (n_clean + 1))
            )

        estimator = LogisticRegression(
            regParam=penalty / n_examples, standardization=False, maxIter=40, tol=1e-4
        )
        model = estimator.fit(
            scratch.table(_scaled_vectors(examples, features, ratios))
        )
    return ToxicityModel(
        features, model.coefficients.toArray() * ratios, model.intercept
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(null_to_empty("text"))


def _majority_label(label: str) -> Column:
    return (avg(label) > 0.5).cast("int").alias("label")


def _sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows of ``doc_id`` and ``label``."""
    valid_df = labels.select("doc_id", col("toxic").cast("int")).where(
        col("doc_id").isNotNull() & col("toxic").isin(0, 1)
    )
    deduped_df = valid_df.groupBy("doc_id").agg(_majority_label("toxic"))
    sample_key = deterministic_uniform(seed, "doc_id")
    candidates_df = deduped_df.where(
        sample_key < (2 * max_rows + 100) / max(deduped_df.count(), 1)
    )
    return candidates_df.orderBy(sample_key, "doc_id").limit(max_rows)


def _document_frequencies(examples: DataFrame, ngrams: NgramFeatures) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each n-gram ``hash``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _HASH_BITS, np.int32)
        for batch in split_batches(batches, "text", 2**18):
            rows, hashes = ngrams.present(batch["text"])
            np.add.at(counts, 2 * hashes + batch["label"].to_numpy()[rows], np.int32(1))
        clean, toxic = counts[::2], counts[1::2]
        for seen in np.array_split(np.flatnonzero(clean | toxic), _COUNT_BATCHES):
            yield pa.record_batch(
                {"hash": seen, "clean": clean[seen], "toxic": toxic[seen]}
            )

    return (
        examples.mapInArrow(count_partition, "hash bigint, clean int, toxic int")
        .groupBy("hash")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _select_ngrams(
    counts_df: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most discriminative n-grams and their log-count ratios."""
    toxic = col("toxic")
    clean = col("clean")
    n_examples = n_toxic + n_clean

    def log_likelihood(doc_freq: Column, n: int) -> Column:
        return sum(zeroifnull(k * log(k / n)) for k in (doc_freq, n - doc_freq))

    per_class_log_likelihood = log_likelihood(toxic, n_toxic) + log_likelihood(
        clean, n_clean
    )
    gain = (per_class_log_likelihood - log_likelihood(toxic + clean, n_examples)).alias(
        "gain"
    )
    # Smooth in proportion to class size so that an uninformative n-gram has a log ratio of 0.
    smoothing = 2 / n_examples
    ratio = log((toxic / n_toxic + smoothing) / (clean / n_clean + smoothing)).alias(
        "ratio"
    )
    ranked_df = counts_df.select("hash", gain, ratio).orderBy(desc("gain"), "hash")
    top_ngrams = ranked_df.limit(max_features).toArrow()
    gain_threshold = _MIN_GAIN * math.log(max(counts_df.count(), 1))
    n_significant = np.sum(top_ngrams["gain"].to_numpy() > gain_threshold)
    selected = top_ngrams.slice(0, max(n_significant, _MIN_FEATURES)).sort_by("hash")
    return selected["hash"].to_numpy(), selected["ratio"].to_numpy()


def _scaled_vectors(
    examples: DataFrame, features: NgramFeatures, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and a sparse ``features`` vector of its n-grams' ratios."""

    def vectorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, feature_idx = features.present(batch["text"])
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            vector_fields = {
                "type": np.zeros(batch.num_rows, np.int8),
                "size": np.full(batch.num_rows, len(ratios), np.int32),
                "indices": pa.ListArray.from_arrays(
                    offsets, feature_idx.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, ratios[feature_idx]),
            }
            vectors = (
                pa.record_batch(vector_fields)
                .to_struct_array()
                .cast(to_arrow_type(VectorUDT()))
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize_partition, schema)
