"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The tokens of a text are its shingles. Similar texts are partitioned into groups of bounded size,
and each group stores the union of its members' tokens. A text's overlap with that union is an upper
bound on its overlap with any member, so exact overlaps are computed only for texts whose bound
meets the threshold.

Two lossless filters keep the matrix sparse. First, tokens that occur in only one text are dropped,
along with texts that have too many of them to meet the threshold. Second, prefix filtering compares
two groups only if they share a *probe* token. A text's probes are its rarest tokens, and any two
linked texts must have one in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.llm.batches import lengths_to_offsets, split_batches, sorted_distinct
from corpuslab.llm.columns import (
    WORD_PATTERN,
    null_to_empty,
    row_tiebreak,
    text_digest,
    unwrap_row,
    row_struct,
)
from corpuslab.llm.components import (
    LINK_SUMMARY_SCHEMA,
    TileNodes,
    assign_components,
    summarize_links,
)
from corpuslab.llm.copies import key_by_digest, distinct_texts, join_text_results
from corpuslab.llm.scratch import ScratchSpace, materialize
from corpuslab.llm.shingles import shingle_sets
from corpuslab.operators.skew import salted_join

_TOKENS_PER_GROUP = 2**19
_TOKENS_PER_PRODUCT = 2**13
_ROWS_PER_STEP = 64
# The prefilter samples this multiple of the token count needed to prove that a text has no links.
_SCREEN_MARGIN = Fraction(8, 5)

_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys(["text_id", "copies", "size", "key", "n_probes"], pa.int64())
    | {"tokens": pa.binary()}
)
_GROUP_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "probes": pa.list_(pa.int64()),
        "content": pa.struct(
            dict.fromkeys(["members", "union", "holders"], pa.binary())
        ),
    }
)


def cluster_by_jaccard(
    documents: DataFrame,
    *,
    n_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``n_links`` and ``component_id``.

    Each document is represented by the set of ``n_words``-word shingles of its full ``text``, with
    ASCII letters lowercased; a shorter text forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``threshold``, compared using integer arithmetic.
    ``component_id`` is the smallest ``doc_id`` in the connected component. ``group_size`` is the
    approximate maximum number of texts per group, and does not affect the result.

    Texts that are null or have no words are never linked. Each row counts as a separate document:
    duplicate rows are linked, but sharing an id does not create a link. Null ids are ignored when
    choosing ``component_id``, which is null if all ids in the component are null. All rows and
    columns are preserved, except that the three output columns replace any of the same name. Empty
    input gives empty output.
    """
    components = _cluster_distinct_texts(documents, n_words, threshold, group_size)
    has_words = col("size") > 0
    return unwrap_row(
        join_text_results(documents, components),
        n_shingles=col("size"),
        n_links=when(has_words, col("n_links")).otherwise(0),
        component_id=when(has_words, col("component_id")).otherwise(col("doc_id")),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    n_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_jaccard`` component, choosing the smallest ``doc_id``.

    Rows are returned unchanged. Rows without words are deduplicated only if all columns match.
    """
    components = _cluster_distinct_texts(documents, n_words, threshold, group_size)
    row_digest = text_digest(concat(lit(" "), col("row").cast("string"))).substr(1, 31)
    digest = when(
        null_to_empty("row.text").rlike(WORD_PATTERN), text_digest("row.text")
    ).otherwise(row_digest)
    # Each task keeps only its first row per digest before the shuffle.
    dedup_window = Window.partitionBy("digest").orderBy(
        asc_nulls_last("row.doc_id"), row_tiebreak()
    )
    return (
        documents.select(row_struct())
        .withColumn("digest", digest)
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .join(components.select("digest", "is_first"), "digest", "left")
        .where(coalesce("is_first", lit(True)))
        .select("row.*")
    )


def _cluster_distinct_texts(
    documents: DataFrame, n_words: int, threshold: float, group_size: int
) -> DataFrame:
    """Return the clustering result for each distinct text, keyed by ``digest``."""
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    if n_words < 1 or group_size < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "n_words and group_size must be positive, and the threshold in (0, 1]"
        )
    with ScratchSpace(documents.sparkSession) as scratch:
        texts = distinct_texts(documents, scratch)
        isolated_texts = scratch.table(
            _find_isolated_texts(texts, n_words, min_jaccard)
        )
        remaining_texts = texts.join(
            key_by_digest(isolated_texts, texts), "digest", "left_anti"
        )
        token_sets = scratch.table(_token_sets(remaining_texts, n_words))
        candidates = scratch.table(_find_candidates(token_sets, min_jaccard, scratch))
        groups = scratch.table(_build_groups(candidates, group_size, scratch))
        summaries = scratch.table(_find_links(groups, min_jaccard, scratch))

        sizes = isolated_texts.union(token_sets.select("text_id", "size"))
        nodes = (
            texts.drop("text")
            .join(sizes, "text_id")
            .withColumnRenamed("text_id", "node")
        )
        components = assign_components(nodes, summaries, scratch)
        return materialize(
            components.select("digest", "size", "n_links", "component_id", "is_first")
        )


def _meets_threshold(
    overlap: Column | np.ndarray, size: Column | np.ndarray, min_jaccard: Fraction
):
    return overlap * min_jaccard.denominator >= size * min_jaccard.numerator


def _token_sets(
    texts: DataFrame, n_words: int, hash_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Return each text's full set ``size`` and a hash-based sample of its ``tokens``.

    Only tokens in the lowest ``hash_fraction`` of the hash range are included.
    """
    max_hash = int(min(hash_fraction, 1) * (2**64 - 1)) - 2**63

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2**18):
            token_sets = shingle_sets(batch["text"], n_words)
            sampled = [
                tokens[: tokens.searchsorted(max_hash, "right")]
                for tokens in token_sets
            ]
            tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sampled))), np.concatenate(sampled)
            )
            columns = [
                batch["text_id"],
                batch["copies"],
                list(map(len, token_sets)),
                tokens,
            ]
            yield pa.record_batch(columns, ["text_id", "copies", "size", "tokens"])

    schema = "text_id bigint, copies bigint, size bigint, tokens array<bigint>"
    return texts.select("text_id", "copies", "text").mapInArrow(shingle_batches, schema)


def _find_isolated_texts(
    texts: DataFrame, n_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the ``text_id`` and ``size`` of texts with too many unique tokens to match any other.

    This prefilter counts tokens in a single hash range across all texts, which is enough to prune
    most texts. The rest continue to the next stage with their full token sets.
    """
    postings = _token_sets(texts, n_words, _SCREEN_MARGIN * (1 - min_jaccard)).select(
        "text_id", "size", explode("tokens").alias("token")
    )
    return (
        postings.groupBy("token")
        .agg(
            count("*").alias("n"),
            F.min("text_id").alias("text_id"),
            F.min("size").alias("size"),
        )
        .where(col("n") == 1)
        .groupBy("text_id", "size")
        .count()
        .where(~_meets_threshold(col("size") - col("count"), col("size"), min_jaccard))
        .drop("count")
    )


def _find_candidates(
    token_sets: DataFrame, min_jaccard: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate texts with their shared ``tokens``, rarest first, and a grouping key.

    The key is the smallest token whose document frequency is close to that of the last probe. Such
    tokens tend to be shared with near-duplicates, unlike text-specific edits or common boilerplate.
    """
    postings = token_sets.select("text_id", explode("tokens").alias("token"))
    shared_tokens = scratch.table(
        postings.groupBy("token").count().where(col("count") > 1)
    )
    candidates = (
        salted_join(postings, shared_tokens, ["token"], ["text_id"], "inner")
        .repartition("text_id")
        .groupBy("text_id")
        .agg(
            collect_list("token").alias("tokens"), collect_list("count").alias("counts")
        )
        .join(token_sets.drop("tokens"), "text_id")
        .where(
            _meets_threshold(F.size("tokens").cast("bigint"), col("size"), min_jaccard)
        )
    )

    def encode_member(
        tokens: pa.ListScalar, counts: pa.ListScalar, size: int
    ) -> tuple[int, int, bytes]:
        tokens = tokens.values.to_numpy()
        counts = counts.values.to_numpy()
        order = np.lexsort((tokens, counts))
        n_probes = len(tokens) - math.ceil(min_jaccard * size) + 1
        last_probe_count = counts[order[n_probes - 1]]
        key = tokens[
            (counts <= 2 * last_probe_count) & (2 * counts >= last_probe_count)
        ].min()
        return int(key), n_probes, tokens[order].tobytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            encoded = map(
                encode_member,
                batch["tokens"],
                batch["counts"],
                batch["size"].to_pylist(),
            )
            passthrough = batch.select(["text_id", "copies", "size"]).columns
            yield pa.record_batch(
                [*passthrough, *zip(*encoded, strict=True)], _MEMBER_SCHEMA
            )

    return candidates.mapInArrow(encode_batches, from_arrow_schema(_MEMBER_SCHEMA))


class _Group(NamedTuple):
    """A group of texts, with the sorted union of their tokens and a membership bitmap per token."""

    members: TileNodes
    sizes: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    @staticmethod
    def row_of(group: int, members: list[dict]) -> dict:
        token_sets = [np.frombuffer(member["tokens"], np.int64) for member in members]
        union = sorted_distinct(np.concatenate(token_sets))
        bitmaps = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
        for member_idx, tokens in enumerate(token_sets):
            bitmaps[union.searchsorted(tokens), member_idx // 8] |= (
                0x80 >> member_idx % 8
            )
        probes = [
            tokens[: m["n_probes"]]
            for m, tokens in zip(members, token_sets, strict=True)
        ]
        metadata = np.array(
            [(m["text_id"], m["copies"], m["size"]) for m in members], np.int64
        )
        content = (metadata.tobytes(), union.tobytes(), bitmaps.tobytes())
        all_probes = sorted_distinct(np.concatenate(probes))
        return {"group": group, "probes": all_probes, "content": content}

    @classmethod
    def from_content(cls, content: dict) -> _Group:
        nodes, copies, sizes = (
            np.frombuffer(content["members"], np.int64).reshape(-1, 3).T
        )
        union = np.frombuffer(content["union"], np.int64)
        bitmaps = np.frombuffer(content["holders"], np.uint8).reshape(len(union), -1)
        return cls(TileNodes(nodes, copies), sizes, union, bitmaps)

    def holding(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token-by-member indicator matrix for ``token_indices``, in chunks of rows."""
        for start in range(0, len(token_indices), _TOKENS_PER_PRODUCT):
            bits = self.holders[token_indices[start : start + _TOKENS_PER_PRODUCT]]
            yield np.unpackbits(bits, axis=1, count=len(self.sizes))


def _build_groups(
    members: DataFrame, group_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Group members by key into ``_GROUP_SCHEMA`` rows, salting large keys into several groups."""
    load_factor = greatest(count("*") / group_size, F.sum("size") / _TOKENS_PER_GROUP)
    group_counts = scratch.table(
        members.groupBy("key").agg(ceil(load_factor).alias("n_groups"))
    )
    group_id = xxhash64("key", pmod(xxhash64("text_id"), col("n_groups"))).alias(
        "group"
    )
    member = struct("text_id", "copies", "size", "n_probes", "tokens")

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            rows = [_Group.row_of(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, _GROUP_SCHEMA)

    return (
        salted_join(members, group_counts, ["key"], ["text_id"], "inner")
        .groupBy(group_id)
        .agg(collect_list(member).alias("members"))
        .mapInArrow(serialize_groups, from_arrow_schema(_GROUP_SCHEMA))
    )


def _find_links(
    groups: DataFrame, min_jaccard: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return link summaries for each pair of groups that share a probe, including self-pairs."""
    probes = groups.select(explode("probes").alias("token"), "group")
    candidate_pairs = scratch.table(
        probes.toDF("token", "left")
        .join(probes.toDF("token", "right"), "token")
        .where(col("left") <= col("right"))
        .drop("token")
        .distinct()
    )

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            summaries = []
            for row in batch.to_pylist():
                queries, group = map(
                    _Group.from_content, (row["queries"], row["content"])
                )
                is_linked = _link_matrix(queries, group, min_jaccard)
                is_linked = (
                    np.triu(is_linked, 1) if row["left"] == row["right"] else is_linked
                )
                summaries.append(
                    summarize_links(queries.members, group.members, is_linked)
                )
            yield pa.concat_batches(summaries)

    contents = groups.select("group", "content")
    return (
        candidate_pairs.join(contents.toDF("left", "queries"), "left")
        .join(contents.toDF("right", "content"), "right")
        .mapInArrow(compare_groups, LINK_SUMMARY_SCHEMA)
    )


def _link_matrix(queries: _Group, group: _Group, min_jaccard: Fraction) -> np.ndarray:
    """Return a boolean matrix of links between queries (rows) and group members (columns)."""
    _, query_idx, group_idx = np.intersect1d(
        queries.union, group.union, True, return_indices=True
    )
    max_overlap = sum(
        bits.sum(axis=0, dtype=np.int64) for bits in queries.holding(query_idx)
    )
    candidates = np.flatnonzero(
        _meets_threshold(max_overlap, queries.sizes, min_jaccard)
    )
    is_linked = np.zeros((len(queries.sizes), len(group.sizes)), bool)
    if len(candidates):
        overlap = sum(
            (
                query_bits[:, candidates].T.astype(np.float32)
                @ group_bits.astype(np.float32)
            ).astype(np.int64)
            for query_bits, group_bits in zip(
                queries.holding(query_idx), group.holding(group_idx), strict=True
            )
        )
        union_size = queries.sizes[candidates, None] + group.sizes - overlap
        is_linked[candidates] = _meets_threshold(overlap, union_size, min_jaccard)
    return is_linked


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_STEP):
            yield batch.slice(start, _ROWS_PER_STEP)
