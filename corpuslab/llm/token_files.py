"""Read and write compressed token files with random access to individual documents.

Files use the zstandard seekable format, so ``zstd -d`` also decompresses them to a flat array of
ids. Each file contains:

1. one independent frame per document, holding little-endian ids of 2 or 4 bytes;
2. a skippable frame with the ``doc_id`` of each of those frames;
3. the seek table: a skippable frame with each frame's compressed size, decompressed size and
   checksum, followed by a footer.

The ``manifest`` Parquet table lists the files in order. Each task attempt uses unique file names
and readers only open files in the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    is_run_start,
    split_batches,
)
from corpuslab.llm.columns import null_to_empty
from corpuslab.llm.prefix_sums import with_prefix_sum
from corpuslab.llm.scratch import ScratchSpace
from corpuslab.llm.tokens import Encoder, broadcast_encoder
from corpuslab.sources import storage

# Magic numbers and layouts of the zstandard seekable format.
_DOCUMENT_LIST_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_MAX_DOCUMENTS_PER_FILE = 2**18
_READ_BYTES = 2**22

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bucket": pa.int64(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "id_bytes": pa.int32(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    *,
    tokens_per_file: int = 2**27,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    Returns the manifest, where ``start`` is each file's global token offset. ``location`` must not
    already contain a manifest and must be accessible to both Hadoop and PyArrow on every executor.

    Null or empty text is encoded as just ``end_id``, and a document is never split across files.
    Null ids sort first. Rows with duplicate ids are all written, ordered by text hash. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    manifest_path = storage.join(location, "manifest")
    if storage.exists(spark, manifest_path):
        raise FileExistsError(f"{location} already holds token files")
    encoder = broadcast_encoder(spark, tokenizer_file, end_id)
    folder_uri = storage.qualify_uri(spark, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(folder_uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        id_bytes = 2 if encoder.value.largest_id < 2**16 else 4
        encoded = _encode_documents(batches, encoder.value, id_bytes)
        for file_idx, first_doc in enumerate(encoded):
            name = f"tokens-{partition_id:06d}-{file_idx:06d}-{attempt_id}.zst"
            file_system.create_dir(folder)
            with file_system.open_output_stream(
                f"{folder}/{name}", None, _READ_BYTES
            ) as file:
                stats = _write_file(
                    file, itertools.chain([first_doc], encoded), tokens_per_file
                )
            stats |= {"file": name, "bucket": partition_id, "id_bytes": id_bytes}
            yield pa.RecordBatch.from_pylist([stats], _MANIFEST_SCHEMA)

    texts_df = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchSpace(spark) as scratch:
        files_df = scratch.table(
            sorted_df.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        counts_df = files_df.withColumns({"group": lit(0), "amount": col("n_tokens")})
        manifest_df = with_prefix_sum(counts_df, ["file"]).withColumnRenamed(
            "before", "start"
        )
        manifest_df.drop("group", "bucket", "amount", "total").write.parquet(
            manifest_path
        )
    return spark.read.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, location: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``start`` is the document's global token offset. If ``doc_ids`` is given, files are pruned by id
    range and only matching frames are read. Every frame read is verified against its checksum.
    """
    folder_uri = storage.qualify_uri(spark, location)
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def may_contain_requested_ids(entry: dict) -> bool:
        if entry["first_id"] is None:
            return False
        return bool(
            np.any(
                (entry["first_id"] <= requested_ids)
                & (requested_ids <= entry["last_id"])
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = FileSystem.from_uri(folder_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if requested_ids is None or may_contain_requested_ids(entry):
                with file_system.open_input_file(f"{folder}/{entry['file']}") as file:
                    yield from _read_file(file, entry, requested_ids)

    manifest_df = spark.read.parquet(storage.join(location, "manifest"))
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, id_bytes: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.encode(batch["text"])
        ids_per_document = np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1])
        yield from zip(batch["doc_id"].to_pylist(), ids_per_document, strict=True)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _write_file(
    file: pa.NativeFile,
    documents: Iterator[tuple[int | None, np.ndarray]],
    max_tokens: int,
) -> dict:
    """Write documents until the token or document limit is reached, and return file statistics."""
    compressor = zstandard.ZstdCompressor()
    doc_ids, entries, n_tokens = [], [], 0
    for doc_id, ids in documents:
        content = ids.tobytes()
        entries.append(
            (file.write(compressor.compress(content)), len(content), _checksum(content))
        )
        doc_ids.append(doc_id)
        n_tokens += len(ids)
        if n_tokens >= max_tokens or len(doc_ids) == _MAX_DOCUMENTS_PER_FILE:
            break

    doc_list = np.array(
        [(doc_id or 0, doc_id is None) for doc_id in doc_ids], _DOCUMENT_ENTRY
    )
    doc_list_size = file.write(
        _build_skippable_frame(_DOCUMENT_LIST_MAGIC, doc_list.tobytes())
    )
    entries.append((doc_list_size, 0, _checksum(b"")))
    footer = struct.pack(_FOOTER, len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
    file.write(
        _build_skippable_frame(
            _SEEK_TABLE_MAGIC, np.array(entries, _SEEK_ENTRY).tobytes() + footer
        )
    )
    return {
        "first_id": next((doc_id for doc_id in doc_ids if doc_id is not None), None),
        "last_id": doc_ids[-1],
        "n_documents": len(doc_ids),
        "n_tokens": n_tokens,
    }


def _read_seek_table(file: pa.NativeFile, name: str) -> np.ndarray:
    footer_offset = max(file.size() - _FOOTER_BYTES, 0)
    footer = file.read_at(_FOOTER_BYTES, footer_offset).ljust(_FOOTER_BYTES)
    n_frames, _, magic = struct.unpack(_FOOTER, footer)
    table_size = n_frames * _SEEK_ENTRY.itemsize
    if magic != _FOOTER_MAGIC or table_size > footer_offset:
        raise CorruptTokenFile(f"{name} does not end with a seek table")
    seek_table = np.frombuffer(
        file.read_at(table_size, footer_offset - table_size), _SEEK_ENTRY
    )
    if seek_table["compressed"].sum() + _HEADER_BYTES + table_size != footer_offset:
        raise CorruptTokenFile(f"The seek table of {name} does not match its size")
    return seek_table


def _read_file(
    file: pa.NativeFile, entry: dict, requested_ids: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    seek_table = _read_seek_table(file, entry["file"])
    offsets = lengths_to_offsets(seek_table["compressed"])
    starts = (
        entry["start"] + lengths_to_offsets(seek_table["plain"]) // entry["id_bytes"]
    )
    doc_list_frame = file.read_at(offsets[-1] - offsets[-2], offsets[-2])
    documents = np.frombuffer(doc_list_frame, _DOCUMENT_ENTRY, offset=_HEADER_BYTES)
    frames = np.arange(len(documents))
    if requested_ids is not None:
        frames = frames[
            np.isin(documents["doc_id"], requested_ids) & ~documents["is_null"]
        ]
    decompressor = zstandard.ZstdDecompressor()

    def decompress_frame(frame: int, compressed: bytes) -> bytes:
        try:
            content = decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame} of {entry['file']} is damaged"
            ) from error
        if _checksum(content) != seek_table["checksum"][frame]:
            raise CorruptTokenFile(
                f"Frame {frame} of {entry['file']} fails its checksum"
            )
        return content

    # Coalesce adjacent frames into reads of a few megabytes.
    is_read_start = is_run_start(frames - np.arange(len(frames)))
    is_read_start |= is_run_start(starts[frames] * entry["id_bytes"] // _READ_BYTES)
    for run in np.split(frames, np.flatnonzero(is_read_start))[1:]:
        run_offsets = (offsets[run[0] : run[-1] + 2] - offsets[run[0]]).tolist()
        data = file.read_at(run_offsets[-1], offsets[run[0]])
        content = b"".join(
            map(
                decompress_frame,
                run,
                (data[a:b] for a, b in itertools.pairwise(run_offsets)),
            )
        )
        ids = np.frombuffer(content, f"<u{entry['id_bytes']}").astype("<u4")
        lengths = starts[run + 1] - starts[run]
        doc_id = pa.array(documents["doc_id"][run], mask=documents["is_null"][run])
        columns = [
            doc_id,
            starts[run],
            lengths,
            to_binary_array(ids, lengths_to_offsets(lengths)),
        ]
        yield pa.record_batch(columns, _DOCUMENT_SCHEMA)
