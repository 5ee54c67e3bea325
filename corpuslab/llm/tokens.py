"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from corpuslab.llm.batches import to_flat_buffer, configure_arrow_batch_size
from corpuslab.ml.shipping import broadcast_model

# Settings of tokenizers that lowercase text and discard whitespace. These tokenize each word
# independently, so each distinct word only needs to be encoded once.
_WORDWISE_SETTINGS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_MARKER = re.compile(r"<\|\w+\|>")
# Latin letters and optional trailing punctuation; each is one pre-token under the settings above.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}

_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _WordTokenCache(dict):
    """Maps words to token ids on demand, caching a bounded number of short words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if word_match := _PLAIN_WORD.fullmatch(word):
            letters = word_match[1].lower()
            if not letters.isascii():
                letters = (
                    letters.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ids = array("I", [token.id for token in self._merge(letters)]).tobytes()
            ids += self[word_match[2]]
        else:
            ids = _encode_text(self._tokenizer, word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts without truncation or padding and appends ``end_id`` to each."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        settings = json.loads(definition)
        self._is_wordwise = all(
            settings[name] == expected for name, expected in _WORDWISE_SETTINGS.items()
        ) and all(
            _MARKER.fullmatch(token["content"]) for token in settings["added_tokens"]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> _WordTokenCache:
        return _WordTokenCache(self._tokenizer)

    @cached_property
    def largest_id(self) -> int:
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and each text's offsets."""
        if self._is_wordwise:
            word_lists = pc.ascii_split_whitespace(texts)
            words = word_lists.flatten().dictionary_encode()
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
            encoded_words = pa.array(
                list(map(self._word_ids.__getitem__, distinct_words)), pa.large_binary()
            )
            data, offsets = to_flat_buffer(encoded_words.take(words.indices))
            offsets = offsets[word_lists.offsets.to_numpy()]
        else:
            encoded_texts = [
                _encode_text(self._tokenizer, text) for text in texts.to_pylist()
            ]
            data, offsets = to_flat_buffer(pa.array(encoded_texts, pa.large_binary()))
        ids, offsets = data.view(np.uint32), offsets // 4
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder so that executors do not need a copy of the tokenizer file."""
    configure_arrow_batch_size(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return broadcast_model(spark, Encoder(definition, end_id))
