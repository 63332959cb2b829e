"""Batch tokenization using a Hugging Face ``tokenizers`` definition file."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coembed.llm.arrays import from_bytes, to_bytes
from coembed.llm.words import Words

# Token ids are packed into a binary column as contiguous little-endian uint32 values.
ID_TYPE = np.dtype("<u4")
# Maximum cached words per worker, at about 150 bytes each. Uncached words are re-encoded.
WORD_CACHE_SIZE = 1_000_000

# Serialized preprocessing config of lowercasing tokenizers that use end-of-word markers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters, which are already normalized and stable across Unicode versions.
PLAIN_WORD = "[!-~\xa1-į]+"


class Encoder:
    """Encodes texts to exactly the tokenizer's ids, without adding special tokens.

    If the tokenizer discards whitespace, a text can be encoded word by word. Each distinct word is
    then encoded once and cached, which is many times faster on natural-language text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = (
            _WordIdCache(self._tokenizer)
            if _supports_word_cache(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text as a binary column."""
        if self._words is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [_pack_ids(encoding.ids) for encoding in encodings], pa.large_binary()
            )
        words = Words(texts)
        indices, dictionary = words.encoded
        packed_ids = map(
            self._words.__getitem__, dictionary.to_numpy(zero_copy_only=False)
        )
        ids, offsets = to_bytes(
            pa.array(list(packed_ids), pa.large_binary()).take(indices)
        )
        return from_bytes(ids, offsets[words.first])


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], Encoder]:
    """Return a getter for the per-worker encoder. Executors do not need access to the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class _WordIdCache(dict[bytes, bytes]):
    """Lazily populated cache of packed token ids, keyed by word plus one trailing space."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        negative_lookaheads = "".join(
            f"(?!.*{regex.escape(content)})" for content in added_tokens
        )
        self._is_plain = regex.compile(negative_lookaheads + PLAIN_WORD).fullmatch
        self._split = regex.compile(WORD_PATTERN).findall
        # Byte-level vocabularies map space and non-printable bytes to code points from U+0100 up.
        remapped_bytes = (
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        )
        self._shown = {byte: 0x100 + index for index, byte in enumerate(remapped_bytes)}

    def __missing__(self, key: bytes) -> bytes:
        word = key[:-1].decode()
        if not self._is_plain(word):
            ids = _pack_ids(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif (pre_tokens := self._split(word.lower())) != [word]:
            ids = b"".join([self[f"{pre_token} ".encode()] for pre_token in pre_tokens])
        else:
            byte_level_word = (
                word
                if word.isascii()
                else key[:-1].decode("latin-1").translate(self._shown)
            )
            ids = _pack_ids([token.id for token in self._merge(byte_level_word)])
        if len(self) < WORD_CACHE_SIZE:
            self[key] = ids
        return ids


def _supports_word_cache(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and not any(
            token["normalized"] or regex.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
