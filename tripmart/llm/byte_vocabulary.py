"""Wrapper for a byte-level BPE tokenizer from ``tokenizers`` that exposes each token's bytes."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmart.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from tripmart.llm.tokenizing import ID_TYPE, WordCache
from tripmart.llm.workers import get_or_build, ship_library

# Bytes that a byte-level vocabulary maps to the character with the same code point.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MAX_WHITESPACE_CODE_POINT = 0x3000
_WORDS_PER_CALL = 64
_WORD_CACHE_SIZE = 1_000_000


@dataclass(frozen=True)
class ByteVocabulary:
    """A broadcast tokenizer that executors can use without access to the tokenizer file.

    Like SentencePiece, it prepends a space to each text. Special token strings in the input are
    encoded as plain text, and no special tokens are added.
    """

    definition: Broadcast
    splits_words = True

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> ByteVocabulary:
        """Load and broadcast a tokenizer; raise ``ValueError`` unless it is plain byte-level."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_plain or config["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError(f"{path} has added tokens that may span words")
        ship_library(spark)
        return cls(spark.sparkContext.broadcast(definition))

    @property
    def surfaces(self) -> pa.Array:
        """The raw bytes of each token, indexed by token ID."""
        return get_or_build(self.definition, _CachingWordEncoder).surfaces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of valid texts into a flat array of token IDs and per-text offsets."""
        return get_or_build(self.definition, _CachingWordEncoder).encode(
            add_prefix_space(texts)
        )


def add_prefix_space(texts: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, " ")


class _CachingWordEncoder:
    """An encoder that caches the token IDs of recently seen words.

    The byte-level pre-tokenizer always splits before a space that follows a non-whitespace
    character. Words between these boundaries therefore get the same token IDs regardless of the
    order in which they are concatenated.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
        char_to_byte = {256 + i: byte for i, byte in enumerate(non_printable)}
        special = self._tokenizer.get_added_tokens_decoder()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.surfaces = pa.array(
            (
                token.encode()
                if i in special
                else token.translate(char_to_byte).encode("latin-1")
            )
            for i, token in enumerate(tokens)
        )
        self._sizes = pc.binary_length(self.surfaces).to_numpy()
        self._cache = WordCache(_WORD_CACHE_SIZE, len(self.surfaces))

        # Lookup table of possible whitespace, indexed by a character's last two UTF-8 bytes.
        self._is_blank = np.zeros((256, 256), bool)
        for char in filter(
            str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
        ):
            self._is_blank[(slice(None), *char.encode())[-2:]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[is_boundary] = ~self._follows_blank(
            data, np.flatnonzero(is_boundary)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        ids_by_word = self._cache.look_up(words.dictionary, self._encode_words)
        ids, offsets = flatten_bytes(ids_by_word.take(words.indices))
        return (
            ids.view(np.int32),
            offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _follows_blank(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._is_blank[
            tuple(data.take(positions - lag, mode="clip") for lag in (2, 1))
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in concatenated batches, returning token IDs and per-word token counts.

        Only the last word of a text can end in whitespace, and such a word must end its batch.
        """
        if not len(words):
            return np.empty(0, ID_TYPE), np.empty(0, np.int64)
        data, offsets = flatten_bytes(words)
        is_batch_boundary = self._follows_blank(data, offsets)
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
        batches = (
            binary_array(data, offsets[is_batch_boundary]).view(pa.string()).to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        encoded = (
            encode([batch], add_special_tokens=False)[0].ids for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets)
        )
