"""Tokenize text using a vocabulary file from the ``tokenizers`` library.

Token IDs are stored in Spark binary columns as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(value, "<u4")`` reads without a copy.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmart.llm.arrays import binary_array, flatten_bytes, mix64, lengths_to_offsets
from tripmart.llm.workers import (
    WHITE_SPACE,
    get_or_build,
    iter_text_chunks,
    ship_library,
    text_slices,
)

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 2_500_000
_KEY_BYTES = 24
_IDS_PER_WORD = 13
_WORDS_PER_CALL = 64
_SEPARATOR = "\x01"
_SPACING_PROBE = (
    " It's  a test,\tof 12\n\nsmall \u0301words .\r\n\x0b(Éh\x0cbien) in the end "
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-text ID. Executors don't need the file."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path, end_id: int) -> Vocabulary:
        ship_library(spark)
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(
        self, texts: pa.Array, ended: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets, treating nulls as empty.

        If ``ended`` is true, the end-of-text ID follows each text. No other special token is added.
        """
        encoder, texts = get_or_build(self.definition, Encoder), texts.fill_null("")
        encoded_slices = [
            encoder.encode(texts[row_slice]) for row_slice in text_slices(texts)
        ]
        token_ids, lengths = (
            np.concatenate(arrays) for arrays in zip(*encoded_slices, strict=True)
        )
        if ended:
            return np.insert(
                token_ids, np.cumsum(lengths), self.end_id
            ), lengths_to_offsets(lengths + 1)
        return token_ids, lengths_to_offsets(lengths)


class Encoder:
    """Tokenizer wrapper that caches token IDs per word when the tokenizer ignores whitespace."""

    def __init__(
        self, tokenizer_json: str, cached_words: int = _WORD_CACHE_SIZE
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(cached_words, max(self._tokenizer.get_vocab().values()))
        self.by_word = self._ignores_spacing()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count of each text."""
        if not self.by_word:
            return self._encode_each(texts.to_pylist())
        token_ids, lengths = zip(
            *map(self._encode_by_word, iter_text_chunks(texts, WHITE_SPACE)),
            strict=True,
        )
        return np.concatenate(token_ids), sum(lengths)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._cache.look_up(dict_encoded.dictionary, self._encode_words)
        data, offsets = flatten_bytes(ids_by_word.take(dict_encoded.indices))
        word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        return data.view(ID_TYPE), np.diff(offsets[word_offsets]) // ID_TYPE.itemsize

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = " ".join([_SPACING_PROBE, *(token.content for token in added_tokens)])
        return self._ids(probe) == list(
            chain.from_iterable(map(self._ids, probe.split()))
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches by joining them with a rare separator and splitting on its ID."""
        texts = words.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        separator_ids = self._ids(_SEPARATOR)
        split_id = separator_ids[0] if len(separator_ids) == 1 else -1
        for start in range(0, len(texts), _WORDS_PER_CALL):
            token_ids += self._ids(
                f" {_SEPARATOR} ".join([*texts[start : start + _WORDS_PER_CALL], ""])
            )
        joined_ids = np.array(token_ids, ID_TYPE)
        split_indices = np.flatnonzero(joined_ids == split_id)
        if len(split_indices) != len(texts):
            return self._encode_each(texts)
        return (
            np.delete(joined_ids, split_indices),
            np.diff(split_indices, prepend=-1) - 1,
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        token_ids = [np.array(self._ids(text), ID_TYPE) for text in texts]
        return np.concatenate(token_ids), np.array(list(map(len, token_ids)))


class WordCache:
    """Fixed-size, direct-mapped cache from words to token IDs.

    Each word hashes to one slot and evicts the previous entry. Slots store the full word as the
    key, so hash collisions cannot cause false hits. Unusually long words are not cached.
    """

    def __init__(self, n_slots: int, max_token_id: int) -> None:
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_slots, _IDS_PER_WORD), np.min_scalar_type(max_token_id))
        self._sizes = np.zeros(n_slots, np.uint8)

    def look_up(
        self,
        words: pa.Array,
        encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return token IDs for distinct words; ``encode_fn`` gives IDs and lengths for misses."""
        # Cached words never end in a space, so space-padded keys stay unique.
        padded, offsets = flatten_bytes(pc.ascii_rpad(words, _KEY_BYTES))
        shape = (max(len(padded) - _KEY_BYTES + 1, 0), _KEY_BYTES // 8)
        keys = np.ndarray(shape, np.uint64, padded, strides=(1, 8))[offsets[:-1]]
        is_cacheable = pc.binary_length(words).to_numpy() < _KEY_BYTES
        is_cacheable &= ~pc.ends_with(words, " ").to_numpy(zero_copy_only=False)
        slots = reduce(lambda acc, lane: mix64(acc ^ lane), keys.T, 0) % len(
            self._sizes
        )
        is_hit = is_cacheable & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached_ids = self._stored(slots[hits])
        token_ids, lengths = encode_fn(words.take(misses))
        self._store(
            slots[misses], keys[misses], token_ids, lengths, is_cacheable[misses]
        )

        inverse = np.empty(len(words), np.int64)
        inverse[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays(
            [cached_ids, binary_array(token_ids, lengths_to_offsets(lengths))]
        ).take(inverse)

    def _stored(self, slots: np.ndarray) -> pa.Array:
        lengths = self._sizes[slots]
        return binary_array(
            self._ids[slots][_valid_id_mask(lengths)].astype(ID_TYPE),
            lengths_to_offsets(lengths),
        )

    def _store(
        self,
        slots: np.ndarray,
        keys: np.ndarray,
        token_ids: np.ndarray,
        lengths: np.ndarray,
        is_cacheable: np.ndarray,
    ) -> None:
        """Cache eligible words. If several collide on a slot, only the first is considered."""
        should_store = np.zeros(len(slots), bool)
        should_store[np.unique(slots, return_index=True)[1]] = True
        should_store &= is_cacheable & (lengths <= _IDS_PER_WORD)
        rows = np.zeros((should_store.sum(), _IDS_PER_WORD), self._ids.dtype)
        rows[_valid_id_mask(lengths[should_store])] = token_ids[
            np.repeat(should_store, lengths)
        ]
        targets = slots[should_store]
        self._keys[targets], self._ids[targets], self._sizes[targets] = (
            keys[should_store],
            rows,
            lengths[should_store],
        )


def _valid_id_mask(lengths: np.ndarray) -> np.ndarray:
    return np.arange(_IDS_PER_WORD) < lengths[:, None]
