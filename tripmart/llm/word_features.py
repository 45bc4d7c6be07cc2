"""Split texts into words (lowercased runs of letters) and hash each word and its stems."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import (
    distinct,
    hash_spans,
    encode_letters,
    lengths_to_offsets,
    find_true_runs,
)
from tripmart.llm.workers import iter_text_chunks

STEM_LENGTHS = (4, 5, 6, 7)
NO_FEATURE = 0

# Matches a non-letter ASCII character, or an ideographic space, comma or full stop, in UTF-8.
_WORD_BOUNDARY = re.compile(rb"[^A-Za-z\x80-\xFF]|\xE3\x80[\x80-\x82]")


class Words:
    """Word positions and hashed features for a batch of texts.

    ``starts``, ``ends`` and ``text_offsets`` are in code points. ``features`` has one column per
    distinct word, holding the word hash followed by its stem hashes. ``kinds`` maps each word
    occurrence to its column, and ``offsets`` holds the index of each text's first word.
    """

    def __init__(self, texts: pa.Array) -> None:
        codes, self.text_offsets = encode_letters(texts)
        self.starts, self.ends = find_true_runs(codes != 0, self.text_offsets)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        word_hashes, self.kinds = distinct(hash_spans(codes, self.starts, self.ends))

        occurrence_indices = np.empty(len(word_hashes), np.int64)
        occurrence_indices[self.kinds] = np.arange(len(self.kinds))
        starts = self.starts[occurrence_indices]
        lengths = self.ends[occurrence_indices] - self.starts[occurrence_indices]
        has_feature = np.array([0, *STEM_LENGTHS])[:, None] <= lengths
        stem_indices, word_indices = np.nonzero(has_feature[1:])
        stem_hashes = hash_spans(
            codes,
            starts[word_indices],
            starts[word_indices] + np.take(STEM_LENGTHS, stem_indices),
        )
        # The lowest bit distinguishes whole words (1) from stems (0).
        self.features = np.full(has_feature.shape, NO_FEATURE, np.uint64)
        self.features[has_feature] = np.concatenate([word_hashes | 1, stem_hashes << 1])


def iter_word_chunks(texts: pa.Array) -> Iterator[Words]:
    """Yield ``Words`` for one slice of texts, chunking long texts at word boundaries."""
    return map(Words, iter_text_chunks(texts, _WORD_BOUNDARY))


class CompactWords(NamedTuple):
    """Like ``Words``, for texts of any length. Omits positions to use only four bytes per word."""

    features: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CompactWords:
        features = []
        column_indices = []
        word_counts = 0
        n_columns = 0
        for words in iter_word_chunks(texts):
            features.append(words.features)
            column_indices.append(words.kinds + n_columns)
            word_counts = word_counts + np.diff(words.offsets)
            n_columns = n_columns + words.features.shape[1]
        all_features = np.concatenate(features, axis=1)
        word_hashes, inverse = distinct(all_features[0])
        unique_features = np.empty((len(all_features), len(word_hashes)), np.uint64)
        unique_features[:, inverse] = all_features
        return cls(
            unique_features,
            inverse[np.concatenate(column_indices)],
            lengths_to_offsets(word_counts),
        )
