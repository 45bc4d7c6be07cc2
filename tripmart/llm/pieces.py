"""SentencePiece encoding and decoding of a corpus, verified against the ``sentencepiece`` library.

``piece_model`` processes the Arrow batches. With ``verify``, the library also encodes every batch
of newly merged spans and decodes every batch of ids, and any mismatched id or character fails the
job. Spans are verified only on a cache miss, since checking every occurrence would triple the cost.
Span boundaries depend only on the vocabulary; ``audit_pieces`` incurs the full cost to compare
whole texts, and is worth running once for each new model.

Encoding and decoding are both column expressions, so nothing is shuffled or materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import (
    bounded_slices,
    list_array,
    lengths_to_offsets,
    sum_segments,
)
from tripmart.llm.piece_model import IDENTITY_NORMALIZER_SPEC, PieceModel
from tripmart.llm.text import null_to_empty
from tripmart.llm.workers import get_or_build, ship_library, text_slices

_IDS_PER_BATCH = 2**19


class PieceMismatchError(RuntimeError):
    """Raised when encoded or decoded output differs from the ``sentencepiece`` library's."""


class CheckedPieceModel(PieceModel):
    """A ``PieceModel`` that verifies encoded spans and decoded texts against ``sentencepiece``."""

    def __init__(self, model_proto: bytes) -> None:
        super().__init__(model_proto)
        self._for_texts = SentencePieceProcessor(model_proto=model_proto)
        self._for_stretches = SentencePieceProcessor(
            model_proto=model_proto + IDENTITY_NORMALIZER_SPEC
        )

    def encode_stretches(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = super().encode_stretches(spans)
        expected = self._for_stretches.encode(
            spans.to_numpy(False).tolist(), num_threads=1
        )
        _require_equal(list_array(ids, lengths_to_offsets(counts)), expected, "encodes")
        return ids, counts

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if len(ids) > _IDS_PER_BATCH:
            # The library uses over 100 bytes per id, so verify long rows in chunks.
            for chunk in np.array_split(ids, len(ids) // _IDS_PER_BATCH + 1):
                self.decode(chunk, np.array([0, len(chunk)]))
            return super().decode(ids, offsets)
        texts = super().decode(ids, offsets)
        rows = np.split(ids, offsets[1:-1])
        expected = [self._for_texts.decode(row.tolist()) or "" for row in rows]
        _require_equal(texts, expected, "decodes")
        return texts

    def agrees(self, texts: pa.Array) -> pa.Array:
        """Return whether each text's ids match the library's encoding of the full text."""
        ids, offsets = self.encode(texts)
        expected = map(self._for_texts.encode, texts.to_pylist())
        return pa.array(
            map(np.array_equal, np.split(ids, offsets[1:-1]), expected), pa.bool_()
        )


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model, broadcast so that executors do not need access to the model file."""

    serialized: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> PieceVocabulary:
        """Load and broadcast a model. Raises ``ValueError`` if ``PieceModel`` rejects it."""
        model_proto = Path(path).read_bytes()
        PieceModel(model_proto)
        ship_library(spark)
        return cls(spark.sparkContext.broadcast(model_proto))

    @property
    def surfaces(self) -> pa.Array:
        """The decoded bytes of each token id."""
        return self._model().surfaces

    @property
    def splits_words(self) -> bool:
        """True if no piece crosses the boundary between a word and the following space."""
        return self._model().splits_words

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode one slice of valid texts, returning flattened token ids and per-text offsets."""
        return self._model().encode(texts)

    def ids_of(self, text: Column | str, verify: bool = True) -> Column:
        """Encode a text column to token ids, without BOS or EOS tokens.

        Null or empty text yields an empty array. Invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def encode(texts: pa.Array) -> pa.Array:
            model = self._model(verify)
            encoded = (
                list_array(*model.encode(texts[rows])) for rows in text_slices(texts)
            )
            return pa.concat_arrays(list(encoded))

        return arrow_udf(encode, "array<int>")(make_valid_utf8(null_to_empty(text)))

    def text_of(self, ids: Column | str, verify: bool = True) -> Column:
        """Decode token ids to text; null if the array is null or has a null or out-of-range id.

        Control ids produce no text. Encoding and decoding round-trips any text that does not
        contain U+2581, the SentencePiece space marker.
        """

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            model = self._model(verify)
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            is_invalid_id = (flat_ids < 0) | (flat_ids >= len(model.surfaces))
            texts = model.decode(np.where(is_invalid_id, 0, flat_ids), offsets)
            is_valid_row = pc.and_(
                id_lists.is_valid(), sum_segments(is_invalid_id, offsets) == 0
            )
            return pc.if_else(is_valid_row, texts, None)

        def decode(id_lists: pa.Array) -> pa.Array:
            slices = bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            )
            return pa.concat_arrays([decode_slice(id_lists[rows]) for rows in slices])

        return arrow_udf(decode, "string")(ids)

    def agrees_on(self, text: Column | str) -> Column:
        """Return whether ``ids_of`` matches the library's encoding of the full text."""

        def compare(texts: pa.Array) -> pa.Array:
            model = self._model(verify=True)
            return pa.concat_arrays(
                [model.agrees(texts[rows]) for rows in text_slices(texts)]
            )

        return arrow_udf(compare, "boolean")(make_valid_utf8(null_to_empty(text)))

    def _model(self, verify: bool = False) -> PieceModel:
        return get_or_build(
            self.serialized, CheckedPieceModel if verify else PieceModel
        )


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, verify: bool = True
) -> DataFrame:
    """Encode each document with ``PieceVocabulary.ids_of``, returning ``doc_id`` and ``ids``."""
    return docs.select("doc_id", vocabulary.ids_of("text", verify).alias("ids"))


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, verify: bool = True
) -> DataFrame:
    """Decode rows with ``PieceVocabulary.text_of``, returning ``doc_id``, ``ids`` and ``text``."""
    return df.select("doc_id", "ids", vocabulary.text_of("ids", verify).alias("text"))


def audit_pieces(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Compare full-text encodings with the library's, returning ``doc_id`` and ``agrees``."""
    return docs.select("doc_id", vocabulary.agrees_on("text").alias("agrees"))


def _require_equal(actual: pa.Array, expected_values: list, operation: str) -> None:
    expected = pa.array(expected_values, actual.type)
    if not actual.equals(expected):
        row = next(row for row in range(len(actual)) if actual[row] != expected[row])
        raise PieceMismatchError(
            f"sentencepiece {operation} a row as {expected[row].as_py()!s:.200}, "
            f"not as {actual[row].as_py()!s:.200}"
        )
