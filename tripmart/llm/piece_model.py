"""Vectorized encoder and decoder for SentencePiece BPE models.

A text starts as one symbol per character. Every adjacent pair that forms a piece goes into a
priority queue, ordered by highest score and then by leftmost position. The top pair is merged and
the pairs that the new symbol forms with its neighbours are enqueued, until the queue is empty.

A merge cannot cross the boundary between two characters that are never adjacent in any piece. Texts
are split at these boundaries into spans ("stretches"), mostly words, and recent spans are cached.

A model may also require preprocessing. The ``sentencepiece`` normalizer applies its character map
and removes extra whitespace. User-defined pieces are then extracted by leftmost-longest match, and
BPE runs only on the text between them.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections import defaultdict
from functools import cached_property
from itertools import groupby, pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from tripmart.llm.tokenizing import ID_TYPE, WordCache
from tripmart.llm.workers import iter_text_chunks, text_slices

SPACE = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 1, 2, 3, 4, 6
_BPE = 2
# Append to a serialized model to disable its character map, dummy prefix and whitespace removal.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

# Length buckets for vectorized merging; longer spans are merged individually with a heap.
_WIDTHS = (1, 4, 6, 8, 10, 12, 16, 24, 48, 128)
_MAX_CACHED_SPANS = 1_000_000
_NO_MERGE_RANK = np.iinfo(np.int32).max
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A SentencePiece BPE model parsed from the bytes of a ``.model`` file.

    Raises ``ValueError`` if the model is not BPE, has unused pieces, denormalizes decoded text,
    or does not encode spaces as a word prefix marker.
    """

    def __init__(self, model_proto: bytes) -> None:
        model = _fields(model_proto)
        trainer, normalizer = (
            _fields(b"".join(model[spec])) for spec in (_TRAINER, _NORMALIZER)
        )
        entries = [_fields(entry) for entry in model[_PIECES]]
        self._kinds = np.array(
            [_get_last_field_value(entry, _KIND, _NORMAL) for entry in entries], np.int8
        )
        if _get_last_field_value(trainer, _MODEL_TYPE, 1) != _BPE:
            raise ValueError("This vocabulary is not of the merging (BPE) kind")
        if (
            not _get_last_field_value(normalizer, _ESCAPE_SPACES, True)
            or _get_last_field_value(trainer, _SPACE_AS_SUFFIX, False)
            or _get_last_field_value(
                _fields(b"".join(model[_DENORMALIZER])), _CHARACTER_MAP, b""
            )
            or not np.isin(
                self._kinds, (_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE)
            ).all()
        ):
            raise ValueError("This vocabulary needs rules besides merging")

        pieces = [
            _get_last_field_value(entry, _TEXT, b"").decode() for entry in entries
        ]
        piece_ids = {
            pieces[n]: n for n in np.flatnonzero(self._kinds == _NORMAL).tolist()
        }
        scores = [
            struct.unpack("<f", _get_last_field_value(entry, _SCORE, bytes(4)))[0]
            for entry in entries
        ]
        self._unknown = int(np.argmax(self._kinds == _UNKNOWN))
        self._merges = MergeTable(piece_ids, np.array(scores), self._unknown)
        user_defined = {
            pieces[n]: n for n in np.flatnonzero(self._kinds == _USER_DEFINED).tolist()
        }
        self._trims = bool(
            _get_last_field_value(normalizer, _REMOVE_EXTRA_SPACES, True)
        )
        has_rules = (
            user_defined
            or self._trims
            or _get_last_field_value(normalizer, _CHARACTER_MAP, b"")
        )
        self._rules = _Normalizer(model_proto, user_defined) if has_rules else None
        self.splits_words = not has_rules and not any(
            SPACE in p.lstrip(SPACE) for p in piece_ids
        )
        self._space = piece_ids[SPACE]
        self._cache = WordCache(_MAX_CACHED_SPANS, len(pieces))
        self._adds_space = bool(_get_last_field_value(normalizer, _DUMMY_PREFIX, True))
        self._byte_ids = None
        if _get_last_field_value(trainer, _BYTE_FALLBACK, False):
            self._byte_ids = np.array(
                [pieces.index(f"<0x{n:02X}>") for n in range(256)], np.int32
            )
        self._opens_word = np.isin(self._kinds, (_NORMAL, _USER_DEFINED))
        self._opens_word &= [piece.startswith(SPACE) for piece in pieces]
        unknown = _get_last_field_value(trainer, _UNKNOWN_SURFACE, " ⁇ ".encode())
        self.surfaces = pa.array(
            map(_decode_piece, pieces, self._kinds, repeat(unknown))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid texts, returning flattened token ids and per-text offsets."""
        if not self._rules:
            return self._merged(texts, b" " * self._adds_space)
        segments, next_ids, text_offsets = self._rules.apply(texts)
        encoded = [self._merged(segments[rows], b"") for rows in text_slices(segments)]
        ids = np.concatenate([ids for ids, _ in encoded])
        counts = np.concatenate([np.diff(offsets) for _, offsets in encoded])
        has_next = next_ids >= 0
        ids = np.insert(ids, np.cumsum(counts)[has_next], next_ids[has_next])
        return ids, lengths_to_offsets(counts + has_next)[text_offsets]

    def _merged(self, texts: pa.Array, prefix: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Encode without preprocessing, prepending ``prefix`` to each non-empty text."""
        encoded = []
        counts = np.zeros(len(texts), np.int64)
        carryover = prefix
        chunks = list(iter_text_chunks(texts))
        for chunk_index, chunk in enumerate(chunks):
            prefixed = pc.binary_replace_slice(chunk, 0, 0, carryover)
            data, text_offsets = flatten_bytes(
                pc.if_else(pc.equal(chunk, ""), "", prefixed)
            )
            bounds = self._stretch_offsets(data, text_offsets)
            if chunk_index < len(chunks) - 1:
                bounds = bounds[:-1]
                carryover, text_offsets[-1] = data[bounds[-1] :].tobytes(), bounds[-1]
            spans = binary_array(data, bounds).view(pa.string()).dictionary_encode()
            distinct_ids = self._cache.look_up(spans.dictionary, self.encode_stretches)
            ids, offsets = flatten_bytes(distinct_ids.take(spans.indices))
            encoded.append(ids.view(np.int32))
            counts += (
                np.diff(offsets[np.searchsorted(bounds, text_offsets)])
                // ID_TYPE.itemsize
            )
        ids = np.concatenate(encoded)
        offsets = lengths_to_offsets(counts)
        return (
            (ids, offsets)
            if self._byte_ids is not None
            else self._fuse_unknown(ids, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode rows of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        if self._trims:
            ids, offsets = self._without_leading_spaces(ids, offsets)
        non_control = np.flatnonzero(self._kinds[ids] != _CONTROL)
        starts = np.append(non_control, len(ids))[
            np.searchsorted(non_control, offsets[:-1])
        ]
        has_prefix = np.append(self._opens_word[ids], False)[starts] & (
            starts < offsets[1:]
        )

        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        decoded = binary_array(data, byte_offsets[offsets])
        # Concatenation is only unsafe if a control piece separates two bytes, which must not combine.
        if (self._kinds[ids[non_control[1:][np.diff(non_control) > 1]]] == _BYTE).any():
            decoded = self._decode_runs(ids, offsets)
        try:
            texts = decoded.cast(pa.string())
        except pa.ArrowInvalid:
            texts = self._decode_runs(ids, offsets)
        has_prefix &= self._adds_space or self._trims
        return pc.if_else(has_prefix, pc.utf8_slice_codeunits(texts, 1), texts)

    def encode_stretches(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode spans, returning flattened token ids and per-span token counts."""
        data, byte_offsets = flatten_bytes(spans)
        offsets = lengths_to_offsets(pc.utf8_length(spans).to_numpy())
        ids, counts = self._merges.apply(_code_points(data), offsets)
        if self._byte_ids is not None:
            # An out-of-vocabulary character always forms its own span.
            is_unknown = ids[lengths_to_offsets(counts)[:-1]] == self._unknown
            lengths = np.diff(byte_offsets)
            ids = np.repeat(ids, np.repeat(np.where(is_unknown, lengths, 1), counts))
            ids[ids == self._unknown] = self._byte_ids[
                data[np.repeat(is_unknown, lengths)]
            ]
            counts = np.where(is_unknown, lengths, counts)
        return ids.astype(ID_TYPE), counts

    def _stretch_offsets(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.append(data & 0xC0 != 0x80, True)
        is_boundary[is_boundary] = self._merges.cuts(_code_points(data))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _fuse_unknown(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]

    def _without_leading_spaces(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Strip leading control pieces and standalone spaces from each row."""
        content_counts = lengths_to_offsets(
            (self._kinds[ids] != _CONTROL) & (ids != self._space)
        )
        keep_mask = content_counts[1:] > np.repeat(
            content_counts[offsets[:-1]], np.diff(offsets)
        )
        return ids[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _decode_runs(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        surfaces, texts = self.surfaces.to_pylist(), []
        for start, end in pairwise(offsets):
            runs = groupby(ids[start:end].tolist(), self._kinds.__getitem__)
            run_bytes = (b"".join(surfaces[n] for n in run) for _, run in runs)
            text = "".join(run.decode(errors="surrogateescape") for run in run_bytes)
            texts.append(_INVALID_UTF8_BYTE.sub("�", text))
        return pa.array(texts, pa.string())


class _Normalizer:
    """Normalizes text and splits it on user-defined pieces before BPE merging."""

    def __init__(self, model_proto: bytes, user_defined: dict[str, int]) -> None:
        self._normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        self._reserved = user_defined
        longest_first = map(re.escape, sorted(user_defined, key=len, reverse=True))
        self._split = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return segments to merge, the user-defined id after each (or -1), and text offsets."""
        segments, next_ids, offsets = [], [], [0]
        for text in texts.to_pylist():
            parts = self._split(self._normalize(text))
            segments += parts[::2]
            next_ids += [*map(self._reserved.get, parts[1::2]), -1]
            offsets.append(len(segments))
        return (
            pa.array(segments, pa.string()),
            np.array(next_ids, np.int32),
            np.array(offsets),
        )


class MergeTable:
    """Lookup table from pairs of adjacent symbols to their merged piece and merge rank.

    Symbols are the ids in ``pieces``. Out-of-vocabulary characters map to ``unknown_id``.
    """

    def __init__(
        self, pieces: dict[str, int], scores: np.ndarray, unknown_id: int
    ) -> None:
        alphabet = {
            piece: n for n, piece in enumerate((p for p in pieces if len(p) == 1), 1)
        }
        if not alphabet.keys() >= set("".join([*pieces, SPACE])):
            raise ValueError(
                "A piece of this vocabulary holds a character that is no piece"
            )
        self._size, self._inert = len(scores), unknown_id
        # Map each code point to its alphabet index (0 if unknown), and each index to its symbol.
        self._places = np.zeros(ord(max(alphabet)) + 2, np.int32)
        self._places[list(map(ord, [*alphabet, " "]))] = [
            *alphabet.values(),
            alphabet[SPACE],
        ]
        self._symbols = np.array([unknown_id, *map(pieces.get, alphabet)], np.int32)
        self._joins = np.zeros((len(alphabet) + 1,) * 2, bool)
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._joins[alphabet[left], alphabet[right]] = True
        pair_to_id = {
            pieces[piece[:split]] * self._size + pieces[piece[split:]]: n
            for piece, n in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs = pd.Index(list(pair_to_id), np.int64)
        # Both arrays end with a sentinel entry, since looking up a missing pair returns index -1.
        self._merged = np.array([*pair_to_id.values(), unknown_id], np.int32)
        self._turns = np.unique(-scores, return_inverse=True)[1].astype(np.int32)[
            self._merged
        ]
        self._turns[-1] = _NO_MERGE_RANK

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self._pairs, zip(self._turns.tolist(), self._merged.tolist())))

    def cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Flag the boundaries no piece can cross, before each character and after the last."""
        indices = self._places.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joins.take(
            indices[:-1] * np.int64(len(self._joins)) + indices[1:]
        )
        return is_boundary

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to each span, returning the resulting symbols and per-span counts."""
        symbols = self._symbols[self._places.take(code_points, mode="clip")]
        lengths, merged = np.diff(offsets), symbols.copy()
        for prev_width, width in pairwise(_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(bucket):
                positions = concat_ranges(offsets[bucket], lengths[bucket])
                merged[positions] = self._side_by_side(
                    symbols[positions], lengths[bucket], width
                )
        for span_index in np.flatnonzero(lengths > _WIDTHS[-1]):
            span = slice(offsets[span_index], offsets[span_index + 1])
            merged[span] = self._by_heap(symbols[span].tolist())
        return merged[merged >= 0], sum_segments(merged >= 0, offsets)

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _side_by_side(
        self, input_ids: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of short spans, applying each span's lowest-ranked merge per iteration.

        The merged symbol replaces the left symbol of the pair, and the right one is set to -1.
        """
        stride = width + 2
        positions = concat_ranges(np.arange(len(lengths)) * stride + 1, lengths)
        symbols = np.full(len(lengths) * stride, self._inert, np.int32)
        symbols[positions] = input_ids
        prev_pos = np.arange(-1, len(symbols) - 1)
        next_pos = np.arange(1, len(symbols) + 1)
        ranks = np.full(len(symbols), _NO_MERGE_RANK, np.int32)
        merged_ids = np.empty_like(symbols)

        def update_candidates(left: np.ndarray) -> None:
            pairs = self._pairs.get_indexer(
                self._keys(symbols[left], symbols[next_pos[left]])
            )
            ranks[left], merged_ids[left] = self._turns[pairs], self._merged[pairs]

        update_candidates(positions)
        active_rows = np.arange(len(lengths))
        while len(active_rows):
            left = active_rows * stride + ranks.reshape(-1, stride)[active_rows].argmin(
                axis=1
            )
            can_merge = ranks[left] != _NO_MERGE_RANK
            active_rows, left = active_rows[can_merge], left[can_merge]
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = (
                merged_ids[left],
                -1,
                _NO_MERGE_RANK,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(np.concatenate([prev_pos[left], left]))
        return symbols[positions]

    def _by_heap(self, input_ids: list[int]) -> list[int]:
        """Merge a single span of any length using a heap, skipping stale entries."""
        symbols = [self._inert, *input_ids, self._inert]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[int] = []

        def get_merge(left: int) -> tuple[int, int] | None:
            return self._by_pair.get(
                symbols[left] * self._size + symbols[next_pos[left]]
            )

        def push_candidate(left: int) -> None:
            if merge := get_merge(left):
                heapq.heappush(heap, merge[0] * len(symbols) + left)

        for position in range(1, len(input_ids)):
            push_candidate(position)
        while heap:
            rank, left = divmod(heapq.heappop(heap), len(symbols))
            if (merge := get_merge(left)) and merge[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right], next_pos[left] = (
                    merge[1],
                    -1,
                    next_pos[right],
                )
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def _decode_piece(piece: str, kind: int, unknown: bytes) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_UNKNOWN: unknown, _CONTROL: b""}.get(
        kind, piece.replace(SPACE, " ").encode()
    )


def _fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: varints as ints, the rest as bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields


def _get_last_field_value(
    fields: defaultdict[int, list], field_number: int, default: int | bytes
) -> int | bytes:
    return fields[field_number][-1] if fields[field_number] else default
