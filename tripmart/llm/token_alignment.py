"""Align the output of two tokenizers on the same texts, e.g. for distillation.

Each token covers a byte interval of its text. Tokens from both tokenizers are sorted by start
offset, and a new group begins where a start reaches the running maximum of the preceding ends. A
group is thus the shortest token sequence that decodes to the same bytes on both sides. Its links
are the cross product of the two sides' tokens. The document frequency of each linked id pair gives
a mapping between the two vocabularies.

Alignment runs within each partition. Only id pair counts are shuffled, after map-side aggregation.
Long texts are processed in chunks, split at token boundaries common to both tokenizers. Ids and
group sizes are packed into binary values as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, try_validate_utf8

from tripmart.llm.arrays import (
    SortedHashTable,
    binary_array,
    bounded_slices,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from tripmart.llm.byte_vocabulary import add_prefix_space
from tripmart.llm.lookups import MAX_BROADCAST_ROWS, Lookup
from tripmart.llm.text import null_to_empty
from tripmart.llm.tokenizing import ID_TYPE
from tripmart.llm.workers import batch_slices, iter_text_chunks, ship_library
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize

_TOKEN_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
    + ", ".join(f"{name} binary" for name in _TOKEN_COLUMNS)
)
_ID_BITS = 32
# Sorting both sides' tokens uses about 100 bytes of memory per byte of text.
_TEXT_AT_ONCE = 2**19
_TOKENS_AT_ONCE = 2**19
_WORD_BOUNDARY = re.compile(rb"(?s)(?<=[!-~]) (?=.)")
# Deduplicate ids in larger groups to avoid a quadratic blowup on long runs of one character.
_SMALL_GROUP_SIZE = 64


class ByteTokenizer(Protocol):
    """A tokenizer whose tokens decode to the text with a prefix space, such as ``ByteVocabulary``
    or ``PieceVocabulary``."""

    @property
    def surfaces(self) -> pa.Array: ...

    @property
    def splits_words(self) -> bool: ...

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]: ...


def align_tokens(docs_df: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Compute each document's token ids and alignment group sizes for both tokenizers.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and ``a_ids``,
    ``b_ids``, ``a_sizes`` and ``b_sizes``. A text has no tokens if it is null, empty or not valid
    UTF-8, or if either tokenizer fails to round-trip it.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        null_to_empty(try_validate_utf8("text")).alias("text"),
    )
    return texts_df.mapInArrow(partial(_align_batches, a, b), _ALIGNMENT_SCHEMA)


def count_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` in which each (``a_id``, ``b_id``) pair is linked.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    """
    ship_library(aligned_df.sparkSession)
    partial_df = aligned_df.select(*_TOKEN_COLUMNS).mapInArrow(
        _count_documents_per_pair, "key long, documents long"
    )
    counts_df = materialize(
        partial_df.groupBy("key")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            f"key >> {_ID_BITS} AS a_id",
            f"key & {2**_ID_BITS - 1} AS b_id",
            "documents",
        )
    )
    max_counts_df = materialize(
        counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    return join_lookup(counts_df, max_counts_df, ["a_id"], "inner").selectExpr(
        "a_id", "b_id", "documents", "documents = highest AS is_best"
    )


def score_links(
    aligned_df: DataFrame, pairs_df: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Score each document's links using the counts in ``pairs_df``, from this corpus or another.

    Adds ``n_best``, the number of links whose pair is flagged ``is_best``, and ``count_sum``, the
    sum of the pair counts over all links. Unseen pairs contribute to neither. ``pairs_df`` is
    broadcast only if it has at most ``broadcast_rows`` rows.
    """
    entries_df = pairs_df.selectExpr(
        f"(a_id << {_ID_BITS}) + b_id AS key", "documents", "is_best"
    )
    lookup = Lookup(
        materialize(entries_df),
        lambda batch: (groups.links().pairs for groups in _Groups.of(batch)),
        _PairCountLookup,
        "struct<n_best: long, count_sum: long>",
        broadcast_rows=broadcast_rows,
    )
    unscored_df = aligned_df.drop("n_best", "count_sum")
    return lookup.apply(
        unscored_df, {name: col(name) for name in _TOKEN_COLUMNS}
    ).select("row.*", "result.*")


def format_alignment() -> Column:
    """Format an alignment as a string such as ``7,8|21;9|22,23``; empty if it has no tokens."""

    def format_tokens(tokens: pa.Array) -> pa.Array:
        batches = batch_slices(pa.RecordBatch.from_struct_array(tokens))
        return pa.concat_arrays(list(map(_format_alignment_batch, batches)))

    return arrow_udf(format_tokens, "string")(struct(*_TOKEN_COLUMNS))


def coalesce_intervals(
    starts: np.ndarray, ends: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Group overlapping non-empty intervals and return their group ids, numbered left to right."""
    order = np.lexsort((sides, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_group = np.zeros(len(order), bool)
    is_new_group[1:] = starts[order[1:]] >= running_max_end[:-1]
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_new_group)
    return group_ids


class _TokenizedTexts(NamedTuple):
    """One tokenizer's flattened output for a batch of texts, with per-text token offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    byte_lengths: np.ndarray
    spells_text: np.ndarray

    @classmethod
    def of(cls, tokenizer: ByteTokenizer, texts: pa.Array) -> _TokenizedTexts:
        ids, offsets = tokenizer.encode(texts)
        data, byte_offsets = flatten_bytes(tokenizer.surfaces.take(ids))
        decoded = binary_array(data, byte_offsets[offsets])
        is_equal = pc.equal(decoded, add_prefix_space(texts).cast(pa.binary()))
        return cls(
            ids, offsets, np.diff(byte_offsets), is_equal.to_numpy(zero_copy_only=False)
        )

    def only(self, text_mask: np.ndarray) -> _TokenizedTexts:
        if text_mask.all():
            return self
        sizes = np.diff(self.offsets)
        mask = np.repeat(text_mask, sizes)
        return _TokenizedTexts(
            self.ids[mask],
            lengths_to_offsets(sizes * text_mask),
            self.byte_lengths[mask],
            text_mask,
        )


def _align_batches(
    a: ByteTokenizer, b: ByteTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        docs for batch in batches for docs in batch_slices(batch, _TEXT_AT_ONCE)
    ):
        first_chunk, other_chunks = docs["text"], []
        if a.splits_words and b.splits_words:
            first_chunk, *other_chunks = iter_text_chunks(
                first_chunk, _WORD_BOUNDARY, _TEXT_AT_ONCE
            )
        # Strip the leading space from subsequent chunks, since the tokenizers add it back.
        parts = [_align_texts(a, b, first_chunk)]
        parts += (
            _align_texts(a, b, pc.utf8_slice_codeunits(chunk, 1))
            for chunk in other_chunks
        )
        yield (_concat_aligned_chunks(parts) if other_chunks else parts[0]).add_column(
            0, "doc_id", docs["doc_id"]
        )


def _align_texts(a: ByteTokenizer, b: ByteTokenizer, texts: pa.Array) -> pa.RecordBatch:
    a_tokens, b_tokens = _TokenizedTexts.of(a, texts), _TokenizedTexts.of(b, texts)
    is_valid = (
        a_tokens.spells_text
        & b_tokens.spells_text
        & (pc.binary_length(texts).to_numpy() > 0)
    )
    a_tokens, b_tokens = a_tokens.only(is_valid), b_tokens.only(is_valid)

    # Both sides now decode to the same bytes, so texts can be concatenated: no group spans two.
    byte_offsets = [
        lengths_to_offsets(tokens.byte_lengths) for tokens in (a_tokens, b_tokens)
    ]
    group_ids = coalesce_intervals(
        np.concatenate([offsets[:-1] for offsets in byte_offsets]),
        np.concatenate([offsets[1:] for offsets in byte_offsets]),
        np.repeat(np.int8([0, 1]), [len(a_tokens.ids), len(b_tokens.ids)]),
    )
    a_sizes, b_sizes = map(np.bincount, np.split(group_ids, [len(a_tokens.ids)]))
    group_offsets = np.searchsorted(lengths_to_offsets(a_sizes), a_tokens.offsets)
    return pa.record_batch(
        {
            "n_a": np.diff(a_tokens.offsets),
            "n_b": np.diff(b_tokens.offsets),
            "n_groups": np.diff(group_offsets),
            "n_links": sum_segments(a_sizes * b_sizes, group_offsets),
            "a_ids": binary_array(a_tokens.ids.astype(ID_TYPE), a_tokens.offsets),
            "b_ids": binary_array(b_tokens.ids.astype(ID_TYPE), b_tokens.offsets),
            "a_sizes": binary_array(a_sizes.astype(ID_TYPE), group_offsets),
            "b_sizes": binary_array(b_sizes.astype(ID_TYPE), group_offsets),
        }
    )


def _concat_aligned_chunks(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate one document's aligned chunks; the result has no tokens if any chunk has none."""
    if empty_parts := [part for part in parts if not part["n_groups"][0].as_py()]:
        return empty_parts[0]
    columns = {name: [part[name] for part in parts] for name in parts[0].column_names}
    return pa.record_batch(
        {
            name: (
                pc.binary_join_element_wise(*arrays, b"")
                if name in _TOKEN_COLUMNS
                else reduce(pc.add, arrays)
            )
            for name, arrays in columns.items()
        }
    )


class _Links(NamedTuple):
    """A batch's distinct ``pairs``, with each link's index into them and its multiplicity."""

    pairs: np.ndarray
    places: np.ndarray
    repeats: np.ndarray | int
    offsets: np.ndarray


class _Groups(NamedTuple):
    """Flattened alignment groups for a batch of documents, with per-document group offsets."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Iterator[_Groups]:
        """Yield the batch's groups all at once, or in chunks if it is a single long document."""
        a_ids, b_ids, a_sizes, b_sizes = (
            flatten_bytes(batch[n])[0].view(ID_TYPE) for n in _TOKEN_COLUMNS
        )
        offsets = flatten_bytes(batch["a_sizes"])[1] // ID_TYPE.itemsize
        chunks = (
            list(bounded_slices(a_sizes + b_sizes, _TOKENS_AT_ONCE))
            if len(batch) == 1
            else []
        )
        for chunk in chunks or [slice(None)]:
            sizes = a_sizes[chunk].astype(np.int64), b_sizes[chunk].astype(np.int64)
            a_chunk_ids, a_ids = np.split(a_ids, [sizes[0].sum()])
            b_chunk_ids, b_ids = np.split(b_ids, [sizes[1].sum()])
            yield cls(
                a_chunk_ids.astype(np.int64),
                b_chunk_ids,
                *sizes,
                offsets.clip(max=len(sizes[0])),
            )

    def links(self) -> _Links:
        """Expand each group into the cross product of its two sides' token ids."""
        a_ids, b_ids, a_sizes, b_sizes, offsets = self
        has_large_group = (
            np.minimum(a_sizes, b_sizes).max(initial=0) > _SMALL_GROUP_SIZE
        )
        if has_large_group:
            a_ids, a_sizes, a_counts = _count_ids_per_group(a_ids, a_sizes)
            b_ids, b_sizes, b_counts = _count_ids_per_group(b_ids, b_sizes)
        fanout = np.repeat(b_sizes, a_sizes)
        b_indices = concat_ranges(
            np.repeat(lengths_to_offsets(b_sizes)[:-1], a_sizes), fanout
        )
        pairs, pair_indices = distinct(
            np.repeat(a_ids << _ID_BITS, fanout) + b_ids[b_indices]
        )
        repeats = (
            np.repeat(a_counts, fanout) * b_counts[b_indices] if has_large_group else 1
        )
        return _Links(
            pairs, pair_indices, repeats, lengths_to_offsets(a_sizes * b_sizes)[offsets]
        )

    def written(self) -> pa.Array:
        """Format documents by prefixing each id with its delimiter and dropping the leading one."""
        sizes = np.column_stack([self.a_sizes, self.b_sizes]).ravel()
        is_side_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        ids = np.empty(len(is_side_a), np.int64)
        ids[is_side_a], ids[~is_side_a] = self.a_ids, self.b_ids

        is_used = np.bincount(ids) > 0
        id_strings = pc.binary_replace_slice(
            pa.array(np.flatnonzero(is_used)).cast("string"), 0, 0, ","
        )
        data, starts = flatten_bytes(id_strings.take((np.cumsum(is_used) - 1)[ids]))
        data = data.copy()
        side_offsets = starts[lengths_to_offsets(sizes)]
        data[side_offsets[:-1:2]], data[side_offsets[1::2]] = ord(";"), ord("|")
        delimited = binary_array(data, side_offsets[2 * self.offsets])
        return pc.binary_replace_slice(delimited, 0, 1, b"").view(pa.string())


def _count_ids_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, its distinct count, and each id's frequency within it."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    keys, counts = np.unique((group_ids << _ID_BITS) + ids, return_counts=True)
    return keys & (2**_ID_BITS - 1), np.bincount(keys >> _ID_BITS), counts


def _count_documents_per_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_documents(docs: pa.RecordBatch) -> pa.Table:
        link_chunks = map(_Groups.links, _Groups.of(docs))
        if len(docs) == 1:
            pairs = reduce(np.union1d, (links.pairs for links in link_chunks))
            return pa.table({"key": pairs, "n": np.ones_like(pairs)})
        (links,) = link_chunks
        doc_indices = np.repeat(np.arange(len(docs)), np.diff(links.offsets))
        doc_pair_keys = np.sort((doc_indices << _ID_BITS) + links.places)
        pair_indices = doc_pair_keys[np.diff(doc_pair_keys, prepend=-1) != 0] & (
            2**_ID_BITS - 1
        )
        return pa.table({"key": links.pairs, "n": np.bincount(pair_indices)})

    for batch in batches:
        counts = pa.concat_tables(map(count_documents, batch_slices(batch)))
        totals = counts.group_by("key", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns({"n_sum": "documents"}).to_batches()


class _PairCountLookup:
    """Sum pair counts over each document's links. An entry's lowest bit stores ``is_best``."""

    def __init__(self, entries: pa.Table) -> None:
        keys, doc_counts, is_best = (
            entries[n].to_numpy() for n in ("key", "documents", "is_best")
        )
        self._entries = SortedHashTable.of(keys, 2 * doc_counts + is_best)

    def __call__(self, batch: pa.RecordBatch) -> pa.StructArray:
        n_best = count_sum = 0
        for links in map(_Groups.links, _Groups.of(batch)):
            entries = self._entries.get(links.pairs, 0).take(links.places)
            n_best += sum_segments((entries & 1) * links.repeats, links.offsets)
            count_sum += sum_segments((entries >> 1) * links.repeats, links.offsets)
        return pa.record_batch(
            {"n_best": n_best, "count_sum": count_sum}
        ).to_struct_array()


def _format_alignment_batch(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_join_element_wise(*map(_Groups.written, _Groups.of(batch)), ";")
