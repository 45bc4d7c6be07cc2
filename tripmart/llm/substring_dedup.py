"""Substring deduplication that finds repeated passages by doubling the window length.

A window can repeat only if all of its subwindows repeat. The first pass counts every short window
in the corpus. Each later pass doubles the length and counts only windows whose subwindows were all
duplicates in the previous pass. A shard of documents stops when it has no candidates left or
reaches the target length, since longer repeats cover no additional words.

Texts are shuffled into shards once and materialized, so no pass reshuffles them. In each pass, a
shard sends every distinct window hash to the bucket that owns it and receives a flag indicating
whether another shard also sent that hash. ``relays`` routes these messages. The flags are
materialized, so losing an executor only reruns tasks from the current pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from tripmart.llm.relays import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    RelayNetwork,
    SortedGroups,
    extract_duplicate_flags,
)
from tripmart.llm.text import null_to_empty
from tripmart.llm.workers import assign_shards, ship_library
from tripmart.runtime import materialize, materialize_bucketed

SHARD_BYTES = 8 * 2**20

_LOT_ROWS = 500_000
_SHARDS_PER_BUCKET = 2
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int,
    min_initial_length: int = 8,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including those within one document or in duplicate rows. Texts shorter than the window
    are unchanged. ``min_initial_length`` is the minimum window length to start doubling from. Like
    ``shard_bytes`` and ``fan_out``, it only affects performance.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and the ``removed`` word spans (end exclusive). Words are removed with their trailing whitespace.
    """
    if window < 1 or min_initial_length < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    sharded_texts, num_shards = assign_shards(texts, shard_bytes, _LOT_ROWS)

    lengths = [window]
    while min_initial_length <= (half := math.ceil(lengths[0] / 2)) < lengths[0]:
        lengths.insert(0, half)

    num_partitions = min(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    shards = materialize_bucketed(
        sharded_texts, "lot", num_partitions, compression="zstd"
    )
    network = RelayNetwork.reaching(math.ceil(num_shards / _SHARDS_PER_BUCKET), fan_out)
    count_pass = None
    replies = spark.createDataFrame([], MESSAGE_SCHEMA).limit(0)
    for length in lengths:
        count_pass = _WindowCountPass(length, length == window, network, count_pass)
        replies = materialize(
            network.replies(
                _apply_per_shard(shards, replies, count_pass.ask, MESSAGE_SCHEMA)
            )
        )
        if replies.isEmpty():
            break
    return _apply_per_shard(shards, replies, count_pass.remove, _RESULT_SCHEMA)


def _apply_per_shard(
    shards: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    cogrouped = shards.groupBy("lot").cogroup(replies.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda docs, shard_replies: func(docs, shard_replies), schema
    )


class _Shard:
    """A shard's documents flattened into one word array, in the same order on every pass."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = docs["doc_id"]
        self.data, self.text_offsets = flatten_bytes(docs["text"])
        is_whitespace = (self.data == 0x20) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        self.starts, ends = find_true_runs(~is_whitespace, self.text_offsets)
        self.words = hash_spans(self.data, self.starts, ends)
        self.word_offsets = np.searchsorted(self.starts, self.text_offsets)

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window fits within its document."""
        doc_ends = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))
        return np.arange(length, length + len(self.words)) <= doc_ends

    def window_hashes(
        self, positions: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Hash windows by combining their halves' hashes. Each seed gives an independent hash."""
        multipliers = iter(mix64(np.arange(1, 65, dtype=np.uint64) + 64 * seed) | 3)
        hashes, hashed_length = self.words, 1
        while hashed_length < length:
            step = min(hashed_length, length - hashed_length)
            hashes = hashes[:-step] * next(multipliers) + hashes[step:]
            hashed_length += step
        return mix64(hashes[positions])

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return the documents with the given word spans removed. Spans must not cross documents."""
        span_offsets = np.searchsorted(starts, self.word_offsets)
        doc_indices = np.repeat(np.arange(len(self.doc_ids)), np.diff(span_offsets))
        num_bytes = len(self.data)
        byte_starts = self.starts[starts]
        byte_ends = np.append(self.starts, num_bytes)[ends].clip(
            max=self.text_offsets[doc_indices + 1]
        )
        bounds = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [num_bytes]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        text_offsets = (
            self.text_offsets
            - lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )

        doc_starts = self.word_offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": binary_array(self.data[keep_mask], text_offsets).view(
                    pa.string()
                ),
                "n_words": np.diff(self.word_offsets),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
            }
        )


@dataclass(frozen=True)
class _WindowCountPass:
    """A single pass that counts the windows of one length.

    Intermediate passes use 32-bit keys within a bucket, since a collision only adds a false
    candidate. The final pass uses 64-bit keys that are independent of the bucketing hash. Buckets
    hold a few million windows regardless of corpus size, so a candidate that reaches the final
    pass has a collision probability below one in 10 ** 12.
    """

    length: int
    is_last: bool
    network: RelayNetwork
    before: _WindowCountPass | None

    def ask(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """Build a shard's messages to the buckets from the previous pass's replies."""
        if self.before and not replies.num_rows:
            return replies
        shard = _Shard(docs)
        candidates = shard.fitting(self.length)
        if self.before:
            repeated = self.before.repeated(shard, replies)
            delta = self.length - self.before.length
            can_extend = np.zeros_like(candidates)
            can_extend[
                repeated[:-delta][repeated[delta:] - repeated[:-delta] == delta]
            ] = True
            candidates &= can_extend

        positions = np.flatnonzero(candidates)
        hashes = shard.window_hashes(positions, self.length)
        unique_indices = SortedGroups.of(hashes).firsts
        if self.is_last:
            keys = shard.window_hashes(positions[unique_indices], self.length, seed=1)
        else:
            keys = hashes[unique_indices].astype(np.uint32)
        # Range-partition the hashes so that sorting by hash also sorts by bucket.
        buckets = (hashes[unique_indices] >> 32) * self.network.buckets >> 32
        # The candidate mask is returned with the replies so the shard can map flags to positions.
        packed_candidates = np.packbits(candidates).tobytes()
        return self.network.send(
            docs["lot"][0].as_py(), buckets, keys, packed_candidates
        )

    def repeated(self, shard: _Shard, replies: pa.Table) -> np.ndarray:
        """Return the sorted positions of windows that are duplicated within or across shards."""
        if not replies.num_rows:
            return np.empty(0, np.int64)
        positions = np.flatnonzero(np.unpackbits(flatten_bytes(replies["memo"])[0]))
        hash_groups = SortedGroups.of(shard.window_hashes(positions, self.length))
        return positions[hash_groups.occurs_again(extract_duplicate_flags(replies))]

    def remove(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        """Remove the words covered by this pass's repeated windows from a shard's documents."""
        shard = _Shard(docs)
        repeated = self.repeated(shard, replies)
        coverage_deltas = np.zeros(len(shard.words) + 1, np.int64)
        coverage_deltas[repeated] += 1
        coverage_deltas[repeated + self.length] -= 1
        return shard.without(
            *find_true_runs(np.cumsum(coverage_deltas[:-1]) > 0, shard.word_offsets)
        )
