"""Detect duplicate keys across many senders, batching keys into a few large shuffle rows.

Each key maps to a bucket, which receives all its occurrences. A sender batches its keys into one
message per receiver. With an all-to-all shuffle, the message count would grow quadratically with
the data and each message would shrink to a single key. Senders are therefore limited to ``fan_out``
receivers. With more buckets than that, keys are routed through relays as in a butterfly network,
and each hop resolves one digit of the bucket id. A relay holds about as much data as a bucket and
deduplicates keys before forwarding, which reduces skew from hot keys. Replies take the reverse path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import binary_array, flatten_bytes

FAN_OUT = 1024
# In a reply, the payload holds one flag byte per key, and the sender's memo is returned unchanged.
MESSAGE_SCHEMA = "sender long, receiver long, key_bytes long, payload binary, buckets binary, memo binary"


class SortedGroups(NamedTuple):
    """Row sort indices, and a mask in sorted order marking the first row of each group."""

    order: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray) -> SortedGroups:
        order = (
            np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
        )
        is_first = np.arange(len(order)) == 0
        for sorted_column in (column[order] for column in columns):
            is_first[1:] |= sorted_column[1:] != sorted_column[:-1]
        return cls(order, is_first)

    @property
    def firsts(self) -> np.ndarray:
        """The index of one row per group, in sorted order."""
        return self.order[self.is_first]

    def occurs_again(self, remote_flags: np.ndarray | None = None) -> np.ndarray:
        """Flag rows that have a local duplicate or whose group is flagged in ``remote_flags``."""
        sorted_flags = ~(self.is_first & np.roll(self.is_first, -1))
        if remote_flags is not None:
            sorted_flags |= remote_flags[np.cumsum(self.is_first) - 1]
        is_duplicate = np.empty_like(sorted_flags)
        is_duplicate[self.order] = sorted_flags
        return is_duplicate


@dataclass(frozen=True)
class RelayNetwork:
    """A butterfly network that routes keys from senders to ``base ** hops`` buckets."""

    base: int
    hops: int

    @classmethod
    def reaching(cls, min_buckets: int, fan_out: int = FAN_OUT) -> RelayNetwork:
        """Build a network with at least ``min_buckets`` buckets, minimizing hops and then base."""
        if fan_out < 2:
            raise ValueError("A sender writes to at least two receivers")
        hops = next(hops for hops in count(1) if fan_out**hops >= min_buckets)
        base_estimate = math.floor(min_buckets ** (1 / hops))
        return cls(
            next(base for base in count(base_estimate) if base**hops >= min_buckets),
            hops,
        )

    @property
    def buckets(self) -> int:
        return self.base**self.hops

    def send(
        self,
        sender: int,
        buckets: np.ndarray,
        keys: np.ndarray,
        memo: bytes | None = None,
    ) -> pa.Table:
        """Build one message per receiver. ``keys`` must be unsigned and sorted by ``buckets``."""
        stride = self.base ** (self.hops - 1)
        receivers = buckets.astype(np.int64) // stride * stride + sender % stride
        starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        offsets = np.append(starts, len(keys))
        packed_buckets = binary_array(buckets.astype(np.uint32), offsets)
        memos = [
            memo if n == sender % len(starts) else None for n in range(len(starts))
        ]
        return pa.table(
            {
                "sender": np.full(len(starts), sender),
                "receiver": receivers[starts],
                "key_bytes": np.full(len(starts), keys.itemsize),
                "payload": binary_array(keys, offsets),
                "buckets": (
                    packed_buckets if stride > 1 else pa.nulls(len(starts), pa.binary())
                ),
                "memo": pa.array(memos, pa.binary()),
            }
        )

    def replies(self, messages: DataFrame) -> DataFrame:
        """Return one reply per message; ``extract_duplicate_flags`` parses one sender's replies."""
        by_receiver = messages.groupBy("receiver")
        if self.hops == 1:
            return by_receiver.applyInArrow(_flag_duplicate_keys, MESSAGE_SCHEMA)
        downstream = replace(self, hops=self.hops - 1)

        def forward_keys(inbox: pa.Table) -> pa.Table:
            buckets = _extract_buckets(inbox)
            keys = _extract_keys(inbox)
            unique_rows = SortedGroups.of(buckets, keys).firsts
            return downstream.send(
                inbox["receiver"][0].as_py(), buckets[unique_rows], keys[unique_rows]
            )

        def merge_replies(inbox: pa.Table, downstream_replies: pa.Table) -> pa.Table:
            groups = SortedGroups.of(_extract_buckets(inbox), _extract_keys(inbox))
            return _build_replies(
                inbox, groups.occurs_again(extract_duplicate_flags(downstream_replies))
            )

        replies_df = downstream.replies(
            by_receiver.applyInArrow(forward_keys, MESSAGE_SCHEMA)
        )
        return by_receiver.cogroup(replies_df.groupBy("sender")).applyInArrow(
            merge_replies, MESSAGE_SCHEMA
        )


def extract_duplicate_flags(replies: pa.Table) -> np.ndarray:
    """Return a duplicate flag for each of one sender's keys, in the order they were sent."""
    return flatten_bytes(replies.sort_by("receiver")["payload"])[0].view(bool)


def _flag_duplicate_keys(inbox: pa.Table) -> pa.Table:
    return _build_replies(inbox, SortedGroups.of(_extract_keys(inbox)).occurs_again())


def _extract_keys(inbox: pa.Table) -> np.ndarray:
    return flatten_bytes(inbox["payload"])[0].view(f"u{inbox['key_bytes'][0].as_py()}")


def _extract_buckets(inbox: pa.Table) -> np.ndarray:
    return flatten_bytes(inbox["buckets"])[0].view(np.uint32)


def _build_replies(inbox: pa.Table, flags: np.ndarray) -> pa.Table:
    offsets = flatten_bytes(inbox["payload"])[1] // inbox["key_bytes"][0].as_py()
    reply_cols = {
        "payload": binary_array(flags.view(np.uint8), offsets),
        "buckets": pa.nulls(len(inbox), pa.binary()),
    }
    return pa.table(
        dict(zip(inbox.column_names, inbox.columns, strict=True)) | reply_cols
    )
