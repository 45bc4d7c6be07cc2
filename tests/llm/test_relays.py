"""Tests for relay-based duplicate key detection and the per-sender message limit at scale."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tripmart.llm.relays import RelayNetwork, extract_duplicate_flags
from tripmart.llm.workers import ship_library


@pytest.mark.parametrize(("fan_out", "hops"), [(20, 1), (5, 2), (3, 3)])
def test_replies_flag_duplicate_keys_for_each_sender(spark, fan_out, hops):
    network = RelayNetwork.reaching(20, fan_out)
    rng = np.random.default_rng(0)
    keys_by_sender = [
        np.unique([0, *rng.integers(0, 200 * network.buckets, 3 * n)])
        for n in range(45)
    ]
    messages = [
        network.send(n, *divmod(np.uint32(keys_by_sender[n]), 200), b"%d" % n)
        for n in range(45)
    ]
    ship_library(spark)

    replies = network.replies(
        spark.createDataFrame(pa.concat_tables(messages))
    ).toArrow()

    key_counts = Counter(np.concatenate(keys_by_sender))
    for sender, keys in enumerate(keys_by_sender):
        sender_replies = replies.filter(pc.field("sender") == sender)
        assert list(extract_duplicate_flags(sender_replies)) == [
            key_counts[key] > 1 for key in keys
        ]
        assert sender_replies["memo"].drop_null().to_pylist() == [b"%d" % sender]
    assert network.hops == hops


@pytest.mark.parametrize("buckets", [1, 1000, 1025, 65_000, 7_000_000])
def test_messages_per_sender_are_bounded_regardless_of_bucket_count(buckets):
    network = RelayNetwork.reaching(buckets)
    bucket_ids = np.linspace(0, network.buckets - 1, 100_000).astype(np.uint32)

    messages = network.send(12_345, bucket_ids, bucket_ids)

    assert (
        buckets <= network.buckets <= 1.1 * buckets
        and len(messages) == network.base <= 1024
    )
