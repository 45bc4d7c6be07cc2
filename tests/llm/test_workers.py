"""Test that sharding bounds shard sizes and preserves every row on skewed input."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text
from tests.support import collect_tuples
from tripmart.llm.workers import assign_shards

BACKGROUND_DOCS = [(n, generate_text(n, 10)) for n in range(2000)]


@pytest.mark.parametrize(
    "third",
    [
        [(5000 + n, generate_text(0, 10)) for n in range(1000)],
        [(None, generate_text(-n, 10)) for n in range(1000)],
        [(7, generate_text(0, 10))] * 1000,
        [(None, None)] * 1000,
    ],
    ids=["one text", "one id", "one row", "one row of nulls"],
)
def test_skewed_rows_are_spread_across_shards(spark, third):
    docs = documents(spark, BACKGROUND_DOCS + third).select("doc_id", "text")

    sharded_docs, num_shards = assign_shards(docs, max_bytes=5000, max_rows=50)

    actual = collect_tuples(sharded_docs)
    assert Counter(row[:2] for row in actual) == Counter(BACKGROUND_DOCS + third)
    assert (
        num_shards == 60
        and max(Counter(shard for *_, shard in actual).values()) <= 4 * 50
    )
    assert Counter(
        collect_tuples(assign_shards(docs.repartition(7), 5000, 50)[0])
    ) == Counter(actual)
