"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.support import df_from_tuples, collect_tuples
from tripmart.llm.components import connected_components
from tripmart.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tripmart.operators import skew

ROWS = [
    *((n, f"{generate_text(n % 5, 400)} {generate_text(n, n % 7)}") for n in range(60)),
    *((100 + n, generate_text(n, n)) for n in range(8)),
    (200, generate_text(0, 400).upper().replace(" ", "\n ")),
    *EDGE_CASE_DOCS,
]


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_groups_match_connected_components_of_near_duplicate_pairs(spark):
    fingerprints = [reference_simhash(text) for _, text in ROWS]
    roots = find_component_roots(fingerprints, find_near_pairs(set(fingerprints), 4))
    expected, canonical_ids = Counter(), {}
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(ROWS, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        canonical_ids[roots[fingerprint]] = min(
            (n for n in member_ids if n is not None), default=None
        )
        expected[
            doc_id, fingerprint, canonical_ids[roots[fingerprint]], len(member_ids)
        ] += 1
    docs_df = documents(spark, ROWS)

    deduped_df = drop_near_duplicates(docs_df)

    assert len(canonical_ids) < len(set(fingerprints))
    assert Counter(collect_tuples(find_near_duplicates(docs_df))) == expected
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(deduped_df, "doc_id")) == Counter(
        zip(canonical_ids.values())
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(0, 99), (1, 99), (4, 999), (4, 8), (7, 99)]
)
def test_index_yields_same_components_as_brute_force(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {
        flip_random_bits(centre, count)
        for centre in centres
        for count in (0, distance, distance + 1)
    }
    fingerprints |= {flip_random_bits(0, rng.randrange(4)) for _ in range(300)}
    pairs = find_near_pairs(sorted(fingerprints, reverse=True), distance)

    edges_df = find_near_duplicate_edges(
        df_from_tuples(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        tile_size,
    )

    assert find_component_roots(
        fingerprints, collect_tuples(edges_df)
    ) == find_component_roots(fingerprints, pairs)


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints_df = df_from_tuples(spark, "fingerprint bigint", zip(range(2**12)))
    neighbours_per_node = (np.bitwise_count(np.arange(1, 2**12)) <= 4).sum()
    assert (
        find_near_duplicate_edges(fingerprints_df).count()
        < 2**12 * neighbours_per_node / 2 / 10
    )


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_chain_and_star_graphs_each_form_one_component(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [sorted(pair, reverse=True) for pair in pairwise(chain)]
    edges += [(999, leaf) for leaf in range(100, 400)]

    roots_df = connected_components(
        df_from_tuples(spark, "high bigint, low bigint", edges)
    )

    expected_star = [(node, 100) for node in (*range(101, 400), 999)]
    assert (
        sorted(collect_tuples(roots_df))
        == [(node, -20) for node in range(-19, 20)] + expected_star
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_deduplicates_skewed_rows_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("tripmart.operators.skew.BROADCAST_BYTES", 0)
    unique_rows = [(n, generate_text(n, 40)) for n in range(60)]
    docs_df = documents(
        spark, [*unique_rows, *[unique_rows[0]] * 40, *[(None, unique_rows[1][1])] * 40]
    )

    assert (
        sorted(collect_tuples(drop_near_duplicates(docs_df), "doc_id", "text"))
        == unique_rows
    )
