"""Tests that closed syncmers match their definition and satisfy the guarantees it implies."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import collect_tuples
from tripmart.llm.syncmers import (
    SCRIPT_AWARE_PATTERN,
    CHARACTER_PATTERN,
    align_fingerprints,
    closed_syncmers,
    fingerprint,
    fingerprint_similarity,
)
from tripmart.llm.text import WORD_PATTERN, words


def chained_hash(tokens: list[str]) -> int:
    """Reproduce Spark's xxhash64 over multiple strings, seeding each with the previous hash."""
    value = 42
    for token in tokens:
        value = xxhash.xxh64_intdigest(token.encode(), value)
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("k", "s", "unit"),
    [(5, 2, WORD_PATTERN), (2, 1, WORD_PATTERN), (12, 4, CHARACTER_PATTERN)],
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, k, s, unit):
    rows = [
        *((n, generate_text(n, n)) for n in range(30)),
        (30, "la " * 20),
        *EDGE_CASE_DOCS,
    ]
    syncmers_df = documents(spark, rows).select(
        "text", closed_syncmers("text", k, s, unit)
    )

    hash_by_kmer = {}
    for text, anchors in syncmers_df.collect():
        tokens = split_words(text) if unit == WORD_PATTERN else list(text or "")
        smer_hashes = [
            chained_hash(tokens[n : n + s]) for n in range(len(tokens) - s + 1)
        ]
        windows = (smer_hashes[n : n + k - s + 1] for n in range(len(tokens) - k + 1))
        syncmer_positions = [
            n
            for n, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        ]
        assert [anchor.position for anchor in anchors] == (
            syncmer_positions or [0] * bool(tokens)
        )
        assert all(b - a <= k - s for a, b in pairwise(syncmer_positions))
        for position, kmer_hash in anchors if syncmer_positions else []:
            assert (
                hash_by_kmer.setdefault(
                    tuple(tokens[position : position + k]), kmer_hash
                )
                == kmer_hash
            )
    assert len(set(hash_by_kmer.values())) == len(hash_by_kmer)
    assert "Python" not in get_executed_plan(syncmers_df)


def test_similarity_reflects_fraction_of_shared_text(spark):
    shared, left, right = (generate_text(seed, 2000) for seed in range(3))
    pairs = [
        (left, left),
        (f"{shared} {left}", f"{right} {shared}"),
        (left, right),
        (None, ""),
        ("a", ""),
    ]
    docs_df = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)], "other")

    similarity = fingerprint_similarity(fingerprint("text"), fingerprint("other"))

    scores = [
        score
        for _, score in sorted(collect_tuples(docs_df.select("doc_id", similarity)))
    ]
    assert scores == [1, pytest.approx(1 / 3, abs=0.02), 0, 1, 0]


def reference_similarity(left: str, right: str) -> float:
    left_positions = defaultdict(list)
    right_positions = defaultdict(list)
    for positions, serialized in ((left_positions, left), (right_positions, right)):
        for position, kmer_hash in (anchor.split(":") for anchor in serialized.split()):
            positions[kmer_hash].append(int(position))
    matches = {
        (b - a, a)
        for kmer_hash in left_positions
        for a, b in zip(left_positions[kmer_hash], right_positions[kmer_hash])
    }
    chained_count = sum(
        shift == 0
        or any(
            (shift, left_position + step) in matches for step in range(-16, 17) if step
        )
        for shift, left_position in matches
    )
    return (
        chained_count / (len(left.split()) + len(right.split()) - chained_count)
        if left or right
        else 1.0
    )


def compute_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    docs_df = documents(spark, [(n, *pair) for n, pair in enumerate(pairs)], "other")
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint("text").alias("a"), fingerprint("other").alias("b")
    )
    return [
        row[1:]
        for row in sorted(
            collect_tuples(
                fingerprints_df.select("*", fingerprint_similarity("a", "b"))
            )
        )
    ]


def test_similarity_matches_reference_anchor_chaining(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, rng.choice([1, 5, 6, 12, 40])) for n in range(12)] + [
        "la " * 30
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(150)]

    results = compute_similarities(
        spark, list(pairwise([*texts, *(text for _, text in EDGE_CASE_DOCS)]))
    )

    assert [score for *_, score in results] == [
        reference_similarity(a, b) for a, b, _ in results
    ]
    assert len({score for *_, score in results}) > 50


def test_similarity_requires_matching_relative_anchor_positions(spark):
    fingerprints_df = spark.sql(
        "SELECT '0:a 3:b 5:c' AS own, '7:a 10:b 12:c' moved, '1:c 2:a 9:b' mixed"
    )
    assert collect_tuples(
        fingerprints_df.select(
            fingerprint_similarity("own", "moved"),
            fingerprint_similarity("own", "mixed"),
        )
    ) == [(1, 0)]


def test_tokenization_is_script_aware(spark):
    docs_df = documents(spark, [(1, f"Éa,b 漢𠮷abc。ไทย {'x' * 48} {'y' * 49} 한국어")])
    expected = ["Éa,b", "漢", "𠮷", "abc", *"。ไทย", "x" * 48, *"y" * 49, "한국어"]
    assert collect_tuples(docs_df.select(words("text", SCRIPT_AWARE_PATTERN))) == [
        (expected,)
    ]


@pytest.mark.parametrize(
    "alphabet", [list(map(chr, range(0x4E00, 0x5600))), "abcdefghijkl"]
)
def test_detects_partial_overlap_in_text_without_spaces(spark, alphabet):
    shared, left, right = (
        "".join(random.Random(seed).choices(alphabet, k=1000)) for seed in range(3)
    )
    pairs = [
        (shared + left, shared + right),
        (shared + left, right + shared),
        (left, right),
    ]
    scores = [score for *_, score in compute_similarities(spark, pairs)]
    assert scores == pytest.approx([1 / 3, 1 / 3, 0], abs=0.03)


def test_alignment_locates_shared_passage_in_both_texts(spark):
    passage = generate_text(0, 60)
    pair = (
        1,
        f"{generate_text(1, 100)} {passage} {generate_text(2, 50)}",
        f"{generate_text(3, 30)} {passage}",
    )
    docs_df = documents(spark, [pair, (2, None, passage)], "other")

    aligned_df = align_fingerprints(
        docs_df, ["doc_id"], *map(closed_syncmers, ("text", "other"))
    )

    (match,) = aligned_df.collect()
    assert (match.pair.doc_id, match.shift) == (1, -70)
    assert 100 <= match.first <= 102 and 153 <= match.last <= 155


def test_empty_input_returns_empty_result(spark):
    assert documents(spark, []).select(closed_syncmers("text")).collect() == []
