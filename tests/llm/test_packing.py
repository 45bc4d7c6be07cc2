"""Tests that packing preserves all tokens, respects sequence limits and keeps padding low."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_same_rows, df_from_tuples
from tripmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_conversations,
    pack_examples,
    pack_bins_by_dot_product,
)

LIMITS = SequenceLimits(tokens=256, segments=6, loss_tokens=160)
RNG = random.Random(0)
# Synthetic examples: (doc_id, answer, question).
EXAMPLES = [
    (n, generate_text(n, RNG.randrange(40)), generate_text(-n, RNG.randrange(25)))
    for n in range(600)
]
EXAMPLES += [(600, generate_text(1, 400), generate_text(2, 300)), (601, None, None)]


def ids_of(value: bytes) -> list[int]:
    return np.frombuffer(value, "<u4").tolist()


def group_pieces(pieces, group_by: str, order_by: str) -> dict:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_by]):
        groups[piece[group_by]].append(piece)
    return groups


@pytest.fixture(scope="module")
def pieces(spark, vocabulary):
    examples_df = documents(spark, EXAMPLES, "question")
    return pack_examples(
        examples_df, vocabulary, LIMITS, prompt="question", pool_rows=250
    )


def test_packs_each_token_once_and_applies_loss_only_to_answers(pieces, plain_ids):
    by_example = group_pieces(pieces.collect(), "doc_id", "start")
    for doc_id, answer, question in EXAMPLES:
        doc_pieces, prompt_ids, answer_ids = (
            by_example[doc_id],
            plain_ids(question)[:-1],
            plain_ids(answer),
        )
        mask = [
            n >= p.length - p.loss_tokens for p in doc_pieces for n in range(p.length)
        ]
        assert [
            n for piece in doc_pieces for n in ids_of(piece.ids)
        ] == prompt_ids + answer_ids
        assert mask == [False] * len(prompt_ids) + [True] * len(answer_ids)
        assert mask == [flag for piece in doc_pieces for flag in piece.loss_mask]
        offsets = list(accumulate((piece.length for piece in doc_pieces), initial=0))
        assert [
            *(piece.start for piece in doc_pieces),
            doc_pieces[0].doc_tokens,
        ] == offsets


def test_sequences_are_contiguous_within_limits_and_near_optimal_in_count(pieces):
    rows = pieces.collect()
    sequences = group_pieces(rows, "sequence_id", "offset")
    for sequence_pieces in sequences.values():
        *offsets, token_count = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert token_count <= LIMITS.tokens and len(sequence_pieces) <= LIMITS.segments
        assert sum(piece.loss_tokens for piece in sequence_pieces) <= LIMITS.loss_tokens
    lower_bound = max(
        sum(piece.length for piece in rows) / LIMITS.tokens,
        sum(piece.loss_tokens for piece in rows) / LIMITS.loss_tokens,
    )
    assert len(sequences) <= 1.06 * math.ceil(lower_bound)


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, vocabulary, pieces
):
    shuffled_df = documents(spark, reversed(EXAMPLES), "question").repartition(5)
    assert_same_rows(
        pack_examples(shuffled_df, vocabulary, LIMITS, "question", 250), pieces
    )


def test_assemble_sequences_concatenates_and_pads_pieces(pieces):
    by_sequence = group_pieces(pieces.collect(), "sequence_id", "offset")
    for sequence in assemble_sequences(pieces, LIMITS.tokens, pad_id=70_000).collect():
        sequence_pieces = by_sequence.pop(sequence.sequence_id)
        ids = [n for piece in sequence_pieces for n in ids_of(piece.ids)]
        assert ids_of(sequence.ids) == ids + [70_000] * (LIMITS.tokens - len(ids))
        assert sequence.loss_mask == b"".join(
            p.loss_mask for p in sequence_pieces
        ).ljust(LIMITS.tokens, b"\0")
        assert [segment.doc_id for segment in sequence.segments] == [
            piece.doc_id for piece in sequence_pieces
        ]
    assert not by_sequence


def test_dot_product_packing_pairs_complementary_items():
    demands = np.array([[6, 1], [4, 3], [1, 6], [3, 9], [6, 1]])
    assert pack_bins_by_dot_product(demands, np.array([10, 10])) == [
        [3, 0],
        [1, 2],
        [4],
    ]
    with pytest.raises(ValueError, match="larger than a bin"):
        pack_bins_by_dot_product(demands, np.array([5, 10]))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_packing_preserves_all_rows_including_duplicates(
    spark, vocabulary, plain_ids, rows
):
    pieces = pack_examples(
        documents(spark, rows), vocabulary, SequenceLimits(4096, 128, 4096)
    ).collect()

    actual = Counter(
        (p.doc_id, *entry)
        for p in pieces
        for entry in enumerate(ids_of(p.ids), p.start)
    )
    assert actual == Counter(
        (n, *entry) for n, text in rows for entry in enumerate(plain_ids(text))
    )


def reference_pack(
    items: list[tuple], capacity: tuple, conflict_keys: list[int]
) -> list[list[int]]:
    dimensions = range(len(capacity))
    weights = [sum(item[d] for item in items) / capacity[d] ** 3 for d in dimensions]

    def dot_product(n: int, residual) -> float:
        return list(
            accumulate(items[n][d] * (weights[d] * residual[d]) for d in dimensions)
        )[-1]

    def fits(indices: list[int], residual) -> bool:
        return all(sum(items[n][d] for n in indices) <= residual[d] for d in dimensions)

    pending, bins = (
        sorted(range(len(items)), key=lambda n: dot_product(n, capacity)),
        [],
    )
    while pending:
        demands = [[items[n][d] for n in pending] for d in dimensions]
        target_count = int(
            len(pending) / max(1, *(sum(demands[d]) / capacity[d] for d in dimensions))
        )
        if all(2 * target_count * min(demands[d]) <= capacity[d] for d in dimensions):
            target_count = 0
        residual, current_bin = capacity, {}
        while candidates := [
            n
            for n in pending
            if fits([n], residual) and conflict_keys[n] not in current_bin
        ]:
            reserved = candidates[: max(target_count - len(current_bin) - 1, 0)]
            preferred = [n for n in candidates if fits([n, *reserved], residual)]
            best = max(
                preferred or candidates,
                key=lambda n, residual=residual: dot_product(n, residual),
            )
            current_bin[conflict_keys[best]], residual = best, [
                residual[d] - items[best][d] for d in dimensions
            ]
        bins.append(list(current_bin.values()))
        pending = [n for n in pending if n not in bins[-1]]
    return bins


@pytest.mark.parametrize("seed", range(40))
def test_dot_product_packing_matches_reference(seed):
    rng = random.Random(seed)
    capacity = (128, rng.choice([2, 4, 8, 64]), rng.choice([32, 64, 128]))
    lengths = [rng.randint(1, rng.choice([10, 128])) for _ in range(rng.randint(1, 80))]
    items = [
        (length, 1, rng.randint(0, min(length, capacity[2]))) for length in lengths
    ]
    conflict_keys = [rng.randrange(rng.choice([5, 10**6])) for _ in items]

    bins = pack_bins_by_dot_product(
        np.array(items), np.array(capacity), np.array(conflict_keys)
    )

    assert bins == reference_pack(items, capacity, conflict_keys)


@pytest.mark.parametrize("pool_rows", [10_000, 100], ids=["one pool", "many pools"])
def test_copies_are_numbered_and_never_share_a_sequence(spark, vocabulary, pool_rows):
    rows = [
        (n, generate_text(n, 1 + n % 150)) for n in range(300) for _ in range(1 + n % 3)
    ]
    rows += [(None, None)] * 150

    pieces = pack_examples(
        documents(spark, rows), vocabulary, LIMITS, None, pool_rows
    ).collect()

    assert Counter((p.doc_id, p.copy) for p in pieces if p.start == 0) == Counter(
        (n, copy) for (n, _), copies in Counter(rows).items() for copy in range(copies)
    )
    assert len({(piece.sequence_id, piece.doc_id) for piece in pieces}) == len(pieces)
    pool_doc_pairs = {(piece.sequence_id >> 32, piece.doc_id) for piece in pieces}
    assert (
        len(pool_doc_pairs) == 301
        if pool_rows > len(rows)
        else len(pool_doc_pairs) > 520
    )


# Synthetic chat turns.
CHATS = [
    (
        n,
        turn,
        ["user", "assistant"][turn % 2],
        generate_text(50 * n + turn, RNG.randrange(25)),
    )
    for n in range(80)
    for turn in range(n % 12)
]
CHATS += [
    (None, 0, None, None),
    (99, None, "system", "first"),
    (99, 0, "assistant", ""),
] * 2
CHATS += [(100, turn, "assistant", generate_text(turn, 3)) for turn in range(40)]
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("rows", [CHATS, []], ids=["odd", "empty"])
def test_conversation_loss_applies_only_to_assistant_turns(
    spark, vocabulary, plain_ids, rows
):
    expected = defaultdict(list)
    sorted_turns = sorted(set(rows), key=lambda row: -1 if row[1] is None else row[1])
    for conv_id, turn, role, text in sorted_turns:
        tokens = expected[conv_id, (turn or 0) // 16]
        tokens += [(n, False) for n in plain_ids(f"{role or ''}:")[:-1]]
        tokens += [(n, role == "assistant") for n in plain_ids(text)]
    turns_df = df_from_tuples(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "0 AS part", "0 AS example"
    )

    pieces = pack_conversations(turns_df, vocabulary, LIMITS, part_turns=16).collect()

    actual = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.loss_tokens == sum(piece.loss_mask) <= LIMITS.loss_tokens
        actual[piece.conv_id, piece.part] += zip(
            ids_of(piece.ids), piece.loss_mask, strict=True
        )
    assert actual == expected


def test_splits_conversation_with_many_duplicate_turn_numbers(
    spark, vocabulary, plain_ids
):
    # Synthetic chat turns.
    rows = [(1, 0, "assistant", f"answer {n}") for n in range(600)]

    pieces = pack_conversations(
        df_from_tuples(spark, TURNS_SCHEMA, rows), vocabulary, LIMITS, part_turns=16
    )

    by_strand = group_pieces(pieces.collect(), "strand", "start")
    loss_token_counts = [
        sum(piece.loss_tokens for piece in group) for group in by_strand.values()
    ]
    assert (
        sum(loss_token_counts)
        == sum(len(plain_ids(row[3])) for row in rows)
        > 8 * max(loss_token_counts)
    )
