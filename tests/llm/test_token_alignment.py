"""Test alignment, pair counts and link scores against a per-token reference using both libraries."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_DOCS,
    documents,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_tuples
from tripmart.llm import lookups, queries, token_alignment
from tripmart.llm.arrays import list_array
from tripmart.llm.byte_vocabulary import ByteVocabulary
from tripmart.llm.token_alignment import (
    align_tokens,
    coalesce_intervals,
    count_linked_pairs,
    score_links,
    format_alignment,
)
from tripmart.runtime import materialize

ROWS = [
    *EDGE_CASE_DOCS,
    *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(60))]),
]
PAIRS_SCHEMA = pa.schema({"key": pa.int64(), "documents": pa.int64()})
COUNT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def byte_vocabulary(spark, tokenizer_folder) -> ByteVocabulary:
    return ByteVocabulary.load(spark, tokenizer_folder / queries.BYTE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def libraries(tokenizer_folder) -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer = Tokenizer.from_file(
        str(tokenizer_folder / queries.BYTE_VOCABULARY_FILE)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(
        str(tokenizer_folder / queries.PIECE_VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def aligned(spark, byte_vocabulary, piece_vocabulary):
    return materialize(
        align_tokens(documents(spark, ROWS), byte_vocabulary, piece_vocabulary)
    )


def reference_alignment_groups(
    text: str | None, tokenizer, sp
) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    piece_ids = sp.encode(text)
    pieces = (
        b"?" if sp.is_byte(n) else sp.id_to_piece(n).replace("▁", " ").encode()
        for n in piece_ids
    )
    sides = (encoding.tokens, encoding.ids), (pieces, piece_ids)
    ids_by_end = [dict(zip(accumulate(map(len, tokens)), ids)) for tokens, ids in sides]
    groups = [([], [])]
    for end in sorted({*ids_by_end[0], *ids_by_end[1]}):
        for members, side in zip(groups[-1], ids_by_end):
            members += [side[end]] if end in side else []
        if end in ids_by_end[0] and end in ids_by_end[1]:
            groups.append(([], []))
    return groups[:-1]


def reference_alignment(rows, libraries) -> tuple[list[tuple], dict]:
    groups_by_doc = [reference_alignment_groups(text, *libraries) for _, text in rows]
    links_by_doc = []
    for groups in groups_by_doc:
        links_by_doc.append(Counter())
        for sides in groups:
            for (a_id, a_count), (b_id, b_count) in product(
                *(Counter(side).items() for side in sides)
            ):
                links_by_doc[-1][a_id, b_id] += a_count * b_count
    pair_counts = Counter(pair for links in links_by_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    doc_rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * pair_counts[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc)
    ]
    return doc_rows, {
        (*pair, n, n == max_counts[pair[0]]) for pair, n in pair_counts.items()
    }


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6)), min_size=1, max_size=20)
)
def test_coalesce_intervals_groups_overlapping_intervals(intervals):
    starts, lengths = np.array(intervals).T
    boundaries = {
        x for x in starts if not ((starts < x) & (x < starts + lengths)).any()
    }

    groups = coalesce_intervals(starts, starts + lengths, np.zeros(len(starts)))

    assert list(groups) == [sum(x <= start for x in boundaries) - 1 for start in starts]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("a's  \n\t\x1c\x85  　é1.", max_size=300), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(
    byte_vocabulary, libraries, texts
):
    actual = list_array(*byte_vocabulary.encode(pa.array(texts))).to_pylist()
    assert actual == [
        libraries[0].encode(f" {t}", add_special_tokens=False).ids for t in texts
    ]


def test_load_rejects_non_byte_level_tokenizer(spark, tokenizer_folder):
    with pytest.raises(ValueError, match="byte-level"):
        ByteVocabulary.load(spark, tokenizer_folder / queries.VOCABULARY_FILE)


@pytest.mark.parametrize("broadcast_rows", [10**6, 10], ids=["broadcast", "joined"])
def test_groups_counts_and_scores_match_reference(
    aligned, libraries, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "_LOT_ROWS", 20)
    expected_documents, expected_pairs = reference_alignment(ROWS, libraries)

    pairs = count_linked_pairs(aligned)
    scored = score_links(aligned, pairs, broadcast_rows)

    assert set(collect_tuples(pairs)) == expected_pairs
    assert Counter(
        collect_tuples(scored.select(*COUNT_COLUMNS, format_alignment()))
    ) == Counter(expected_documents)
    assert ("ArrowEvalPython" in get_executed_plan(scored)) == (broadcast_rows > 10)


def test_chunking_long_text_does_not_change_results(
    byte_vocabulary, piece_vocabulary, monkeypatch
):
    def run_alignment(text: str) -> list:
        doc = pa.record_batch({"doc_id": [1], "text": [text]})
        (aligned,) = token_alignment._align_batches(
            byte_vocabulary, piece_vocabulary, [doc]
        )
        pairs = pa.Table.from_batches(
            token_alignment._count_documents_per_pair([aligned]), PAIRS_SCHEMA
        )
        entries = pairs.append_column(
            "is_best", [pairs["key"].to_numpy() % 2 == 0]
        ).sort_by("key")
        scores = token_alignment._PairCountLookup(entries)(aligned)
        return [
            aligned,
            entries,
            scores,
            token_alignment._format_alignment_batch(aligned),
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        f"{generate_text(2, 30)} ",
        f"{generate_text(3, 30)} ▁ end",
        "",
    ]
    unchunked = list(map(run_alignment, texts))

    monkeypatch.setattr(token_alignment, "_TEXT_AT_ONCE", 9)
    monkeypatch.setattr(token_alignment, "_TOKENS_AT_ONCE", 20)

    assert list(map(run_alignment, texts)) == unchunked


def test_counts_billions_of_links_without_materializing_them(spark):
    def pack_uint32(values):
        return np.array(values, "<u4").tobytes()

    packed_columns = map(
        pack_uint32, ([7, 8] * 50_000, [9] * 60_000, [100_000], [60_000])
    )
    aligned = spark.createDataFrame(
        [tuple(packed_columns)], ["a_ids", "b_ids", "a_sizes", "b_sizes"]
    )
    pairs = count_linked_pairs(aligned)

    assert sorted(collect_tuples(pairs)) == [(7, 9, 1, True), (8, 9, 1, True)]
    assert collect_tuples(
        score_links(aligned, pairs.filter("a_id = 7")), "count_sum"
    ) == [(3 * 10**9,)]


def test_token_alignments_query_matches_reference(spark, data_root, libraries):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected, _ = reference_alignment(
        list(zip(table["doc_id"], table["text"])), libraries
    )

    actual = collect_tuples(queries.token_alignments(spark, str(data_root / "sf0.001")))

    expected_hashed = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in expected
    ]
    assert sorted(actual) == sorted(expected_hashed)


def test_empty_input_and_invalid_utf8_produce_no_tokens(
    spark, byte_vocabulary, piece_vocabulary
):
    # Deliberately corrupted test data: 0xFF is not valid UTF-8.
    invalid_docs = spark.sql("SELECT 1 AS doc_id, STRING(X'61FF') AS text")
    for docs, expected in (
        (invalid_docs, [(1, 0, 0, 0, 0, 0, 0)]),
        (invalid_docs.limit(0), []),
    ):
        aligned = align_tokens(docs, byte_vocabulary, piece_vocabulary)
        assert (
            collect_tuples(
                score_links(aligned, count_linked_pairs(aligned)), *COUNT_COLUMNS
            )
            == expected
        )
