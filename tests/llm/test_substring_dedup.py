"""Tests for substring deduplication against a brute-force count of every sliding window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support import collect_tuples
from tripmart.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(rows, window: int) -> Counter:
    words_by_doc = [split_words(text) for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_positions = {
            n + i
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(window)
        }
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        result[
            doc_id,
            remaining_words,
            len(words),
            len(removed_positions),
            frozenset(removed_positions),
        ] += 1
    return result


@pytest.mark.parametrize(
    ("window", "costs"),
    [
        (35, (8, 20_000)),
        (35, (8, 10**9)),
        (6, (1, 50_000)),
        (1, (8, 50_000)),
        (35, (12, 8000, 3)),
    ],
    ids=["lots", "one lot", "short", "single words", "three hops"],
)
def test_removes_exactly_the_words_in_repeated_windows(spark, window, costs):
    rng = random.Random(window)
    source_words = generate_text(0, 4000).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_words))
        return " ".join(
            source_words[start : start + rng.choice([9, 18, 34, 35, 36, 80])]
        )

    shared_words = generate_text(7, 35).split()
    rows = [
        (n, f"{sample_excerpt()}\n{generate_text(100 + n, n % 3)}\t{sample_excerpt()}")
        for n in range(90)
    ]
    rows += [
        (100 + n, f"{generate_text(300 + n, 5)} {generate_text(5, 40)}")
        for n in range(50)
    ]
    rows += [
        (200, "ha " * 35),
        (201, "ho " * 36),
        (202, f"{generate_text(6, 35)} and {generate_text(6, 35)}"),
    ]
    rows += [
        (203, " ".join(shared_words[:20])),
        (204, " ".join(shared_words[20:])),
        (205, " ".join(shared_words)),
    ]
    rows += [
        *EDGE_CASE_DOCS,
        *[(206, generate_text(8, 30))] * 200,
        *[(207, generate_text(9, 40))] * 200,
    ]

    deduped_df = remove_repeated_passages(documents(spark, rows), window, *costs)

    actual = Counter(
        (
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            row.n_removed,
            frozenset(n for span in row.removed for n in range(*span)),
        )
        for row in deduped_df.collect()
    )
    assert actual == reference_substring_dedup(rows, window)


def test_preserves_remaining_whitespace_and_shuffles_text_once(spark, tmp_path):
    documents(spark, [(1, " é\n\na b  c\td a b"), (2, "a\nb")]).write.parquet(
        f"{tmp_path}/docs"
    )

    deduped_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"), 2, 1)

    assert sorted(row[:2] for row in collect_tuples(deduped_df)) == [
        (1, " é\n\nc\td "),
        (2, ""),
    ]
    plan = get_executed_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert plan.count("InArrow") == 1
    assert "Bucketed: true" in plan and "partitioning(lot" not in plan


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 50))]])
def test_prefix_doubling_handles_input_without_repeats(spark, rows):
    deduped_df = remove_repeated_passages(documents(spark, rows), 35)
    assert collect_tuples(deduped_df, "text", "n_removed") == [
        (text or "", 0) for _, text in rows
    ]
