"""Test source mixing against a reference that uses exact fractions and sorts each source."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.llm.corpus import EDGE_CASE_DOCS, documents, split_words
from tests.support import df_from_tuples, collect_tuples
from tripmart.llm.mixing import assign_cyclic_weights, plan_mix

BUDGETS = (0.3, 1.5, 2.5)
SOURCES = ["hot"] * 6 + ["Zeta", "", "～", "𝒁", None]
RNG = random.Random(0)
ROWS = [
    *((n, "w " * RNG.randrange(40), RNG.choice(SOURCES)) for n in range(12_000)),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_DOCS),
    (20_000, None, "blank"),
]
WEIGHTS = {"": 5, "Zeta": 2, "blank": 1, "hot": 5, "odd": 2, "～": 1, "𝒁": 5, None: 2}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), BUDGETS)


def expected_targets(budget: float) -> dict:
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        remaining = Fraction(budget) * sizes.total() - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s in uncapped if shares[s] > 2 * sizes[s]
            }
        ):
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        capped |= newly_capped


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    assert dict(collect_tuples(assign_cyclic_weights(docs, (5, 2, 1)))) == WEIGHTS


@pytest.mark.parametrize("budget", BUDGETS)
def test_source_cutoffs_match_sort_based_reference(mix, budget):
    shares = mix.shares(budget).collect()
    sizes_by_source = defaultdict(Counter)
    sampled_sizes = Counter()
    for source_key, sample_key, size in collect_tuples(
        mix.measured, "key", "draw", "size"
    ):
        sizes_by_source[source_key[1:] if source_key else None][sample_key] += size
    for row in shares:
        sampled_sizes[row.source] += row.taken

    targets = {row.source: row.target for row in shares}
    assert targets == pytest.approx(expected_targets(budget))
    assert Counter((row.doc_id, row.size) for row in shares) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    assert all(row.taken <= 2 * row.size for row in shares)
    for source, sizes in sizes_by_source.items():
        cutoffs = accumulate([size for _, size in sorted(sizes.items())] * 2, initial=0)
        min_error = min(abs(cutoff - targets[source]) for cutoff in cutoffs)
        assert abs(sampled_sizes[source] - targets[source]) == pytest.approx(min_error)


def test_smaller_budget_yields_subset_regardless_of_partitioning(mix, docs):
    small_sample = Counter(collect_tuples(mix.take(docs, 0.3)))
    large_sample_df = mix.take(docs.repartition(7), 1.5)
    expected_copies = Counter()
    for doc_id, num_copies in collect_tuples(mix.shares(1.5), "doc_id", "copies"):
        expected_copies[(doc_id,)] += num_copies

    assert large_sample_df.dtypes == docs.dtypes
    assert small_sample and small_sample < Counter(collect_tuples(large_sample_df))
    assert Counter(collect_tuples(large_sample_df, "doc_id")) == expected_copies


def test_excludes_sources_without_positive_weight(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], "source")
    weights = df_from_tuples(
        spark, "source string, weight double", [("x", 0.5), ("y", -1.0)]
    )
    mix = plan_mix(docs, weights, [10], max_repeats=3)

    assert collect_tuples(mix.take(docs, 10), "doc_id") == [(1,)] * 3
    with pytest.raises(ValueError, match="planned for"):
        mix.shares(1)


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [], "source")
    mix = plan_mix(empty_df, assign_cyclic_weights(empty_df, [1]), [1])
    assert mix.shares(1).isEmpty() and mix.take(empty_df, 1).isEmpty()
