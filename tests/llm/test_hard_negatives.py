"""Test the columnar scan and hard negative mining against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import get_executed_plan
from tests.support import collect_tuples
from tripmart.llm import hard_negatives
from tripmart.llm.hard_negatives import ScoreBand, ColumnBlock, mine_hard_negatives

BAND = ScoreBand(Fraction(3, 10), Fraction(9, 10))
IS_ANCHOR = "vec_id % 10 = 0"
SCHEMA = pa.schema(
    {"vec_id": "int64", "label": "string", "embedding": pa.list_(pa.float64())}
)
EDGE_CASE_VECTORS = [
    (None, "a", [1.0] * 20),
    (1000, None, [1.0] * 20),
    (1010, "a", None),
    (1020, "a", [1.0, None]),
    (1030, "a", [math.nan]),
    (1040, "b", [-math.inf]),
    (1050, "b", [1e300, 1.0]),
    (1060, "a", []),
    (1070, "b", [0.0] * 20),
    (1080, "a label of its own", [0.5] * 20),
    (-1090, "c", [0.5, -0.25]),
    (1100, "c", [1e6] * 21),
    (1101, "c", [9e5] * 21),
    (1102, "a", [5e5] * 21),
    *[(1110, "a", [0.25] * 20)] * 3,
    (1110, "b", [0.5] * 20),
]


def make_vectors_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    conflicting_columns = (
        lit(name).alias(name)
        for name in ("vector", "is_anchor", "block", "rank", "lot")
    )
    return spark.createDataFrame(table).repartition(3).select("*", *conflicting_columns)


def reference_hard_negatives(rows, num_positives: int, num_negatives: int) -> Counter:
    valid_rows = [
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = Counter()
    for anchor_id, anchor_label, anchor in {
        row for row in valid_rows if row[0] % 10 == 0
    }:
        ranked = sorted(
            (-sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in valid_rows
            if vec_id != anchor_id
        )
        ranked = [pair for pair in ranked if abs(pair[0]) < 2**63]
        negatives = [
            (vec_id, -score) for score, vec_id, same_label in ranked if not same_label
        ]
        for positive_score, positive_id in [
            (-s, n) for s, n, same_label in ranked if same_label
        ][:num_positives]:
            in_band = [
                (n, score)
                for n, score in negatives
                if 3 * positive_score <= 10 * score <= 9 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(in_band[:num_negatives], 1):
                triplets[
                    anchor_id, positive_id, rank, negative_id, positive_score, score
                ] += 1
    return triplets


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 200, 10**7]), st.integers(0, 40))
def test_scan_returns_top_k_per_score_window(seed, scale, dimension):
    rng = np.random.default_rng(seed)
    bounds = (scale * rng.random(dimension) ** 3).astype(np.int64) + 1
    anchor, *vectors = rng.integers(-bounds, bounds + 1, (120, dimension))
    scores = np.array(vectors) @ anchor
    eligible = rng.random(119) < 0.8
    windows = rng.choice(scores, (4, 2)).tolist()

    results = ColumnBlock(np.array(vectors)).search(anchor, eligible, windows, 5)

    for (low, high), (top_indices, top_scores) in zip(windows, results, strict=True):
        in_window = [
            (-scores[n], n)
            for n in range(119)
            if eligible[n] and low <= scores[n] <= high
        ]
        assert list(zip(-top_scores, top_indices)) == sorted(in_window)[:5]


def test_scan_prunes_most_values_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 100, (5000, 128))
    anchor = rng.permutation((10_000 * 0.6 ** np.arange(128)).astype(np.int64) + 1)
    block = ColumnBlock(vectors)

    ((top_indices, _),) = block.search(anchor, np.ones(5000, bool), [(0, 10**9)], 10)

    assert list(top_indices) == list(np.argsort(-vectors @ anchor)[:10])
    assert block.values_read < 0.15 * vectors.size


@pytest.mark.parametrize("tile", [(10**6, 1000), (900, 7)])
def test_hard_negatives_match_brute_force_reference(spark, tile):
    rng = random.Random(0)
    component_values = [-0.5, -0.001, 0.0, 0.25, 0.5]
    rows = [
        (n, rng.choice("aaabc"), rng.choices(component_values, k=20))
        for n in range(200)
    ]
    rows += [(200 + n, rng.choice("ab"), rows[0][2]) for n in range(100)]
    rows += [*EDGE_CASE_VECTORS, *[(2001, "c", [0.125] * 20)] * 60]

    result_df = mine_hard_negatives(
        make_vectors_df(spark, rows), expr(IS_ANCHOR), 3, 4, BAND, 256, *tile
    )

    expected = reference_hard_negatives(rows, 3, 4)
    assert Counter(collect_tuples(result_df)) == expected and {1060, 1100, -1090} < {
        row[0] for row in expected
    }
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_supports_any_vector_magnitude_when_score_fits_int64(spark):
    rng, large_value = random.Random(1), 2.0**100
    scales = [1.0] * 5 + [1e7, 1e13, 1e30]
    rows = [
        (n, rng.choice("ab"), [scale * rng.choice([-1, 0, 0.5, 1]) for _ in range(12)])
        for n, scale in enumerate(rng.choices(scales, k=150))
    ]
    # The first two terms of these rows' dot products far exceed 64 bits but cancel out.
    rows += [
        (200, "c", [large_value, large_value, 1.0]),
        (201, "c", [large_value, -large_value, 1000.0]),
    ]
    rows += [
        (202, "d", [-large_value, large_value, 500.0]),
        (203, "d", [-1e-30, 0.004, 400.0]),
    ]

    result_df = mine_hard_negatives(
        make_vectors_df(spark, rows), expr(IS_ANCHOR), 3, 4, BAND
    )

    expected = reference_hard_negatives(rows, 3, 4)
    assert Counter(collect_tuples(result_df)) == expected
    assert {(200, 201, 1, 202), (200, 201, 2, 203)} <= {row[:4] for row in expected}
    assert max(row[4] for row in expected) > 2**61


def test_single_outlier_does_not_disable_pruning(monkeypatch):
    rng, blocks = np.random.default_rng(0), []
    vectors = np.vstack([rng.integers(-100, 100, (5000, 128)), np.full(128, -(10**9))])
    anchor = rng.permutation((10_000 * 0.6 ** np.arange(128)).astype(np.int64) + 1)
    candidates = pa.table(
        {"vec_id": range(5001), "label": [0] * 5001, "vector": list(1.0 * vectors)}
    )
    anchor_row = {
        "anchor_id": -1,
        "anchor_digest": 0,
        "label": 0,
        "vector": 1.0 * anchor,
    }
    anchors = pa.Table.from_pylist([anchor_row | {"windows": [[0, 10**9]]}])

    def make_tracked_block(vectors: np.ndarray) -> ColumnBlock:
        blocks.append(ColumnBlock(vectors))
        return blocks[-1]

    monkeypatch.setattr(hard_negatives, "ColumnBlock", make_tracked_block)
    result = hard_negatives._scan_block(candidates, anchors, 10, True)

    assert result["vec_id"].to_pylist() == list(np.argsort(-vectors @ anchor)[:10])
    assert sum(block.values_read for block in blocks) < 0.15 * vectors.size


@pytest.mark.parametrize("rows", [[], EDGE_CASE_VECTORS[:7], [(1, "a", [1.0])]])
def test_returns_empty_output_without_valid_anchors(spark, rows):
    result_df = mine_hard_negatives(
        make_vectors_df(spark, rows), expr(IS_ANCHOR), 3, 4, BAND
    )
    assert result_df.collect() == [] and len(result_df.columns) == 6
