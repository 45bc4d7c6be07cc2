"""Tests for the generic operators against brute force; a third of the rows share a key and time."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import assert_same_rows, df_from_tuples, collect_tuples
from tripmart.operators import constraints, intervals, sampling, skew
from tripmart.operators.constraints import Key
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.operators.pruning import build_range_predicate, build_id_predicate
from tripmart.operators.ranking import pareto, top_per_group
from tripmart.operators.running import exact_quantiles, running_sums
from tripmart.operators.series import fill_series
from tripmart.runtime import session_setting


def make_events() -> list[tuple[int, int, int, int]]:
    rng = random.Random(3)
    events = []
    for n in range(600):
        start = rng.randrange(-3, 3) * 86_400 + rng.randrange(-8, 8) * 300
        duration = rng.choice([1, 300, 900, 100_000])
        events.append(
            (n, rng.randrange(3), start, start + duration) if n % 3 else (n, 0, 0, 300)
        )
    return events


EVENTS = make_events()


@pytest.fixture
def events(spark):
    """Yield the events in several partitions, with AQE coalescing of small partitions disabled."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield df_from_tuples(
            spark, "id bigint, key int, start bigint, end bigint", EVENTS
        ).repartition(5)


def test_rows_are_numbered_across_partitions(events):
    ordered_df = freeze_order(events, "start", "id")
    numbered_df = number_rows(
        number_rows(ordered_df, "place").filter("key = 2"), "place_in_key"
    )

    numbered_events = enumerate(
        sorted(EVENTS, key=lambda event: (event[2], event[0])), 1
    )
    expected = [
        (event[0], row_number) for row_number, event in numbered_events if event[1] == 2
    ]
    assert ordered_df.rdd.getNumPartitions() > 4
    assert collect_tuples(numbered_df, "id", "place", "place_in_key") == [
        (*pair, n) for n, pair in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    events, monkeypatch, capsys, how, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    lookup_df = df_from_tuples(
        events.sparkSession, "key int, name string", [(0, "hot"), (2, "rare")]
    )

    joined_df = skew.join_lookup(events, lookup_df, ["key"], how)

    joined_df.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(joined_df, events.join(lookup_df, "key", how))


@pytest.mark.parametrize("counts", [None, "uses"], ids=["searched", "counted"])
def test_large_lookup_is_salted_only_for_hot_keys(spark, monkeypatch, counts):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("INT(id) AS key", "id + 1 AS next")
    lookup_df = lookup_df.selectExpr(
        "*", "IF(key = 7, 10001, INT(key % 3 > 0)) AS uses"
    )

    joined_df = skew.join_lookup(skewed_df, lookup_df, ["key"], "inner", counts).filter(
        "next = key + 1"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        key_partitions_df = joined_df.selectExpr("key", "spark_partition_id()")
        key_partitions = collect_tuples(key_partitions_df)
    plan_nodes = [key_partitions_df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += map(node.children().apply, range(node.children().size()))
    (generate_node,) = (node for node in plan_nodes if node.nodeName() == "Generate")

    assert (
        len(key_partitions) == 30_000
        and len({partition_id for key, partition_id in key_partitions if key == 7}) > 1
    )
    assert (
        generate_node.longMetric("numOutputRows").value() <= 30_000 + 100 * skew.SALTS
    )


def test_id_predicate_keeps_all_target_ids_and_prunes_wide_gaps(spark):
    target_ids = [-(2**63), 5, 6, 2**63 - 1, *range(2**30, 2**32, 2**25)]
    predicate = build_id_predicate(
        df_from_tuples(spark, "id bigint", zip([*target_ids, None])), "id"
    )
    candidates_df = df_from_tuples(spark, "id bigint", zip([*target_ids, 2**29, 2**40]))

    assert collect_tuples(candidates_df.filter(predicate)) == list(zip(target_ids))
    assert (
        predicate.count("BETWEEN") == 32 and build_range_predicate("id", []) == "false"
    )


def test_violations_are_counted_without_exploding_rows(spark, capsys):
    df = df_from_tuples(
        spark, "a int, b int, amount int", [(1, 1, None), (1, 2, 3), (None, 2, 4)]
    )
    dimension_df = spark.range(2)

    violations_df = constraints.count_violations(
        df, {"a": dimension_df, "b": dimension_df}, ["amount"]
    )

    violations_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert collect_tuples(violations_df, "a", "b", "amount") == [(1, 2, 1)]


def test_running_sums_accumulate_across_buckets(events):
    sums_df = running_sums(events, ["key"], "start", "floor(start / 1000)", ["id"])
    for row in sums_df.collect():
        key_events = [event for event in EVENTS if event[1] == row.key]
        assert row.running_id == sum(
            event_id for event_id, _, start, _ in key_events if start <= row.start
        )
        assert row.total_id == sum(event_id for event_id, *_ in key_events)


def test_exact_quantiles_match_nearest_rank(events):
    levels = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    quantile_rows = exact_quantiles(
        events, ["key"], "end", levels, band_width=500
    ).collect()

    assert len(quantile_rows) == 3
    for row in quantile_rows:
        values = sorted(end for _, key, _, end in EVENTS if key == row.key)
        assert row.size == len(values)
        assert all(
            row[name] == values[math.ceil(q * row.size) - 1]
            for name, q in levels.items()
        )


def test_timeline_has_one_row_per_key_and_tick(events):
    starts = [(key, 2 * start + 1) for _, key, start, _ in EVENTS]
    ends = [(key, 2 * end) for _, key, _, end in EVENTS]

    def count_up_to(ticks, key, tick):
        return sum(k == key and t <= tick for k, t in ticks)

    assert sorted(
        collect_tuples(intervals.interval_timeline(events, ["key"], "start", "end"))
    ) == [
        (*point, count, count_up_to(starts, *point), count_up_to(ends, *point))
        for point, count in sorted(Counter(starts + ends).items())
    ]


@pytest.mark.parametrize(
    "limit", [skew.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_overlap_counts_match_pairwise_comparison(events, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    overlaps_df = intervals.count_overlaps(events, "id", ["key"], "start", "end")

    def count_expected_overlaps(event_id, key, start, end):
        other_intervals = [
            (s, e) for other_id, k, s, e in EVENTS if k == key and other_id != event_id
        ]
        open_at_start = sum(s <= start < e for s, e in other_intervals)
        return (
            event_id,
            key,
            open_at_start,
            sum(s < end and e > start for s, e in other_intervals),
        )

    assert sorted(collect_tuples(overlaps_df)) == [
        count_expected_overlaps(*event) for event in EVENTS
    ]


@pytest.mark.parametrize("within", [0, 900, 200_000])
def test_join_next_event_matches_brute_force_search(events, within):
    ends_df, starts_df = (
        events.selectExpr("id", "key", f"{column} AS time")
        for column in ("end", "start")
    )
    joined_df = intervals.join_next_event(
        ends_df, starts_df, "id", ["key"], "time", within
    )

    def find_next_event(event_id, key, _, end):
        candidates = [
            (s, other_id)
            for other_id, k, s, _ in EVENTS
            if k == key and 0 <= s - end <= within
        ]
        return event_id, *min(candidates, default=(None, None))

    assert sorted(collect_tuples(joined_df, "id", "next_time", "next_id")) == [
        find_next_event(*e) for e in EVENTS
    ]


def test_nested_span_does_not_break_chain(spark):
    spans = [
        (None, 0, 100),
        (None, 10, 20),
        (None, 110, 110),
        (None, 121, 130),
        (1, 105, 105),
    ]
    spans_df = df_from_tuples(
        spark, "key int, first_time bigint, last_time bigint", spans
    )
    chained_df = intervals.chain_spans(spans_df, ["key"], gap=10).orderBy(
        "key", "first_time"
    )
    assert collect_tuples(chained_df, "chain") == [(1,), (1,), (1,), (2,), (1,)]


def reference_chains(spans, gap: int) -> list[tuple]:
    chains = []
    for key, start, end, count, min_value in sorted(
        spans, key=lambda span: (str(span[0]), span[1])
    ):
        if chains and chains[-1][0] == key and start - chains[-1][2] <= gap:
            _, start, prev_end, prev_count, prev_min = chains.pop()
            end = max(end, prev_end)
            count = count + prev_count
            min_value = min(min_value, prev_min)
        chains.append((key, start, end, count, min_value))
    return chains


@pytest.mark.parametrize(("gap", "band"), [(0, 10), (3, 50), (12, 5), (3, 10**6)])
def test_merge_spans_is_independent_of_bucket_boundaries(spark, gap, band):
    rng, spans = random.Random(gap), []
    for n in range(900):
        start = rng.randrange(-3000, 3000)
        duration = rng.choice([0] * 20 + [1, 2, 10, 170])
        spans.append((rng.choice([None, 1, 1, 2]), start, start + duration, 1, n))
    spans += spans[:20]
    schema = "key int, first_time bigint, last_time bigint, n bigint, lowest bigint"
    spans_df = df_from_tuples(spark, schema, spans)
    aggregations = {"n": "sum", "lowest": "min"}

    merged_df = intervals.merge_spans(spans_df, ["key"], gap, aggregations, band=band)
    pairs_df = intervals.merge_spans(
        spans_df, ["key"], gap, aggregations, having="n = 2", band=band
    )

    expected = reference_chains(spans, gap)
    assert Counter(collect_tuples(merged_df)) == Counter(expected)
    assert Counter(collect_tuples(pairs_df)) == Counter(
        chain for chain in expected if chain[3] == 2
    )
    assert intervals.merge_spans(
        spans_df.limit(0), ["key"], gap, aggregations
    ).isEmpty()


def test_merge_spans_bounds_window_partition_size_for_long_chain(spark, monkeypatch):
    max_group_sizes = []
    original_chain_spans = intervals.chain_spans

    def spy_chain_spans(spans, key, gap):
        max_group_sizes.append(
            spans.groupBy(*key).count().selectExpr("max(count)").first()[0]
        )
        return original_chain_spans(spans, key, gap)

    monkeypatch.setattr(intervals, "chain_spans", spy_chain_spans)
    minutes_df = spark.range(-50 * 1440, 50 * 1440).selectExpr(
        "1 AS key", "60 * id AS time"
    )
    spans_df = intervals.aggregate_slot_spans(
        minutes_df, ["key"], "time", 60, {"n": "count(*)"}
    )

    chains_df = intervals.merge_spans(spans_df, ["key"], 60, {"n": "sum"})

    assert collect_tuples(chains_df) == [
        (1, -50 * 86_400, 50 * 86_400 - 60, 100 * 1440)
    ]
    assert max(max_group_sizes) <= 1440
    slots_df = intervals.explode_chain_slots(chains_df, 60)
    assert sorted(collect_tuples(slots_df, "slot")) == sorted(
        collect_tuples(spans_df, "slot")
    )


def test_fill_series_zero_fills_gaps_over_full_range(spark):
    points = [(1, 20, 7), (None, 0, 1), (None, 30, None)]
    df = df_from_tuples(spark, "key int, at bigint, n int", points)
    filled_df = fill_series(df, ["key"], "at", range(0, 40, 10)).orderBy("key", "at")
    assert [n for (n,) in collect_tuples(filled_df, "n")] == [1, 0, 0, None, 0, 0, 7, 0]


@pytest.mark.parametrize("k", [3, 1200])
def test_returns_top_k_rows_per_group(spark, k):
    df = spark.range(3000).selectExpr("id", "id < 2 AS is_small")
    top_df = top_per_group(df, ["is_small"], "id DESC", k)
    expected_large_group = {(2999 - n, n + 1) for n in range(k)}
    assert (
        set(collect_tuples(top_df, "id", "place"))
        == {(1, 1), (0, 2)} | expected_large_group
    )


@pytest.mark.parametrize(
    ("totals", "leading"),
    [
        ({"a": 35, "b": 35, "c": 30}, ["a", "b"]),
        ({"b": 40, "a": 40, "c": 20}, ["a"]),
        ({"a": 71, "b": 29}, []),
        ({"a": 5, "b": -5}, []),
        ({"a": -30, "b": -70}, ["a"]),
    ],
)
def test_pareto_stops_before_cumulative_share_exceeds_threshold(spark, totals, leading):
    df = df_from_tuples(spark, "name string, total bigint", totals.items())
    assert [
        row.name for row in pareto(df, "name", "total", Decimal("0.7")).collect()
    ] == leading


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(events):
    def collect_sample(df, seed):
        return set(collect_tuples(sampling.sample_exactly(df, 50, seed, ["id"])))

    sample = collect_sample(events, 1)
    assert len(sample) == 50 and sample < set(EVENTS)
    assert (
        collect_sample(events.orderBy("end").coalesce(1), 1)
        == sample
        != collect_sample(events, 2)
    )
    assert sampling.sample_exactly(events, 600, 1, ["id"]).count() == 600


def test_sample_is_unchanged_when_candidate_pool_is_too_small(events, monkeypatch):
    def collect_samples():
        return (
            set(collect_tuples(sampling.sample_exactly(events, 50, 1, ["id"]))),
            set(
                collect_tuples(sampling.sample_strata(events, ["key"], 200, 1, ["id"]))
            ),
        )

    expected = collect_samples()
    monkeypatch.setattr(sampling, "_expected_candidates", lambda size: size // 2)
    assert collect_samples() == expected


def test_sample_weights_sum_to_stratum_size(events):
    sample = sampling.sample_strata(events, ["key"], 200, 1, ["id"]).collect()
    for key, size in Counter(event[1] for event in EVENTS).items():
        weights = [row.weight for row in sample if row.key == key]
        assert (len(weights), sum(weights)) == (min(size, 200), pytest.approx(size))


def test_unique_key_check_counts_duplicates_and_distinguishes_composite_keys(spark):
    values = [
        (1, "a:", "b"),
        (1, "a", ":b"),
        (1, "a", ":b"),
        (None, "A", ":b"),
        (None, None, ""),
    ]
    df = df_from_tuples(spark, "id int, x string, y string", values)
    keys = {"id": Key(df, ["id"]), "pair": Key(df, ["x", "y"])}
    keys["none"] = Key(df.limit(0), ["x"])
    assert sorted(collect_tuples(constraints.check_unique_keys(keys))) == [
        ("id", 2, 3, 1, 2),
        ("none", 0, 0, 0, 0),
        ("pair", 1, 4, 1, 1),
    ]


def test_unique_id_check_detects_all_duplicates(spark):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), 63, 63, -1, None]
    result_df = constraints.check_unique_ids(
        df_from_tuples(spark, "id bigint", zip(ids)), "id"
    )
    assert collect_tuples(result_df) == [(len(ids), 4)]


def test_foreign_key_check_counts_orphans_and_nulls(spark):
    fact_df = df_from_tuples(spark, "key int", zip([1, 1, 2, 9, 9, None]))
    dimension_df = df_from_tuples(spark, "key bigint", zip([1, 1, 2, 3, None]))
    result_df = constraints.check_foreign_keys(
        {"link": (Key(fact_df, ["key"]), Key(dimension_df, ["key"]))}
    )
    assert collect_tuples(result_df) == [("link", 6, 3, 2)]


def test_column_length_check_counts_characters_not_bytes(spark):
    df = df_from_tuples(
        spark, "name string, n int", [("é𝒁", None), ("abc", 1), ("", 1), (None, 1)]
    )
    assert collect_tuples(constraints.check_columns(df, {"name": 2, "n": None})) == [
        ("name", 2, 4, 1, 1),
        ("n", None, 4, 1, 0),
    ]
