"""Interval overlap counts, as-of joins and sessionization without pairwise row comparisons.

Times are integer seconds. Rows are pre-aggregated to distinct keys and times, so window sorts are
bounded by the time range rather than the row count. Results are joined back with one match per
row, and hot timestamps are salted to avoid skew. ``id_col`` names a unique column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripmart.functions.clock import DAY, floor_to
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.running import running_sums
from tripmart.operators.skew import join_lookup, salt_sql
from tripmart.runtime import materialize

_SLOTS_PER_BATCH = 1024


def interval_timeline(
    rows: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count start or end ``events`` per key and ``tick``, with running ``started`` and ``ended``.

    Each second maps to an even tick for ends and an odd tick for starts, so adjacent intervals
    do not overlap.
    """
    events = rows.selectExpr(*key, f"stack(2, 2 * {start} + 1, 2 * {end}) AS tick")
    counts = aggregate(events.groupBy(*key, "tick"), events="count(*)")
    counts = with_sql_columns(counts, starts="events * (tick & 1)")
    cumulative = running_sums(
        counts, key, "tick", floor_to("tick", 2 * DAY), ["events", "starts"]
    )
    return cumulative.selectExpr(
        *key,
        "tick",
        "events",
        "running_starts started",
        "running_events - running_starts ended",
    )


def count_overlaps(
    rows: DataFrame, id_col: str, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Count the overlaps of each interval ``[start, end)`` with others of the same non-null key.

    Returns the ID and key with ``open_at_start`` (other intervals active at its start) and
    ``overlapping`` (those that intersect it). Both are cumulative starts minus cumulative ends.
    """
    timeline = materialize(interval_timeline(rows, key, start, end))
    starts = timeline.filter("tick & 1 = 1")
    ends = timeline.filter("tick & 1 = 0")
    start_counts = starts.selectExpr(
        *key, "tick AS opens", "events AS opening", "started", "ended"
    )
    end_counts = ends.selectExpr(
        *key, "tick AS closes", "events AS closing", "started AS met"
    )

    ticks = rows.selectExpr(
        id_col, *key, f"2 * {start} + 1 AS opens", f"2 * {end} AS closes"
    )
    joined = join_lookup(
        ticks, start_counts, [*key, "opens"], "inner", counts="opening"
    )
    return join_lookup(
        joined, end_counts, [*key, "closes"], "inner", counts="closing"
    ).selectExpr(
        id_col,
        *key,
        "started - ended - 1 AS open_at_start",
        "met - ended - 1 AS overlapping",
    )


def join_next_event(
    rows: DataFrame,
    events: DataFrame,
    id_col: str,
    key: Sequence[str],
    time: str,
    tolerance: int,
) -> DataFrame:
    """Forward as-of join each row to its key's earliest event, 0 to ``tolerance`` seconds later.

    Both sides have the columns ``id_col``, ``key`` and ``time``; null keys never match. Adds
    ``next_time`` and ``next_id`` (the lowest event ID at that time), both null if unmatched.
    """
    bucket_width = max(tolerance, DAY)
    join_keys = [*key, time, "salt"]
    salted_rows = with_sql_columns(rows, salt=salt_sql(id_col))
    probe_points = salted_rows.selectExpr(*join_keys, "NULL AS event_id")
    event_points = events.selectExpr(*key, time, "-1 AS salt", f"{id_col} AS event_id")
    timeline = aggregate(
        probe_points.union(event_points).dropna(subset=join_keys).groupBy(*join_keys),
        event_id="min(event_id)",
    )
    # Replicate events near a bucket's start into the previous bucket, whose last rows may match.
    last_bucket = floor_to(time, bucket_width)
    first_bucket = floor_to(
        f"{time} - IF(event_id IS NULL, 0, {tolerance})", bucket_width
    )
    bucketed = with_sql_columns(
        timeline,
        band=f"explode(sequence({first_bucket}, {last_bucket}, {bucket_width}))",
    )
    # Scan in descending time order, with events sorted before probe rows of the same second.
    window = f"PARTITION BY band, {', '.join(key)} ORDER BY {time} DESC, salt ROWS UNBOUNDED PRECEDING"
    matches = with_sql_columns(
        bucketed,
        next_time=f"min(IF(event_id IS NULL, NULL, {time})) OVER ({window})",
        next_id=f"last(event_id, true) OVER ({window})",
    ).filter(f"event_id IS NULL AND next_time - {time} <= {tolerance}")
    next_events = matches.select(*join_keys, "next_time", "next_id")
    return salted_rows.join(next_events.hint("merge"), join_keys, "left").drop("salt")


def time_slot_sql(time: str, gap: int) -> str:
    """Return SQL that floors ``time`` to a slot in which all times are at most ``gap`` apart."""
    return floor_to(time, gap + 1)


def aggregate_slot_spans(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    gap: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Aggregate rows per key and ``slot`` into ``first_time``, ``last_time`` and the measures."""
    slots = with_sql_columns(rows, slot=time_slot_sql(time, gap)).groupBy(*key, "slot")
    return aggregate(
        slots, first_time=f"min({time})", last_time=f"max({time})", **measures
    )


def chain_spans(spans: DataFrame, key: Sequence[str], gap: int) -> DataFrame:
    """Sessionize spans per key, giving those at most ``gap`` apart the same ``chain`` number.

    Spans run from ``first_time`` to ``last_time`` and may overlap or contain each other. A single
    task sorts all spans of a key, so use ``merge_spans`` for keys with a long history.
    """
    window = f"PARTITION BY {', '.join(key)} ORDER BY first_time, last_time"
    prev_max_end = f"max(last_time) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = with_sql_columns(
        spans, chain=f"IF(first_time - {prev_max_end} <= {gap}, 0, 1)"
    )
    return with_sql_columns(flagged, chain=f"sum(chain) OVER ({window})")


def merge_spans(
    spans: DataFrame,
    key: Sequence[str],
    gap: int,
    aggregations: Mapping[str, str],
    having: str = "true",
    band: int = DAY,
) -> DataFrame:
    """Merge each ``chain_spans`` chain into one row: key, ``first_time``, ``last_time``, measures.

    ``aggregations`` maps each measure column to ``sum``, ``min`` or ``max``. Only chains that
    satisfy the ``having`` predicate are returned. Null keys compare equal.

    Spans are split into time buckets of ``band`` seconds and chained per key and bucket. Only a
    bucket's first and last chains can continue into another, so a task sorts either one bucket of
    a key or two rows per bucket, even if a single chain covers the entire history.
    """
    agg_funcs = {"first_time": "min", "last_time": "max", **aggregations}

    def merge_per_bucket(segments: DataFrame) -> DataFrame:
        chains = chain_spans(segments, [*key, "_band"], gap).groupBy(
            *key, "_band", "chain"
        )
        return aggregate(
            chains, **{c: f"{fn}({c})" for c, fn in agg_funcs.items()}
        ).drop("chain")

    # Segments of a split span are adjacent, so they merge again. Only the first keeps the measures.
    split_spans = with_sql_columns(
        _explode_bands(spans, band),
        first_time="greatest(first_time, _band)",
        last_time=f"least(last_time, _band + {band})",
        **{
            column: f"IF(first_time >= _band, {column}, NULL)"
            for column in aggregations
        },
    )
    near_boundary = (
        f"first_time - {gap} <= _band OR last_time + {gap} >= _band + {band}"
    )
    partial_chains = merge_per_bucket(split_spans).filter(
        f"{near_boundary} OR ({having})"
    )
    return (
        merge_per_bucket(
            with_sql_columns(partial_chains, _band=f"IF({near_boundary}, NULL, _band)")
        )
        .drop("_band")
        .filter(having)
    )


def explode_chain_slots(chains: DataFrame, gap: int) -> DataFrame:
    """Explode chains into one row per ``slot``, so source rows can equi-join to their chain.

    A chain built from ``aggregate_slot_spans`` has a row in every slot from its first to its last,
    and shares no slot with another chain.
    """
    band = _SLOTS_PER_BATCH * (gap + 1)
    first_slot = f"greatest({time_slot_sql('first_time', gap)}, _band)"
    slots = f"explode(sequence({first_slot}, least(last_time, _band + {band - 1}), {gap + 1}))"
    return with_sql_columns(_explode_bands(chains, band), slot=slots).drop("_band")


def _explode_bands(spans: DataFrame, band: int) -> DataFrame:
    """Explode spans into one row per time bucket they touch, with the bucket start as ``_band``."""
    first_bucket = floor_to("first_time", band)
    last_bucket = floor_to("last_time", band)
    return with_sql_columns(
        spans, _band=f"explode(sequence({first_bucket}, {last_bucket}, {band}))"
    )
