"""Streaming jobs that track demand per pickup zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import clock, numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.intervals import merge_spans, aggregate_slot_spans
from tripmart.runtime import materialize
from tripmart.sources.store import Draft, Partitioning, Table, TableStore
from tripmart.streaming.feeds import start_store_sink
from tripmart.warehouse.staging import valid_trips

DEMAND_WINDOWS = Table(
    "demand_windows",
    ("pulocationid", "window_start"),
    Partitioning("window_day", clock.date_key("window_start")),
    sorted_by=("pulocationid", "window_start"),
)
PICKUP_BURSTS = Table(
    "pickup_bursts",
    partitioning=Partitioning("last_day", clock.date_key("last_pickup")),
    sorted_by=("pulocationid", "first_pickup"),
)

WINDOW_SECONDS = clock.HOUR
SLIDE_SECONDS = 15 * clock.MINUTE

_OUT_OF_BOUNDS_TRIPS_KEY = "untimely_trips"
# Store property holding the earliest burst start day of each pickup_bursts partition.
_BURST_STARTS = "pickup_burst_starts"


def stream_zone_demand(
    raw: DataFrame,
    store: TableStore,
    *,
    timely_hours: int = 6,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trip counts and revenue per zone in one-hour windows sliding every 15 minutes.

    Only trips received within ``timely_hours`` after pickup are included; the rest are counted as
    out of bounds. Counts and sums are additive, so each batch is aggregated separately and merged
    into the stored windows of the affected days.
    """
    first_window_start = f"quarter - {WINDOW_SECONDS - SLIDE_SECONDS}"

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        slot_totals = materialize(
            aggregate(
                batch.groupBy("pulocationid", "quarter"),
                trips="count(*)",
                revenue=numbers.exact_sum("total_amount"),
            )
        )
        out_of_bounds = (
            aggregate(slot_totals.filter("quarter IS NULL"), trips="sum(trips)")
            .first()
            .trips
        )
        draft.properties[_OUT_OF_BOUNDS_TRIPS_KEY] = draft.properties.get(
            _OUT_OF_BOUNDS_TRIPS_KEY, 0
        ) + (out_of_bounds or 0)

        window_starts = (
            f"explode(sequence({first_window_start}, quarter, {SLIDE_SECONDS}))"
        )
        partial_totals = with_sql_columns(slot_totals, start=window_starts).selectExpr(
            "pulocationid",
            f"{clock.from_seconds('start')} AS window_start",
            f"{clock.from_seconds(f'start + {WINDOW_SECONDS}')} AS window_end",
            "trips",
            "revenue",
        )
        days = set()
        if DEMAND_WINDOWS in draft:
            days = DEMAND_WINDOWS.partitioning.values_in(partial_totals)
            partial_totals = partial_totals.union(draft.read(DEMAND_WINDOWS, days))
        windows = aggregate(
            partial_totals.groupBy(*DEMAND_WINDOWS.key, "window_end"),
            trips="sum(trips)",
            revenue=numbers.sum_of_sums("revenue"),
        )
        draft.replace_partitions(DEMAND_WINDOWS, days, windows)

    delay = f"received_at - {clock.from_seconds('pickup_second')}"
    is_on_time = f"{delay} BETWEEN INTERVAL '0' HOUR AND INTERVAL '{timely_hours}' HOUR"
    trips_with_zone = valid_trips(raw, "total_amount").dropna(subset="pulocationid")
    trips = trips_with_zone.selectExpr(
        "pulocationid",
        f"IF({is_on_time}, {clock.floor_to('pickup_second', SLIDE_SECONDS)}, NULL) AS quarter",
        "total_amount",
    )
    return start_store_sink(store, "zone_demand", trips, process_batch, every=every)


def zone_demand(store: TableStore) -> DataFrame:
    """Return the stored window aggregates of on-time trips."""
    return store.read(DEMAND_WINDOWS)


def count_out_of_bounds_trips(store: TableStore) -> int:
    """Return the number of trips excluded so far for being received too late or before pickup."""
    return store.snapshot().properties.get(_OUT_OF_BOUNDS_TRIPS_KEY, 0)


def stream_pickup_bursts(
    raw: DataFrame, store: TableStore, *, max_gap: int = 600, every: str | None = None
) -> StreamingQuery:
    """Sessionize each zone's pickups into bursts with gaps of at most ``max_gap`` seconds.

    A late trip can bridge two existing bursts, so each batch is merged with the stored bursts of
    the days within ``max_gap`` of its pickups. Only spans are sorted (at most one per zone and
    ``max_gap`` slot), and each day is sorted separately, so a batch can cover years of data.
    """
    zone_key = ["pulocationid"]

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        slots = aggregate_slot_spans(
            batch, zone_key, "pickup_second", max_gap, {"trips": "count(*)"}
        )
        spans = slots.drop("slot")
        starts, affected = dict(draft.properties.get(_BURST_STARTS, [])), set()
        if PICKUP_BURSTS in draft:
            spans = materialize(spans)
            days = _days_within(spans, max_gap)
            affected = {
                end for end in starts if any(starts[end] <= day <= end for day in days)
            }
            stored_spans = draft.read(PICKUP_BURSTS, affected).selectExpr(
                *zone_key,
                f"{clock.to_epoch_seconds('first_pickup')} AS first_time",
                f"{clock.to_epoch_seconds('last_pickup')} AS last_time",
                "trips",
            )
            spans = spans.unionByName(stored_spans)
        bursts = merge_spans(spans, zone_key, max_gap, {"trips": "sum"}).selectExpr(
            *zone_key,
            f"{clock.from_seconds('first_time')} AS first_pickup",
            f"{clock.from_seconds('last_time')} AS last_pickup",
            "trips",
        )
        written = draft.replace_partitions(PICKUP_BURSTS, affected, bursts)
        by_day = with_sql_columns(
            written, last_day=PICKUP_BURSTS.partitioning.expression
        ).groupBy("last_day")
        updated_starts = aggregate(
            by_day, first_day=clock.date_key("min(first_pickup)")
        ).collect()
        unchanged_starts = [
            (end, start) for end, start in starts.items() if end not in affected
        ]
        draft.properties[_BURST_STARTS] = sorted(
            [*unchanged_starts, *map(tuple, updated_starts)]
        )

    pickups = (
        valid_trips(raw).dropna(subset=zone_key).select(*zone_key, "pickup_second")
    )
    return start_store_sink(store, "pickup_bursts", pickups, process_batch, every=every)


def _days_within(spans: DataFrame, gap: int) -> list[int]:
    """Return the days, as yyyymmdd, within ``gap`` seconds of any span."""
    first = clock.date_from_seconds(f"first_time - {gap}")
    last = clock.date_from_seconds(f"last_time + {gap}")
    days = spans.selectExpr(f"explode(sequence({first}, {last})) AS day").distinct()
    return [day for (day,) in days.selectExpr(clock.date_key("day")).collect()]
