"""Load staged trips as they are received, partitioned by pickup date.

Trips can arrive weeks late, so every load adds a small file to many older partitions. Compaction
merges these small files so that reading a partition opens only a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize, temporary_results
from tripmart.sources.compaction import compact
from tripmart.sources.store import Table, TableStore
from tripmart.warehouse.model import BY_PICKUP_DAY
from tripmart.warehouse.staging import stage_trips

RECEIVED_TRIPS = Table("received_trips", ("trip_id",), BY_PICKUP_DAY)
ROWS_PER_FILE = 1_000_000


def load_received_trips(
    store: TableStore, raw_trips: DataFrame, zones: DataFrame
) -> int:
    """Append new valid trips with their ``received_on`` date and return the number inserted.

    Trips are deduplicated against the table by id, so repeated or overlapping loads are safe, even
    after compaction. One job can load several received dates, each written to separate files.
    """
    with_received_date = with_sql_columns(raw_trips, received_on="DATE(received_at)")
    trips = stage_trips(
        with_received_date, zones, keep=["trip_id", "received_on"]
    ).drop("has_airport_fee")
    with temporary_results(store.spark), store.update() as draft:
        if RECEIVED_TRIPS in draft:
            existing_ids = draft.matching(RECEIVED_TRIPS, trips).select("trip_id")
            trips = trips.join(materialize(existing_ids), "trip_id", "left_anti")
        trips = with_sql_columns(trips, load="struct(received_on)")
        load_plan = with_sql_columns(
            aggregate(trips.groupBy("load"), size="count(*)"),
            tasks=f"ceil(size / {ROWS_PER_FILE})",
            last_task=f"sum(ceil(size / {ROWS_PER_FILE})) OVER (ORDER BY load)",
        )
        load_plan = materialize(load_plan)
        inserted_count, num_tasks = load_plan.selectExpr(
            "nvl(sum(size), 0)", "nvl(max(last_task), 1)"
        ).first()
        partition_id = expr("INT(last_task - pmod(hash(trip_id), tasks))")
        repartitioned = join_lookup(
            trips, load_plan, ["load"], counts="size"
        ).repartitionById(num_tasks, partition_id)
        draft.append(RECEIVED_TRIPS, repartitioned.drop(*load_plan.columns))
    return inserted_count


def compact_trips(store: TableStore, rows_per_file: int = ROWS_PER_FILE) -> set[int]:
    """Compact partitions with too many files, leaving rows unchanged, and return their date keys.

    Readers see the old files until all new ones are written. Replaced files written by this run are
    then deleted. Files from other runs are left for the owner to delete; see ``unused_folders``.
    """
    compacted_days = compact(store, RECEIVED_TRIPS, rows_per_file)
    store.remove_own_unused()
    return compacted_days


def summarize_pickup_days(store: TableStore) -> DataFrame:
    """Return the trip count, revenue, load count and file count for each pickup date."""
    trips = with_sql_columns(store.read(RECEIVED_TRIPS), file="input_file_name()")
    return aggregate(
        trips.groupBy("pickup_date_key"),
        trips="count(*)",
        revenue=numbers.exact_sum("total_amount"),
        loads="count(DISTINCT received_on)",
        files="count(DISTINCT file)",
    )
