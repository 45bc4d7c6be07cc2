"""SCD Type 2 history of the zone lookup, so renaming a zone does not change historical reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import clock, labels, numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.ranking import first_per_group
from tripmart.schemas import ZONE_LABELS
from tripmart.sources.store import Table
from tripmart.warehouse.prepare import repair_zones
from tripmart.warehouse.staging import valid_trips

ZONE_HISTORY = Table("zone_history", ("locationid", "version_no"))


def zone_history(zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each zone's label history, with versions valid over ``[valid_from, valid_to)``.

    The original lookup row has no start date. If a zone changes several times in a day, the last
    change entered is used. Changes that leave the labels unchanged do not create a new version.
    """
    daily_changes = first_per_group(
        changes, ["locationid", "valid_from"], "change_id DESC"
    )
    zone_records = zones.unionByName(daily_changes, allowMissingColumns=True)
    window_sql = "(PARTITION BY locationid ORDER BY valid_from NULLS FIRST)"
    labels_struct = f"struct({', '.join(ZONE_LABELS)})"
    versions = with_sql_columns(
        zone_records, previous=f"lag({labels_struct}) OVER {window_sql}"
    )
    return versions.filter(f"NOT previous <=> {labels_struct}").selectExpr(
        "locationid",
        f"row_number() OVER {window_sql} AS version_no",
        *ZONE_LABELS,
        "valid_from",
        f"lead(valid_from) OVER {window_sql} AS valid_to",
        f"lead(valid_from) OVER {window_sql} IS NULL AS is_current",
    )


def revenue_by_zone_as_of(
    raw: DataFrame, history: DataFrame, outside: str = labels.OUTSIDE
) -> DataFrame:
    """Aggregate monthly trips and revenue by the pickup zone labels valid on the pickup date.

    Trips are pre-aggregated by zone and day to reduce the input to the range join.
    """
    daily_totals = aggregate(
        valid_trips(raw, "total_amount").groupBy("pulocationid", "pickup_date"),
        trips="count(*)",
        revenue=numbers.exact_sum("total_amount"),
    )
    join_condition = expr(
        "pulocationid = locationid"
        " AND (valid_from IS NULL OR valid_from <= pickup_date)"
        " AND (valid_to IS NULL OR pickup_date < valid_to)"
    )
    labelled = with_sql_columns(
        repair_zones(daily_totals.join(history, join_condition, "left"), outside),
        pickup_month=clock.month_label("pickup_date"),
        **{label: labels.clean_label(label) for label in ZONE_LABELS},
    )
    return aggregate(
        labelled.groupBy("pickup_month", *ZONE_LABELS),
        trips="sum(trips)",
        revenue=numbers.sum_of_sums("revenue"),
    )
