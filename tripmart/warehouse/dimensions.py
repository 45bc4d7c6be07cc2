"""Build the eight dimension tables.

Two are static and six are derived from staged trips. New members get surrogate keys in natural
key order, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions import clock, labels
from tripmart.functions.sql import (
    aggregate,
    make_literal_df,
    with_sql_columns,
    literal,
    look_up,
)
from tripmart.operators.numbering import freeze_order, number_rows
from tripmart.runtime import checkpoint, run_concurrently
from tripmart.schemas import (
    DROPOFF_LABELS,
    PICKUP_LABELS,
    LOCATION_ID_COLUMNS,
    ZONE_LABELS,
)
from tripmart.sources.store import Draft, Table
from tripmart.warehouse import model
from tripmart.warehouse.staging import CODE_LABELS, valid_trips, with_zone_labels

# Aggregate function used to merge each member attribute across trips and loads.
_ATTRIBUTE_AGGREGATES = {
    "is_airport": "bool_or",
    "is_cbd": "bool_or",
    "first_file_month": "min",
    "last_file_month": "max",
}
_MEMBERS_PER_TASK = 500_000


class BuildContext(NamedTuple):
    """Existing state and options for building a dimension.

    ``stored`` is the existing dimension, whose surrogate keys are preserved. ``by`` lists grouping
    columns; each group has its own set of members. ``is_large`` means there may be too many members
    to number in one task: lookup tables bound cardinality for raw trips, but not for CSV deliveries.
    """

    stored: DataFrame | None = None
    by: Sequence[str] = ()
    is_large: bool = False


FULL_REBUILD = BuildContext()


def date_bounds(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the earliest pickup date (``first_date``) and latest dropoff date (``last_date``)."""
    return aggregate(
        trips.groupBy(*by),
        first_date=clock.date_from_key("min(pickup_date_key)"),
        last_date=clock.date_from_key("max(dropoff_date_key)"),
    )


def dim_date(trips: DataFrame, scope: BuildContext = FULL_REBUILD) -> DataFrame:
    """Build one row per calendar day in the trips' date range, including any outlier years."""
    existing, by, _ = scope
    date_ranges = trips.select(*by, "pickup_date_key", "dropoff_date_key")
    if existing is not None:
        date_ranges = date_ranges.union(existing.select(*by, "date_key", "date_key"))
    days = date_bounds(date_ranges, by).selectExpr(
        *by, "explode(sequence(first_date, last_date)) AS d"
    )
    return days.selectExpr(
        *by,
        f"{clock.date_key('d')} AS date_key",
        "d AS full_date",
        "TINYINT(day(d)) AS day",
        "TINYINT(month(d)) AS month",
        "date_format(d, 'MMMM') AS month_name",
        "TINYINT(quarter(d)) AS quarter",
        "SMALLINT(year(d)) AS year",
        "TINYINT(weekday(d) + 1) AS day_of_week_number",
        "date_format(d, 'EEEE') AS day_of_week_name",
        f"{clock.is_weekend('d')} AS is_weekend",
    )


def dim_time_of_day(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row for each of the 1,440 minutes in a day."""
    return spark.range(clock.MINUTES_PER_DAY, numPartitions=1).selectExpr(
        "INT(id) AS time_key",
        "TINYINT(id div 60) AS hour",
        "TINYINT(id % 60) AS minute",
        "format_string('%02d:%02d', id div 60, id % 60) AS time_label",
        f"{clock.time_bucket('id div 60')} AS time_bucket",
    )


def dim_passenger_group(spark: SparkSession) -> DataFrame:
    """Build the passenger group dimension from the five passenger count ranges."""
    groups = make_literal_df(
        spark, labels.PassengerGroup._fields, labels.PASSENGER_GROUPS
    )
    return groups.coalesce(1).selectExpr(
        "key AS passenger_group_key",
        "code AS passenger_group_code",
        "description AS passenger_group_desc",
        "TINYINT(fewest) AS min_passengers",
        "TINYINT(most) AS max_passengers",
    )


def dim_vendor(trips: DataFrame, scope: BuildContext = FULL_REBUILD) -> DataFrame:
    """Build the vendor dimension from distinct names, with warehouse vendor codes where defined."""
    code_sql = look_up("vendor_name", labels.WAREHOUSE_VENDOR_CODES)
    return _assign_surrogate_keys(model.DIM_VENDOR, trips, scope).selectExpr(
        *scope.by, "vendor_key", f"{code_sql} AS vendor_code", "vendor_name"
    )


def dim_location(
    trips: DataFrame, scope: BuildContext = FULL_REBUILD, file_month: str | None = None
) -> DataFrame:
    """Build the dimension of pickup and dropoff locations, identified by their three zone labels.

    Flags are derived from trips rather than geography: a single airport or CBD fee permanently
    flags both of the trip's locations. If ``file_month`` is given, the dimension also records
    the first and last file month in which each member appeared.
    """
    label_columns_sql = ", ".join((*PICKUP_LABELS, *DROPOFF_LABELS))
    unpivoted = trips.selectExpr(
        *scope.by,
        f"stack(2, {label_columns_sql}) AS ({', '.join(ZONE_LABELS)})",
        "has_airport_fee",
        "is_cbd_trip",
    )
    # Spark uses a sort aggregate for min/max on strings, so aggregate to one row per location
    # before adding month columns, whether from this load or from the existing dimension.
    locations = aggregate(
        unpivoted.groupBy(*scope.by, *ZONE_LABELS),
        is_airport="bool_or(has_airport_fee)",
        is_cbd="bool_or(is_cbd_trip)",
    )
    if file_month is not None:
        month_sql = literal(file_month)
        locations = with_sql_columns(
            locations, first_file_month=month_sql, last_file_month=month_sql
        )
    members = with_sql_columns(
        _assign_surrogate_keys(model.DIM_LOCATION, locations, scope),
        is_airport=f"is_airport OR {labels.is_airport_zone('zone_name', 'service_zone')}",
    )
    key_columns = [*scope.by, "location_key"]
    return members.selectExpr(
        *key_columns,
        f"{labels.location_id(*ZONE_LABELS)} AS location_id",
        *members.columns[len(key_columns) :],
    )


def location_keys(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the same keys and labels as ``dim_location``, using only raw trips' location ids."""
    location_ids = valid_trips(raw_trips).selectExpr(
        f"explode(array({', '.join(LOCATION_ID_COLUMNS)})) AS pulocationid"
    )
    zone_labels = with_zone_labels(location_ids.distinct(), zones).select(
        *PICKUP_LABELS
    )
    return _assign_surrogate_keys(
        model.DIM_LOCATION, zone_labels.toDF(*ZONE_LABELS), FULL_REBUILD
    )


def dim_rate_code(trips: DataFrame, scope: BuildContext = FULL_REBUILD) -> DataFrame:
    """Build the rate code dimension from distinct rate code descriptions."""
    return _assign_surrogate_keys(model.DIM_RATE_CODE, trips, scope)


def dim_payment_type(trips: DataFrame, scope: BuildContext = FULL_REBUILD) -> DataFrame:
    """Build the payment type dimension from distinct payment type descriptions."""
    return _assign_surrogate_keys(model.DIM_PAYMENT_TYPE, trips, scope)


def dim_trip_characteristics(
    trips: DataFrame, scope: BuildContext = FULL_REBUILD
) -> DataFrame:
    """Build a junk dimension with one key per observed combination of the four trip flags."""
    return _assign_surrogate_keys(model.DIM_TRIP_CHARACTERISTICS, trips, scope)


DERIVED_DIMENSION_BUILDERS = {
    model.DIM_DATE: dim_date,
    model.DIM_VENDOR: dim_vendor,
    model.DIM_LOCATION: dim_location,
    model.DIM_RATE_CODE: dim_rate_code,
    model.DIM_PAYMENT_TYPE: dim_payment_type,
    model.DIM_TRIP_CHARACTERISTICS: dim_trip_characteristics,
}
STATIC_DIMENSION_BUILDERS = {
    model.DIM_TIME_OF_DAY: dim_time_of_day,
    model.DIM_PASSENGER_GROUP: dim_passenger_group,
}


def extract_members(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pre-aggregate staged trips for all dimension builders in a single scan.

    Each row holds the ``trips`` count for one pickup location, one dropoff location, or one
    combination of the other labels and flags, with nulls in the remaining columns. The builders
    ignore nulls, so they accept this small DataFrame in place of the trips.
    """
    fee_flags = ("has_airport_fee", "is_cbd_trip")
    grouping_sets = [
        (*by, *PICKUP_LABELS, *fee_flags),
        (*by, *DROPOFF_LABELS, *fee_flags),
        (*by, *CODE_LABELS.values(), *model.FLAGS),
    ]
    group_columns = dict.fromkeys(
        column for grouping_set in grouping_sets for column in grouping_set
    )
    return checkpoint(
        aggregate(
            trips.groupingSets(grouping_sets, *group_columns),
            trips="count(*)",
            pickup_date_key="min(pickup_date_key)",
            dropoff_date_key="max(dropoff_date_key)",
        )
    )


def build_dimensions(trips: DataFrame) -> dict[Table, DataFrame]:
    """Build all eight dimensions from staged trips or ``extract_members`` output, without writing."""
    static_dimensions = {
        table: build(trips.sparkSession)
        for table, build in STATIC_DIMENSION_BUILDERS.items()
    }
    return {
        table: build(trips) for table, build in DERIVED_DIMENSION_BUILDERS.items()
    } | static_dimensions


def write_dimensions(
    draft: Draft, trips: DataFrame, tables: Sequence[Table] = model.DIMENSIONS
) -> dict[Table, DataFrame]:
    """Write dimensions for staged trips, extending any that already exist in the draft."""
    members = extract_members(trips)
    is_large = members.count() > _MEMBERS_PER_TASK

    def write_dimension(table: Table) -> DataFrame:
        existing = draft.get(table)
        if table in DERIVED_DIMENSION_BUILDERS:
            return draft.write(
                table,
                DERIVED_DIMENSION_BUILDERS[table](
                    members, BuildContext(existing, is_large=is_large)
                ),
            )
        return (
            draft.write(table, STATIC_DIMENSION_BUILDERS[table](draft.spark))
            if existing is None
            else existing
        )

    return run_concurrently(
        draft.spark, {table: partial(write_dimension, table) for table in tables}
    )


def find_location_id_collisions(locations: DataFrame) -> DataFrame:
    """Return locations whose ``location_id``, a 32-bit checksum, collides with another's."""
    with_id_counts = with_sql_columns(
        locations, sharers="count(*) OVER (PARTITION BY location_id)"
    )
    return with_id_counts.filter("sharers > 1").select("location_id", *ZONE_LABELS)


def _assign_surrogate_keys(
    table: Table, source: DataFrame, scope: BuildContext
) -> DataFrame:
    """Deduplicate members, keeping existing surrogate keys and assigning new ones sequentially."""
    (surrogate_key,) = table.key
    natural_key = model.NATURAL_KEYS[table]
    group_columns = [*scope.by, *natural_key]
    rows = with_sql_columns(
        source.dropna(subset=natural_key), **{surrogate_key: "INT(NULL)"}
    )
    if scope.stored is not None:
        rows = rows.unionByName(scope.stored, allowMissingColumns=True)
    attributes = {
        name: f"{agg_func}({name})"
        for name, agg_func in _ATTRIBUTE_AGGREGATES.items()
        if name in rows.columns
    }
    members = aggregate(
        rows.groupBy(*group_columns), old_key=f"max({surrogate_key})", **attributes
    )

    # Nulls sort first, so new members get row numbers starting at 1.
    sort_columns = ["old_key", *group_columns]
    if scope.is_large:
        numbered = number_rows(freeze_order(members, *sort_columns), "place")
        max_key_sql = literal(aggregate(numbered, key="max(old_key)").first().key)
    else:
        numbered = with_sql_columns(
            members, place=f"row_number() OVER (ORDER BY {', '.join(sort_columns)})"
        )
        max_key_sql = "max(old_key) OVER ()"
    keyed = with_sql_columns(
        numbered,
        **{
            surrogate_key: f"coalesce(old_key, INT(coalesce({max_key_sql}, 0) + place))"
        },
    )
    return keyed.select(
        *scope.by, surrogate_key, *natural_key, *attributes
    ).sortWithinPartitions(surrogate_key)
