"""Data quality checks for every load, plus audits of potential violations and dropped rows."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame

from tripmart.functions import clock, labels
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.operators.constraints import (
    Key,
    check_columns,
    check_foreign_keys,
    check_unique_ids,
    check_unique_keys,
    count_violations,
)
from tripmart.operators.skew import join_lookup
from tripmart.period import Period
from tripmart.runtime import run_concurrently
from tripmart.schemas import PICKUP_LABELS
from tripmart.sources.store import Snapshot, Table
from tripmart.warehouse import dimensions, facts, model, staging
from tripmart.warehouse.prepare import LABELS_BY_LOCATION_COLUMN

log = logging.getLogger(__name__)

REQUIRED_MEASURES = {
    model.FACT_DAILY: facts.DAILY_MEASURES,
    model.FACT_TRIP: model.REQUIRED_MEASURES,
}

_PRIMARY = "primary_key"


class LoadRejectedError(RuntimeError):
    """Raised when a load is not published because it would corrupt the warehouse."""


class IntegrityError(LoadRejectedError):
    """Raised when a load violates a primary or foreign key constraint."""


@dataclass
class LoadReport:
    """Row counts for each validated table, plus any warnings and errors.

    Errors abort a load, so the report of a published load can only contain warnings.
    """

    row_counts: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)
    errors: list[str] = field(default_factory=list)

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            self.row_counts | other.row_counts,
            sorted(self.warnings + other.warnings),
            sorted(self.errors + other.errors),
        )


def validate(
    tables: Mapping[Table, DataFrame], only: Collection[Table] = ()
) -> LoadReport:
    """Validate all tables, or the subset in ``only``. ``tables`` must hold each fact's dimensions.

    Primary and foreign key violations raise ``IntegrityError``. Duplicate alternate keys, missing
    required values and overlong labels are only warnings, as dropping the trips would lose revenue.
    """
    selected = {table: tables[table] for table in only or tables}
    keyed_tables = {
        t: df
        for t, df in selected.items()
        if t not in (model.STG_TRIP, model.FACT_TRIP)
    }
    checks = [partial(_check_member_keys, keyed_tables)] if keyed_tables else []
    if model.STG_TRIP in selected:
        checks.append(partial(_check_staging, selected))
    if model.FACT_TRIP in selected:
        checks.append(partial(_check_trip_ids, selected))
    checks += [
        partial(_check_fact, fact, tables)
        for fact in REQUIRED_MEASURES
        if fact in selected
    ]
    spark = next(iter(tables.values())).sparkSession
    report = sum(
        run_concurrently(spark, dict(enumerate(checks))).values(), LoadReport()
    )

    if report.errors:
        raise IntegrityError("; ".join(report.errors))
    if report.warnings:
        log.warning("Loaded despite: %s", "; ".join(report.warnings))
    return report


def get_last_report(snapshot: Snapshot) -> LoadReport:
    """Return the validation report of the load or correction that produced the snapshot."""
    return LoadReport(**snapshot.properties.get("load", {}))


def check_fact_values(snapshot: Snapshot) -> DataFrame:
    """Count checked rows and nulls for each required measure in the stored fact tables."""
    results = (
        check_columns(snapshot.read(fact), dict.fromkeys(measures)).selectExpr(
            f"'{fact.name}' AS table_name", "column_name", "checked_rows", "null_rows"
        )
        for fact, measures in REQUIRED_MEASURES.items()
        if fact in snapshot
    )
    return reduce(DataFrame.union, results)


def check_staged_columns(staged: DataFrame) -> DataFrame:
    """Count nulls and overlong labels for each required staging column."""
    return check_columns(staged, model.REQUIRED_COLUMNS)


def count_orphan_keys(staged: DataFrame, period: Period) -> DataFrame:
    """Count orphans per foreign key across all trips, with dimensions built only from ``period``."""
    flagged = with_sql_columns(staged, is_known=period.holds_key("pickup_date_key"))
    members = dimensions.extract_members(flagged, by=["is_known"])
    dimension_tables = dimensions.build_dimensions(members.filter("is_known"))
    daily_keys = staged.select(
        *(c for role in model.DAILY_ROLES for c in role.columns)
    ).distinct()

    def get_foreign_key(fact: Table, role: model.Role) -> Key:
        if fact == model.FACT_DAILY:
            return Key(daily_keys, role.columns)
        if (
            role.needs_lookup
            and role.dimension in dimensions.DERIVED_DIMENSION_BUILDERS
        ):
            return Key(
                members.dropna(subset=role.columns), role.columns, weight="trips"
            )
        return Key(staged, role.columns)

    relationships = {
        f"{fact.name}.{role.name}": (
            get_foreign_key(fact, role),
            Key(dimension_tables[role.dimension], model.NATURAL_KEYS[role.dimension]),
        )
        for fact, roles in model.FOREIGN_KEYS.items()
        for role in roles
    }
    return check_foreign_keys(relationships).selectExpr(
        "split_part(key_name, '.', 1) AS table_name",
        "split_part(key_name, '.', 2) AS key_name",
        "* EXCEPT (key_name)",
    )


def count_duplicates_if_appended(staged: DataFrame) -> DataFrame:
    """Count duplicates per unique key if each ``file_month`` were built separately and appended."""
    group_columns = ["file_month"]
    members = dimensions.extract_members(staged, group_columns)
    unique_keys = {model.DIM_DATE: {"date_key": model.DIM_DATE.key}} | model.UNIQUE_KEYS
    keys = {}
    for table, build in dimensions.DERIVED_DIMENSION_BUILDERS.items():
        appended = build(members, dimensions.BuildContext(by=group_columns))
        for name, columns in unique_keys[table].items():
            keys[f"{table.name}.{name}"] = Key(appended, columns)
    daily_keys = facts.get_distinct_cells(
        staged, [*group_columns, *facts.CELL_LABEL_COLUMNS]
    )
    keys[f"{model.FACT_TRIP.name}.trip_id"] = Key(staged, model.FACT_TRIP.key)
    keys[f"{model.FACT_DAILY.name}.cell"] = Key(daily_keys, facts.CELL_LABEL_COLUMNS)
    return check_unique_keys(keys).drop("null_rows")


def row_counts(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Reconcile each monthly file's row counts from raw input to the daily fact in one scan."""
    flagged = with_sql_columns(
        staging.with_seconds(raw),
        is_prepared="passenger_count IS NOT NULL",
        is_staged=f"({staging.REJECTION_REASON}) IS NULL",
        pickup_date="DATE(tpep_pickup_datetime)",
    )
    source_key_columns = ("pickup_date", "vendorid", "pulocationid")
    group_counts = aggregate(
        flagged.groupBy("file_month", "is_prepared", "is_staged", *source_key_columns),
        rows="count(*)",
    )
    labelled = staging.with_zone_labels(staging.with_code_labels(group_counts), zones)

    def count_if_sql(condition: str) -> str:
        return f"sum(IF({condition}, rows, 0))"

    daily_grain_sql = ", ".join(("pickup_date", "vendor_name", *PICKUP_LABELS))
    return aggregate(
        labelled.groupBy("file_month"),
        rows_read="sum(rows)",
        no_passengers=count_if_sql("NOT is_prepared"),
        prepared=count_if_sql("is_prepared"),
        bad_times=count_if_sql("is_prepared AND NOT is_staged"),
        staged=count_if_sql("is_staged"),
        other_month=count_if_sql(
            f"is_staged AND {clock.month_label('pickup_date')} <> file_month"
        ),
        daily_cells=f"count(DISTINCT IF(is_staged, struct({daily_grain_sql}), NULL))",
    )


def unmapped_codes(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Report codes and location ids, including nulls, that are missing from the lookup tables."""
    predicates = {
        column: f"{column} IN ({', '.join(map(str, mapping))})"
        for column, mapping in labels.CODE_TABLES.items()
    }
    for column in LABELS_BY_LOCATION_COLUMN:
        predicates[column] = f"{column}_is_listed"
        lookup = zones.selectExpr(
            f"locationid AS {column}", f"true AS {predicates[column]}"
        )
        raw = join_lookup(raw, lookup, [column])
    stack_args = ", ".join(
        f"'{column}', BIGINT({column}), {predicate}"
        for column, predicate in predicates.items()
    )
    unmapped = (
        raw.filter(f"({' AND '.join(predicates.values())}) IS NOT TRUE")
        .selectExpr(
            "received_at",
            f"stack({len(predicates)}, {stack_args}) AS (field_name, code, known)",
        )
        .filter("known IS NOT TRUE")
    )
    return aggregate(
        unmapped.groupBy("field_name", "code"),
        row_count="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )


def _check_member_keys(tables: Mapping[Table, DataFrame]) -> LoadReport:
    """Check the primary and alternate keys of the dimensions and the daily fact."""
    keys = {
        f"{table.name}.{name}": Key(df, columns)
        for table, df in tables.items()
        for name, columns in {
            _PRIMARY: table.key,
            **model.UNIQUE_KEYS.get(table, {}),
        }.items()
    }
    report = LoadReport()
    for row in check_unique_keys(keys).collect():
        table_name, key_name = row.key_name.split(".")
        if key_name == _PRIMARY:
            report.row_counts[table_name] = row.checked_rows + row.null_rows
            if violation_count := row.null_rows + row.surplus_rows:
                report.errors.append(
                    f"{row.key_name}: {violation_count} rows are null or repeated"
                )
        elif row.repeated_keys:
            report.warnings.append(
                f"{row.key_name}: {row.repeated_keys} values are repeated"
            )
    return report


def _check_trip_ids(tables: Mapping[Table, DataFrame]) -> LoadReport:
    """Check the trip fact's primary key, which it shares with the staging table."""
    name = model.FACT_TRIP.name
    row_count, violation_count = check_unique_ids(
        tables[model.FACT_TRIP], "trip_id"
    ).first()
    errors = (
        [f"{name}.{_PRIMARY}: {violation_count} rows are null or repeated"]
        if violation_count
        else []
    )
    return LoadReport({name: row_count}, errors=errors)


def _check_fact(fact: Table, tables: Mapping[Table, DataFrame]) -> LoadReport:
    """Check a fact table's foreign keys and required measures."""
    roles = {column: role for role, column in model.FOREIGN_KEYS[fact].items()}
    dimension_keys = {
        c: tables[role.dimension].select(*role.dimension.key)
        for c, role in roles.items()
    }
    violations = (
        count_violations(tables[fact], dimension_keys, REQUIRED_MEASURES[fact])
        .first()
        .asDict()
    )
    report = LoadReport()
    for column, count in violations.items():
        if count and column in roles:
            report.errors.append(
                f"{fact.name}.{roles[column].name}: {count} rows have no member"
            )
        elif count:
            report.warnings.append(f"{fact.name}.{column}: {count} values are missing")
    return report


def _check_staging(tables: Mapping[Table, DataFrame]) -> LoadReport:
    report = LoadReport()
    for row in check_staged_columns(tables[model.STG_TRIP]).collect():
        report.row_counts[model.STG_TRIP.name] = row.checked_rows
        if row.null_rows:
            report.warnings.append(
                f"{row.column_name}: {row.null_rows} values are missing"
            )
        if row.too_long_rows:
            report.warnings.append(
                f"{row.column_name}: {row.too_long_rows} labels are too long"
            )
    return report
