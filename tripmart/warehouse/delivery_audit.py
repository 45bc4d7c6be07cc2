"""Audit other operators' CSV files so they can fix data a load would drop or silently corrupt.

The audit uses the same parser and rules as the load, reading each line once without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions import clock, labels, numbers
from tripmart.functions.sql import aggregate, with_sql_columns
from tripmart.runtime import materialize, temporary_results
from tripmart.schemas import NUMERIC_COLUMNS, PROCESSED_FIELDS
from tripmart.sources.deliveries import field_count, parse_lines
from tripmart.sources.store import Table, TableStore
from tripmart.warehouse.model import REQUIRED_COLUMNS
from tripmart.warehouse.staging import CODE_LABELS, staged_number_from_text_sql

FINDINGS = Table("delivery_findings", ("line_id", "field_name"))
AUDITED_FILES = Table("audited_files", ("file_name",))

_TIMESTAMP_FIELDS = {
    "tpep_pickup_datetime": "pickup",
    "tpep_dropoff_datetime": "dropoff",
}
_LINE_PROBLEM_SQL = f"""CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN fields <> {len(PROCESSED_FIELDS)} THEN 'field_count'
    WHEN pickup >= dropoff THEN 'time_order'
END"""


def audit_deliveries(store: TableStore, lines: DataFrame) -> DataFrame:
    """Audit numbered CSV lines, overwrite the stored findings, and return counts per file.

    Each finding records the line, ``field_name`` (``line`` for line-level checks), ``problem``,
    ``value_text``, and whether the line still loads (``is_loaded``). Malformed lines get only one
    finding. The first line of each file is skipped. The counts include files with no findings.
    """
    with temporary_results(store.spark), store.update() as draft:
        validated = materialize(validate_lines(lines))
        findings = validated.filter("line_no <> 1").selectExpr("*", "inline(findings)")
        detail_columns = ("file_name", "line_no", "problem", "value_text", "is_loaded")
        draft.write(FINDINGS, findings.select(*FINDINGS.key, *detail_columns))
        file_counts = aggregate(
            validated.groupBy("file_name"),
            lines_read="count_if(line_no <> 1)",
            lines_loadable="count_if(line_no <> 1 AND is_loaded)",
            lines_with_findings="count_if(line_no <> 1 AND size(findings) > 0)",
        )
        return draft.write(AUDITED_FILES, file_counts)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line, replacing ``line_text`` with ``is_loaded`` and a ``findings`` array."""
    parsed = parse_lines(with_sql_columns(lines, fields=field_count("line_text")))
    with_times = with_sql_columns(
        parsed,
        **{
            alias: clock.parse_timestamp(field)
            for field, alias in _TIMESTAMP_FIELDS.items()
        },
    )
    checks = [("line", _LINE_PROBLEM_SQL, "STRING(NULL)")]
    checks += [
        (field, f"IF(well_formed, {problem_sql}, NULL)", field)
        for field in PROCESSED_FIELDS
        if (problem_sql := _field_problem_sql(field))
    ]
    # Project the checks as columns first so they use codegen; the array filter is interpreted.
    checked = with_sql_columns(
        with_times,
        **{f"{name}_problem": problem_sql for name, problem_sql, _ in checks},
    )
    findings_sql = ", ".join(
        f"IF({name}_problem IS NULL, NULL,"
        f" struct('{name}' AS field_name, {name}_problem AS problem, {value_sql} AS value_text))"
        for name, _, value_sql in checks
    )
    return checked.selectExpr(
        *lines.drop("line_text").columns,
        "(pickup < dropoff) IS TRUE AS is_loaded",
        f"array_compact(array({findings_sql})) AS findings",
    )


def _field_problem_sql(field: str) -> str | None:
    """Return SQL for a field's problem code (null if valid), or None if it accepts any text."""
    if field in _TIMESTAMP_FIELDS:
        return f"IF({_TIMESTAMP_FIELDS[field]} IS NULL, 'unreadable_time', NULL)"
    if field in ("passenger_count", *NUMERIC_COLUMNS):
        overflow_sql = (
            f"IF({staged_number_from_text_sql(field)} IS NULL, 'too_large', NULL)"
        )
        return f"IF({numbers.is_number(field)}, {overflow_sql}, nvl2({field}, 'not_a_number', NULL))"
    if max_length := REQUIRED_COLUMNS.get(CODE_LABELS.get(field, field)):
        return (
            f"IF(length({labels.clean_label(field)}) > {max_length}, 'too_long', NULL)"
        )
    return None
