"""Profile monthly trip files to detect bad deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate
from tripmart.operators.running import running_sums
from tripmart.operators.skew import join_lookup
from tripmart.runtime import materialize
from tripmart.schemas import TRIP_FIELDS

NUMERIC_FIELDS = tuple(
    name for name, dtype in TRIP_FIELDS.items() if dtype in ("int", "bigint", "double")
)

_PROFILE_KEYS = ["file_month", "field_name"]
# Bin values within 0.1% of each other so no single task sorts all the values of a field.
_LOG_BIN_SQL = "BIGINT(signum(value) * log1p(abs(value)) * 1000)"


def profile_trip_files(trips: DataFrame) -> DataFrame:
    """Compute counts, min/max and ``drift`` for each ``file_month`` and numeric field.

    Null, NaN and infinite values count as missing. Drift is the Kolmogorov-Smirnov distance from
    the preceding file, ``previous_month``: the maximum difference between their empirical CDFs.
    It is null unless both months have values. Trips are scanned once to build value counts.
    """
    values_sql = ", ".join(f"DOUBLE({name})" for name in NUMERIC_FIELDS)
    names_sql = ", ".join(f"'{name}'" for name in NUMERIC_FIELDS)
    unpivoted = trips.selectExpr(
        "file_month", f"posexplode(array({values_sql})) AS (field, value)"
    )
    finite_values = unpivoted.selectExpr(
        "file_month",
        "field",
        "IF(abs(value) < DOUBLE('Infinity'), value + 0D, NULL) AS value",
    )
    value_counts = materialize(
        aggregate(
            finite_values.groupBy("file_month", "field", "value"), rows="count(*)"
        ).selectExpr(
            "file_month", f"array({names_sql})[field] AS field_name", "value", "rows"
        )
    )
    months = materialize(
        value_counts.select("file_month")
        .distinct()
        .selectExpr(
            "file_month", "lag(file_month) OVER (ORDER BY file_month) AS previous_month"
        )
    )
    profiles = aggregate(
        value_counts.groupBy(*_PROFILE_KEYS),
        row_count="sum(rows)",
        missing_rows="sum(IF(value IS NULL, rows, 0))",
        distinct_values="count(value)",
        min_value="min(value)",
        max_value="max(value)",
    )
    return profiles.join(months, "file_month").join(
        _compute_drift(value_counts, months), _PROFILE_KEYS, "left"
    )


def _compute_drift(value_counts: DataFrame, months: DataFrame) -> DataFrame:
    non_null_counts = value_counts.filter("value IS NOT NULL")
    previous_counts = non_null_counts.withColumnRenamed("file_month", "previous_month")
    baseline_counts = join_lookup(previous_counts, months, ["previous_month"], "inner")
    combined_counts = non_null_counts.selectExpr(
        *_PROFILE_KEYS, "value", "rows AS now", "0L AS before"
    ).union(baseline_counts.selectExpr(*_PROFILE_KEYS, "value", "0L", "rows"))
    cumulative_counts = running_sums(
        combined_counts, _PROFILE_KEYS, "value", _LOG_BIN_SQL, ["now", "before"]
    )
    cdf_diff_sql = (
        "try_divide(running_now, total_now) - try_divide(running_before, total_before)"
    )
    return aggregate(
        cumulative_counts.groupBy(*_PROFILE_KEYS), drift=f"max(abs({cdf_diff_sql}))"
    )
