"""Data quality queries: constraint checks, load audits and billing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import billing
from tripmart.plans import defaults
from tripmart.plans.inputs import Inputs, create_store
from tripmart.sources.deliveries import read_landed_lines
from tripmart.warehouse import delivery_audit, load, profiling, quality, staging


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans for all 14 foreign keys if trips were loaded against stale dimensions."""
    return quality.count_orphan_keys(
        Inputs(spark, data_dir).staged(), defaults.PREVIOUS_MONTH
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys that appending monthly loads instead of merging would create."""
    inputs = Inputs(spark, data_dir)
    staged = staging.stage_trips(
        inputs.raw(), inputs.zones(), keep=["trip_id", "file_month"]
    )
    return quality.count_duplicates_if_appended(staged)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check another operator's staged trips for not-null and label length violations."""
    processed = Inputs(spark, data_dir).read("processed_trips")
    return quality.check_staged_columns(
        staging.stage_processed_trips(processed, keep=[])
    )


def audit_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivered CSV lines that a load would drop and the values it would corrupt."""
    lines = read_landed_lines(spark, Inputs(spark, data_dir).path("processed_lines"))
    store = create_store(spark, "audit")
    delivery_audit.audit_deliveries(store, lines)
    return store.read(delivery_audit.FINDINGS)


def check_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load another operator's trips and count missing measures in both fact tables."""
    processed = Inputs(spark, data_dir).read("processed_trips")
    staged = staging.stage_processed_trips(
        processed.withColumnRenamed("record_id", "trip_id")
    )
    store = create_store(spark, "warehouse")
    load.load_warehouse(store, staged)
    return quality.check_fact_values(store.snapshot())


def profile_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each monthly file's numeric columns and measure drift from the previous file."""
    return profiling.profile_trip_files(Inputs(spark, data_dir).history())


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly file's row counts by pipeline stage, from ingestion to the daily fact."""
    inputs = Inputs(spark, data_dir)
    return quality.row_counts(inputs.raw(), inputs.zones())


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and location IDs missing from the lookups, and when they were seen."""
    inputs = Inputs(spark, data_dir)
    return quality.unmapped_codes(inputs.raw(), inputs.lookup())


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mismatches between totals and their components, by vendor and payment type."""
    return billing.total_amount_audit(Inputs(spark, data_dir).raw())


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge it reverses, if any."""
    return billing.match_refunds(Inputs(spark, data_dir).raw())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their distance and rate code."""
    return billing.fare_outliers(Inputs(spark, data_dir).raw())


def near_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate records: the same trip resent with slightly different timestamps."""
    return billing.near_duplicate_trips(Inputs(spark, data_dir).raw())
