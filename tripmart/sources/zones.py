"""Reader for the taxi zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import TAXI_ZONES, to_ddl


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from Parquet, or from CSV if the path ends in ``.csv``.

    The CSV header is skipped and columns are mapped by position: id, borough, zone, service zone.
    """
    reader = spark.read.schema(to_ddl(TAXI_ZONES))
    if path.rstrip("/").lower().endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', multiLine=True, mode="FAILFAST"
        )
    return reader.parquet(path)
