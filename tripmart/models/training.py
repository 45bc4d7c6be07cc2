"""Shared model utilities: date-based train/test split, duration filter and error metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from tripmart.functions.sql import aggregate

log = logging.getLogger(__name__)

HAS_PLAUSIBLE_DURATION = "seconds BETWEEN 60 AND 10800"


def split_by_date(raw_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split raw trips by pickup date into training (before ``cutoff``) and test (on or after)."""
    before_cutoff = f"tpep_pickup_datetime < TIMESTAMP_NTZ '{cutoff} 00:00:00'"
    return raw_df.filter(before_cutoff), raw_df.filter(f"NOT {before_cutoff}")


def report_errors(
    scored: DataFrame, actual: str, predicted: str
) -> dict[str, float | None]:
    """Log and return the row count, mean error, MAE and RMSE of the predictions."""
    metrics_df = aggregate(
        scored,
        rows="count(*)",
        mean_error=f"avg({predicted} - {actual})",
        mean_absolute_error=f"avg(abs({predicted} - {actual}))",
        root_mean_squared_error=f"sqrt(avg(pow({predicted} - {actual}, 2)))",
    )
    metrics = metrics_df.first().asDict()
    log.info("%s against %s: %s", predicted, actual, metrics)
    return metrics
