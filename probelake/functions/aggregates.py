"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def packet_counts() -> list[Column]:
    """Count ``ok`` and ``lost`` packets over flagged lines. A line with both flags counts toward both."""
    return [count_if("is_success").alias("ok"), count_if("is_failure").alias("lost")]


def nearest_rank_percentiles(column: str, *quantiles: float) -> Column:
    """Return an array of exact percentiles, without interpolation.

    Tasks count each distinct value and merge the counts, in a single pass for all quantiles.
    """
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in quantiles)
    return expr(
        f"percentile_disc(array({quantiles_sql})) WITHIN GROUP (ORDER BY {column})"
    )
