"""Grouped summaries, pivots, counts and distinct values.

All are declarative aggregates, so Spark plans a partial (map-side) aggregate
before the shuffle: a hot group key costs one partial row per task, not one
shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_summary(df: DataFrame, by: str | Sequence[str], range_col: str, total_col: str) -> DataFrame:
    """Per group: min and max of ``range_col``; sum, avg and mean of ``total_col``.

    ``mean`` is a synonym of ``avg``; both are kept because reports ask for both.
    For a decimal ``total_col`` the sum is exact and the average is rounded half
    up at four more decimal places than the input.
    """
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(
        F.min(range_col).alias(f"min_{range_col}"),
        F.max(range_col).alias(f"max_{range_col}"),
        F.sum(total_col).alias(f"total_{total_col}"),
        F.avg(total_col).alias(f"avg_{total_col}"),
        F.mean(total_col).alias(f"mean_{total_col}"),
    )


def pivot_max(df: DataFrame, on: str, value: str, values: Sequence | None = None) -> DataFrame:
    """One row with a column per key of ``on`` holding ``max(value)``.

    Passing ``values`` skips Spark's extra job that discovers the keys and lets
    the scan drop every other key before the aggregate.
    """
    if values is not None:
        df = df.where(F.col(on).isin(list(values)))
        return df.groupBy().pivot(on, list(values)).agg(F.max(value))
    return df.groupBy().pivot(on).agg(F.max(value))


def row_count(df: DataFrame) -> DataFrame:
    """A one-row DataFrame with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Exact distinct combinations of ``cols``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()
