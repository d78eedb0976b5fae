"""Ranking without a single-task window.

``rank().over(Window.orderBy(x))`` has no partition key, so Spark moves every
row into one task; ``Window.partitionBy(g)`` does the same for a hot group.
Here a rank is computed from value counts instead:

1. count rows per distinct ``(group, value)`` (partial aggregate, so repeated
   values and hot groups collapse before the shuffle);
2. range-partition those counts by ``(group, value)`` in rank order, so each
   task holds a contiguous slice of the order;
3. inside each slice, a running sum of the counts before each value; across
   slices, the totals of earlier slices of the same group (a table with at most
   one row per group and slice);
4. ``rank = 1 + rows of earlier slices + rows earlier in the slice``, joined
   back to the rows on ``(group, value)`` NULL-safely.

Ties share a rank and leave a gap, exactly like SQL ``RANK``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.plans import workspace


def _order(col: str, ascending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if ascending:
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def rank_by_counts(
    df: DataFrame,
    order: str,
    by: Sequence[str] = (),
    ascending: bool = True,
    nulls_first: bool | None = None,
    rank_name: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Add ``rank_name`` (int): SQL ``RANK`` of ``order`` within each ``by`` group.

    ``nulls_first`` defaults to Spark's rule: NULLs first ascending, last descending.
    """
    by = list(by)
    if nulls_first is None:
        nulls_first = ascending
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = by + [order]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ordered = [F.col(b).asc_nulls_first() for b in by] + [_order(order, ascending, nulls_first)]
    # The slices are read twice below and must be cut alike, so they are stored once.
    workspace.shared_root(spark)
    sliced = counts.repartitionByRange(slices, *ordered).withColumn("_slice", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy(*by, "_slice").orderBy(_order(order, ascending, nulls_first)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sliced = sliced.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))

    totals = sliced.groupBy(*by, "_slice").agg(F.sum("_n").alias("_t"))
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(earlier), F.lit(0))).drop("_t")

    slice_keys = by + ["_slice"]
    ranked = sliced.alias("s").join(
        offsets.alias("o"),
        on=[F.col(f"s.{k}").eqNullSafe(F.col(f"o.{k}")) for k in slice_keys],
        how="inner",
    ).select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        (F.lit(1) + F.col("o._offset") + F.col("s._before")).cast("int").alias(rank_name),
    )

    out = df.alias("d").join(
        ranked.alias("r"),
        on=[F.col(f"d.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys],
        how="inner",
    )
    return out.select(*[F.col(f"d.{c}") for c in df.columns], F.col(f"r.{rank_name}"))


def rank_global(df: DataFrame, order: str, rank_name: str = "rank") -> DataFrame:
    """Ascending rank over all rows; ties share a rank; NULLs first."""
    return rank_by_counts(df, order, by=(), ascending=True, nulls_first=True, rank_name=rank_name)


def rank_in_group(df: DataFrame, by: str | Sequence[str], order: str, rank_name: str = "rank") -> DataFrame:
    """Descending rank inside each group; ties share a rank; NULLs last."""
    by = [by] if isinstance(by, str) else list(by)
    return rank_by_counts(df, order, by=by, ascending=False, nulls_first=False, rank_name=rank_name)


def sort_desc(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Sort all rows descending (a range-partitioned global sort)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.orderBy(*[F.col(c).desc() for c in cols])


def preview(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` they are the ``n`` smallest by it."""
    if order:
        df = df.orderBy(*order)
    return df.limit(n)


def top_n(df: DataFrame, n: int, order: Sequence[Column], position_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
    keeps only its own top ``n`` and one task merges those, so the work is one
    scan plus ``n`` rows per task, whatever the input size.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(position_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
