"""A keyed table with one row per key, where later values win per column.

A row-keyed store (one column family, newest cell version wins, a NULL means
"no cell written") is modelled as a DataFrame holding, for every key and
column, the latest non-NULL value together with the version that wrote it:

    key, <col>: struct<ver..., x>, ..., _last: struct<ver...>

Merging two such tables is a ``groupBy(key)`` taking the ``max`` of every
struct. ``max`` ignores NULLs and compares versions first, so the merge is
associative, commutative and idempotent: batches may be applied in any split,
out of order, or twice, and the result is the same. Each task pre-aggregates
its rows before the shuffle, so a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST = "_last"


def cell_versions(rows: DataFrame, key: str, version: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse rows to one row per key of per-column (version, value) cells."""
    ver = [F.col(v) for v in version]
    cells = [F.max(F.when(F.col(c).isNotNull(), F.struct(*ver, F.col(c).alias("x")))).alias(c) for c in columns]
    return rows.groupBy(key).agg(*cells, F.max(F.struct(*ver)).alias(LAST))


def merge_cells(cells: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key from several rows of cells: later versions win, NULL cells never do."""
    return cells.groupBy(*keys).agg(*[F.max(c).alias(c) for c in [*columns, LAST]])


def keyed_view(cells: DataFrame, key: str, columns: Sequence[str], version: Sequence[str], last_prefix: str = "last_") -> DataFrame:
    """The plain keyed table: the key, each column's latest value, and the key's latest version."""
    return cells.where(F.col(key).isNotNull()).select(
        key,
        *[F.col(f"{c}.x").alias(c) for c in columns],
        *[F.col(f"{LAST}.{v}").alias(f"{last_prefix}{v}") for v in version],
    )


def blank_keys_to_null(rows: DataFrame, key: str) -> DataFrame:
    """Rows with an empty key given a NULL key, so they are counted, never stored."""
    return rows.withColumn(key, F.when(F.col(key) != "", F.col(key)))


def to_cells(df: DataFrame, key: str, columns: Sequence[str], family: str) -> DataFrame:
    """Lay a keyed table out as ``(row_key, family, qualifier, value)``, one row per non-NULL column.

    Values are written as text (integers as digits, doubles in Spark's
    shortest round-trip form), qualifiers in lower case.
    """
    as_text = df.select(F.col(key).alias("row_key"), *[F.col(c).cast("string").alias(c.lower()) for c in columns])
    long = as_text.unpivot(
        ids=["row_key"], values=[c.lower() for c in columns], variableColumnName="qualifier", valueColumnName="value"
    )
    return long.where(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )
