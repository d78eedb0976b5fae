"""Column-level projections: add, derive, rename, keep, drop and stringify columns.

All of them are plain ``select`` / ``withColumn`` expressions, so they fuse into
the scan's whole-stage-codegen span and never shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add (or replace) a column holding the same literal in every row."""
    return df.withColumn(name, F.lit(value))


def add_typed_null(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Add a column that is NULL in every row but carries a real type.

    File formats such as CSV and ORC cannot store an untyped NULL column, so the
    cast is required, not decoration.
    """
    return df.withColumn(name, F.lit(None).cast(dtype))


def add_scaled(df: DataFrame, name: str, col: str, factor: float) -> DataFrame:
    """Add ``factor * col`` as a double; NULL stays NULL."""
    return df.withColumn(name, F.lit(float(factor)) * F.col(col))


def add_band(df: DataFrame, name: str, col: str, bounds: Sequence[float], labels: Sequence[str]) -> DataFrame:
    """Label each row by the first upper bound its value is below.

    ``labels`` has one more entry than ``bounds``; the last label is the
    ``otherwise`` branch, so a NULL value (which is below no bound) gets it too.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have exactly one more entry than bounds")
    expr: Column | None = None
    for bound, label in zip(bounds, labels):
        cond = F.col(col) < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])
    return df.withColumn(name, expr)


def select_aliased(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep only the listed columns, renamed ``{old: new}``, in mapping order."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns and keep the rest; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def normalize_header_names(df: DataFrame) -> DataFrame:
    """Turn spaced, mixed-case header names into lower-case names without spaces.

    ``Semiotic Class`` becomes ``semioticclass``.
    """
    return df.withColumnsRenamed({c: c.replace(" ", "").lower() for c in df.columns})


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove the listed columns."""
    return df.drop(*names)


_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_text_types(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """The narrowest of int, bigint, double, boolean or string that every non-NULL value of each text column reads as.

    One aggregate pass (partial per task, one row out) decides all columns;
    a column with no values stays a string.
    """
    checks = []
    for c in cols:
        v = F.col(c)
        seen = F.max(v.isNotNull())
        checks += [
            seen.alias(f"{c}__seen"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER) & F.expr(f"try_cast(`{c}` AS INT)").isNotNull())).alias(f"{c}__int"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(_INTEGER) & F.expr(f"try_cast(`{c}` AS BIGINT)").isNotNull())).alias(f"{c}__bigint"),
            F.bool_and(F.when(v.isNotNull(), v.rlike(_NUMBER))).alias(f"{c}__double"),
            F.bool_and(F.when(v.isNotNull(), F.lower(v).isin("true", "false"))).alias(f"{c}__boolean"),
        ]
    row = df.agg(*checks).head()
    types = {}
    for c in cols:
        if not row[f"{c}__seen"]:
            types[c] = "string"
            continue
        types[c] = next((t for t in ("int", "bigint", "double", "boolean") if row[f"{c}__{t}"]), "string")
    return types


def retype_then_stringify(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Read text columns as their inferred types, then turn them back into text (``007`` becomes ``7``)."""
    cols = list(cols) if cols is not None else df.columns
    types = infer_text_types(df, cols)
    return df.select(
        [F.expr(f"try_cast(`{c}` AS {types[c]})").cast("string").alias(c) if c in types else F.col(c) for c in df.columns]
    )


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and NULLs."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
