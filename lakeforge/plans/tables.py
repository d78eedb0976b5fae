"""Catalog tables: session views, CTAS, and inserts that replace, append or convert rows.

Tables are created with ``USING <format>`` (no Hive support needed). An
insert matches columns by position, as a SQL ``INSERT`` does; the coerced
insert converts each value to the target column's type with ``try_cast``, so a
value that does not fit becomes NULL instead of failing the load under ANSI
mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def ctas(df: DataFrame, name: str, fmt: str = "orc", view: str = "ctas_source") -> DataFrame:
    """Create a managed table ``name`` from a query over ``df`` (CREATE TABLE ... AS SELECT)."""
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"CREATE TABLE {name} USING {fmt} AS SELECT * FROM {view}")
    return df.sparkSession.table(name)


def create_table(spark: SparkSession, name: str, schema: Sequence[tuple[str, str]], fmt: str = "parquet", options: dict | None = None) -> None:
    """Create a managed table if it does not exist."""
    ddl = ", ".join(f"`{c}` {t}" for c, t in schema)
    opts = ""
    if options:
        opts = "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt} {opts}")


def insert_overwrite(df: DataFrame, name: str, schema: Sequence[tuple[str, str]] | None = None, fmt: str = "parquet") -> DataFrame:
    """Create ``name`` if absent (when a schema is given) and replace all its rows with ``df``'s."""
    if schema is not None:
        create_table(df.sparkSession, name, schema, fmt)
    df.write.insertInto(name, overwrite=True)
    return df.sparkSession.table(name)


def insert_append(df: DataFrame, name: str) -> DataFrame:
    """Append ``df``'s rows to the existing table ``name`` (by position)."""
    df.write.insertInto(name, overwrite=False)
    return df.sparkSession.table(name)


def coerce_to_table(df: DataFrame, name: str) -> DataFrame:
    """``df``'s columns, by position, converted to ``name``'s column types and names."""
    target = df.sparkSession.table(name).schema
    if len(target.fields) != len(df.columns):
        raise ValueError(f"{name} has {len(target.fields)} columns, the input {len(df.columns)}")
    return df.select(
        [F.expr(f"try_cast(`{src}` AS {field.dataType.simpleString()})").alias(field.name)
         for src, field in zip(df.columns, target.fields)]
    )


def insert_coerced(df: DataFrame, name: str, overwrite: bool = False) -> DataFrame:
    """Insert by position, converting each value to the target column's type (misfits become NULL)."""
    coerce_to_table(df, name).write.insertInto(name, overwrite=overwrite)
    return df.sparkSession.table(name)
