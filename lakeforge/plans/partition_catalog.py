"""A partitioned external table whose catalog entries follow the folders that hold data.

Spark reads from such a table only the partitions that the catalog lists, so a
folder that was never registered is invisible and an entry whose folder has
emptied costs a listing on every query. Entries are added and removed with DDL;
data files are never touched.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partitions that one statement adds or removes.
ENTRIES_AT_A_TIME = 500


def declare_partitioned_table(spark: SparkSession, name: str, schema: StructType, keys: Sequence[str], root: str, fmt: str = "parquet") -> None:
    """Declare the external table over ``root`` if it does not exist. It has no entries, and so no rows, at first."""
    columns = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name not in keys), *(f"`{k}` string" for k in keys)])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} PARTITIONED BY ({', '.join(keys)}) LOCATION {_text(root)}")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _alter(spark: SparkSession, name: str, change: str, keys: Sequence[str], entries: Iterable[Sequence[str]], between: str) -> None:
    specs = ["PARTITION (" + ", ".join(f"`{k}` = {_text(v)}" for k, v in zip(keys, entry, strict=True)) + ")" for entry in entries]
    for at in range(0, len(specs), ENTRIES_AT_A_TIME):
        spark.sql(f"ALTER TABLE {name} {change} {between.join(specs[at:at + ENTRIES_AT_A_TIME])}")


def add_entries(spark: SparkSession, name: str, keys: Sequence[str], entries: Iterable[Sequence[str]]) -> None:
    """List partitions in the catalog; those already listed stay."""
    _alter(spark, name, "ADD IF NOT EXISTS", keys, entries, " ")


def remove_entries(spark: SparkSession, name: str, keys: Sequence[str], entries: Iterable[Sequence[str]]) -> None:
    """Take partitions off the catalog's list; their files stay."""
    _alter(spark, name, "DROP IF EXISTS", keys, entries, ", ")


def listed_entries(spark: SparkSession, name: str) -> set[tuple[str, ...]]:
    """The key values of every partition that the catalog lists."""
    return {tuple(unquote(part.split("=", 1)[1]) for part in row[0].split("/")) for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _rows(spark: SparkSession, name: str, keys: Sequence[str]) -> dict[tuple[str, ...], int]:
    spark.catalog.refreshTable(name)
    return {tuple(r)[:-1]: r["n"] for r in spark.table(name).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()}


def sync_entries(spark: SparkSession, name: str, keys: Sequence[str], stored: DataFrame) -> DataFrame:
    """Bring the table's entries in line with ``stored``, the distinct ``keys`` of partitions that hold rows.

    One report row per partition that holds rows or was listed: ``action`` is
    ``added``, ``removed`` or ``kept``, and ``rows_before`` and ``rows_after``
    are what the table returns for it. Only one row per partition reaches the driver.
    """
    before, listed = _rows(spark, name, keys), listed_entries(spark, name)
    holding = {tuple(r) for r in stored.select(*keys).collect()}
    add_entries(spark, name, keys, sorted(holding - listed))
    remove_entries(spark, name, keys, sorted(listed - holding))
    after = _rows(spark, name, keys)
    report = [
        (*entry, "kept" if entry in holding & listed else "added" if entry in holding else "removed", before.get(entry, 0), after.get(entry, 0))
        for entry in sorted(holding | listed)]
    return spark.createDataFrame(report, ", ".join([*(f"{k} string" for k in keys), "action string, rows_before long, rows_after long"]))
