"""Loading the lake's named tables.

A folder of tables holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Only the columns a job selects are read: Parquet column pruning and filter
pushdown reach the scan because nothing here forces a full projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
