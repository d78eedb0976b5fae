"""Publish the partitioned token lake as an external table and keep its catalog entries true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.jobs.lake import LAKE_FILE_SCHEMA, PARTITION_KEYS, read_lake
from lakeforge.plans import partition_catalog


def registered_partitions(registry: DataFrame, table_name: str) -> DataFrame:
    """The distinct partitions that a registry lists for a table; a list that is not two values is passed over."""
    value = F.col("partition_values")
    two = (F.size(value) == 2) & F.forall(value, lambda v: v.isNotNull() & (v != ""))
    return registry.where((F.col("table_name") == table_name) & two).select(*(value[i].alias(k) for i, k in enumerate(PARTITION_KEYS))).distinct()


def catalog_sync(spark: SparkSession, table: str, lake_root: str, registry: DataFrame) -> DataFrame:
    """Declare ``table`` over the lake with the registry's partitions, then add those missing and remove those without rows.

    A table that exists keeps the entries it has, so a second call reports what changed since the first.
    """
    if not spark.catalog.tableExists(table):
        partition_catalog.declare_partitioned_table(spark, table, LAKE_FILE_SCHEMA, PARTITION_KEYS, lake_root)
        partition_catalog.add_entries(spark, table, PARTITION_KEYS, registered_partitions(registry, table.split(".")[-1]).collect())
    return partition_catalog.sync_entries(spark, table, PARTITION_KEYS, read_lake(spark, lake_root).select(*PARTITION_KEYS).distinct())


CATALOG_SYNC_SQL = """
WITH l AS (SELECT partition_version, dt, count(*) AS n FROM token_lake GROUP BY ALL),
r AS (SELECT DISTINCT partition_values[1] AS partition_version, partition_values[2] AS dt, true AS listed FROM partition_registry
      WHERE table_name = 'token_lake' AND len(partition_values) = 2 AND partition_values[1] <> '' AND partition_values[2] <> '')
SELECT partition_version, dt, CASE WHEN n IS NULL THEN 'removed' WHEN listed THEN 'kept' ELSE 'added' END AS action,
       CASE WHEN listed THEN coalesce(n, 0) ELSE 0 END::BIGINT AS rows_before, coalesce(n, 0)::BIGINT AS rows_after
FROM l FULL JOIN r USING (partition_version, dt)
"""
