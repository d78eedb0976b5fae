"""Erase the rows of requested profiles from the live lake and from backups, however many profiles are requested.

The request is a table and is joined, never put into the plan as literals. Only
partitions that hold a requested profile are rewritten, each from a complete copy
of the rows that stay, so a job that stops anywhere loses no one else's row and
can be run again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.jobs.lake import LAKE_FILE_SCHEMA, PARTITION_KEYS, partition_file_sizes, read_lake
from lakeforge.jobs.lake_upkeep import FILE_BYTES
from lakeforge.plans import workspace
from lakeforge.sinks import rewrites
from lakeforge.sources import partitions

_COUNTS = "profile_id long, partition_version string, dt string, n long"


def _erase(spark: SparkSession, requested: DataFrame, root: str) -> DataFrame:
    """Erase the profiles from one dataset; returns the erased rows per profile and partition."""
    rewrites.finish_rewrites(spark, root, PARTITION_KEYS)
    rows = read_lake(spark, root)
    # Counted before the join: a profile with very many rows is one row per task and partition from here on.
    held = rows.groupBy("profile_id", *PARTITION_KEYS).agg(F.count(F.lit(1)).alias("n")).join(requested, "profile_id", "left_semi")
    report = workspace.fresh_dir(spark, "erased-rows")
    held.write.parquet(report)
    erased = spark.read.schema(_COUNTS).parquet(report)
    hit = partition_file_sizes(spark, root).join(erased.groupBy(*PARTITION_KEYS).agg(F.sum("n").alias("n_erased")), PARTITION_KEYS).collect()
    files = {tuple(r[k] for k in PARTITION_KEYS): min(r["n_rows"] - r["n_erased"], -(-r["total_bytes"] // FILE_BYTES)) for r in hit}
    kept = {entry: n for entry, n in files.items() if n}
    if kept:
        named = spark.createDataFrame(list(kept), ", ".join(f"{k} string" for k in PARTITION_KEYS))
        stay = rows.join(F.broadcast(named), PARTITION_KEYS, "left_semi").join(requested, "profile_id", "left_anti")
        rewrites.rewrite_partitions(stay.select(*rows.columns), root, PARTITION_KEYS, kept)
    for entry in files.keys() - kept.keys():  # nothing stays: the partition becomes one file without rows
        spark.createDataFrame([], LAKE_FILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(partitions.partition_path(root, list(zip(PARTITION_KEYS, entry, strict=True))))
    return erased


def erase_profiles(spark: SparkSession, profiles: DataFrame, lake_root: str, backup_roots: Iterable[str]) -> DataFrame:
    """Erase every profile of the one-column table ``profiles`` from the lake and the backups below ``backup_roots``.

    One row per requested profile: rows erased from the lake, partitions of the
    lake that lost rows, and rows erased from backups. A NULL request erases
    nothing, and a repeated one counts once. Backups go first: a restore that runs
    between the two steps cannot bring a profile back.
    """
    listed = workspace.fresh_dir(spark, "erasure-requests")
    profiles.toDF("profile_id").select(F.col("profile_id").cast("long")).where("profile_id IS NOT NULL").distinct().write.parquet(listed)
    requested = spark.read.schema("profile_id long").parquet(listed)
    backups = [_erase(spark, requested, root) for root in backup_roots if workspace.path_exists(spark, root)]
    lake = _erase(spark, requested, lake_root).groupBy("profile_id").agg(F.sum("n").alias("lake_rows"), F.count(F.lit(1)).alias("lake_partitions"))
    copies = reduce(DataFrame.unionByName, backups, spark.createDataFrame([], _COUNTS)).groupBy("profile_id").agg(F.sum("n").alias("backup_rows"))
    return requested.join(lake, "profile_id", "left").join(copies, "profile_id", "left").select(
        "profile_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lake_rows", "lake_partitions", "backup_rows")))
