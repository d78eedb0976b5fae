"""Replace partitions of a dataset by rows that are computed from the dataset itself.

The new files of all partitions are first written completely to a folder
beside the partitions (``_rewrites``, which readers skip). Only then are the live
partitions overwritten, from that copy. If the job stops in between, the copy
still holds every row: ``finish_rewrites`` repeats the overwrite, which gives
the same files again. Partitions that are not part of the rewrite keep theirs.
A rewrite that ends removes its copy, so rows that it took out are gone for good;
the copy of one that stopped stays, marked as applied once it has been.

A dataset without partitions has nothing to lose, so its first rows are written
once, in place. If that write stops, the caller gives the same rows again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.plans import workspace
from lakeforge.sources.partitions import with_partition_columns

_FILE = "_file"


def rewrite_partitions(df: DataFrame, root: str, keys: Sequence[str], files: Mapping[tuple[str, ...], int]) -> None:
    """Replace the partitions named in ``files`` by the rows of ``df``, each spread over exactly so many files.

    ``files`` maps the values of ``keys`` to a number of files. Every named
    partition must have at least as many rows in ``df`` as files, and ``df``
    may read the partitions themselves.
    """
    if not files:
        return
    spark, first, plan = df.sparkSession, 0, []
    for values, n in files.items():
        plan.append((*values, first, n))
        first += n
    names = [f"_{k}" for k in keys]
    placed = spark.createDataFrame(plan, ", ".join([*(f"{c} string" for c in names), "_first int", "_n int"]))
    match = [df[k] == placed[c] for k, c in zip(keys, names, strict=True)]
    rows = df.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(placed), match)
    rows = rows.withColumn(_FILE, (F.col("_first") + F.col("_row") % F.col("_n")).cast("int")).drop(*names, "_first", "_n", "_row")
    if not any(name.startswith(f"{keys[0]}=") for name in workspace.list_dir(spark, root)):
        _write(rows, first, root, keys)
        return
    staged = f"{root.rstrip('/')}/_rewrites/{uuid.uuid4().hex}"
    rows.repartitionById(first, _FILE).write.partitionBy(*keys).parquet(staged)
    _overwrite(spark, staged, root, keys, first)
    workspace.remove_new_dir(spark, staged)


def finish_rewrites(spark: SparkSession, root: str, keys: Sequence[str]) -> None:
    """Complete rewrites that stopped after their copy was written; run it before anything else changes the dataset."""
    folder = f"{root.rstrip('/')}/_rewrites"
    for name in workspace.list_dir(spark, folder):
        written, done = (workspace.path_exists(spark, f"{folder}/{name}/{mark}") for mark in ("_SUCCESS", "_APPLIED"))
        if written and not done:
            _overwrite(spark, f"{folder}/{name}", root, keys)


def _overwrite(spark: SparkSession, staged: str, root: str, keys: Sequence[str], n_files: int | None = None) -> None:
    """Overwrite the live partitions from the copy; without ``n_files`` its files are counted from its rows."""
    schema = with_partition_columns(spark.read.parquet(staged).schema, keys)
    rows = spark.read.schema(schema).parquet(staged)
    n = n_files or rows.agg(F.max(_FILE)).first()[0] + 1
    _write(rows, n, root, keys)
    workspace.make_mark(spark, f"{staged}/_APPLIED")


def _write(rows: DataFrame, n_files: int, root: str, keys: Sequence[str]) -> None:
    """Make the rows the whole content of their partitions; others stay."""
    rows.repartitionById(n_files, _FILE).drop(_FILE).write.option("partitionOverwriteMode", "dynamic").partitionBy(*keys).mode("overwrite").parquet(root)
