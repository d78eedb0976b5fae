"""The privacy scrambler: back up what a run asks for, then mask its target values in the live lake.

All backups are complete before the first value is masked, and a partition that
a run has backed up is never written again. So a run that stops anywhere can be
repeated: its backup still holds the values from before.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeforge.jobs.lake import LAKE_COLUMNS, LAKE_FILE_SCHEMA, partition_file_sizes, read_lake
from lakeforge.jobs.lake_upkeep import FILE_BYTES
from lakeforge.jobs.scramble import Run
from lakeforge.operators.filters import typed_values
from lakeforge.plans import audit, workspace
from lakeforge.sinks import rewrites
from lakeforge.sources import partitions

MASK = "XXXXXX"
MASKABLE = ["profile_id", "sentence_id", "token_pos", "semioticclass", "inputtoken", "outputtoken"]


def back_up(spark: SparkSession, runs: list[Run], lake_base: str, backup_base: str) -> None:
    """Copy each run's partitions to its backup folder if backups are enabled; those already there stay as they are."""
    for run in runs:
        if not run.backup_enabled:
            continue
        root, fixed = run.backup_root(backup_base), (run.key1, run.value1)
        there = set(workspace.list_dir(spark, partitions.partition_path(root, [fixed])))
        days = [d for d in run.dates if f"{run.key2}={partitions.escape_partition_value(d)}" not in there]
        rows = partitions.partition_scan(
            spark, run.live_root(lake_base), run.file_type, fixed, run.key2, days, on_missing="skip", schema=LAKE_FILE_SCHEMA)
        if rows is not None:
            audit.restore_partitions(rows, root, [run.key1, run.key2], run.file_type)


def _target(run: Run, column: str) -> Column:
    """Whether a row of the run's partitions holds one of its values in ``column``; masked values count no more."""
    values = [v for v in typed_values(LAKE_FILE_SCHEMA[column].dataType, run.attribute_values) if v != MASK]
    found = F.col(run.key1).eqNullSafe(run.value1) & F.col(run.key2).isin(list(run.dates)) & F.col(column).isin(values)
    return F.coalesce(found, F.lit(False))


def mask_values(spark: SparkSession, runs: list[Run], lake_root: str) -> None:
    """Mask the values of all runs over one dataset in a single rewrite of the partitions that hold any.

    Text becomes ``XXXXXX`` and a number NULL. All runs look at the values as
    they are before the rewrite, so their order makes no difference.
    """
    hits: dict[str, Column] = {}
    for column in MASKABLE:
        own = [_target(r, column) for r in runs if r.attribute_name == column and r.dates]
        if own:
            hits[column] = reduce(or_, own)
    if not hits:
        return
    keys = [runs[0].key1, runs[0].key2]
    lake, days = read_lake(spark, lake_root), sorted({d for r in runs for d in r.dates})
    asked = lake.where(F.col(keys[1]).isin(days))
    held = asked.where(reduce(or_, hits.values())).select(*keys).distinct()
    sizes = partition_file_sizes(spark, lake_root).join(F.broadcast(held), keys, "left_semi").collect()
    files = {(r[keys[0]], r[keys[1]]): max(1, -(-r["total_bytes"] // FILE_BYTES)) for r in sizes}
    if not files:
        return
    named = spark.createDataFrame(list(files), ", ".join(f"{k} string" for k in keys))
    masked = asked.join(F.broadcast(named), keys, "left_semi").select(*(
        F.when(hits[c], F.lit(MASK if isinstance(LAKE_FILE_SCHEMA[c].dataType, StringType) else None)).otherwise(F.col(c)).alias(c) if c in hits else c
        for c in LAKE_COLUMNS))
    rewrites.rewrite_partitions(masked, lake_root, keys, files)


def apply_runs(spark: SparkSession, runs: list[Run], lake_base: str, backup_base: str) -> DataFrame:
    """Back up and mask for every run, then read the whole lake back. A run that names a column outside ``MASKABLE`` masks nothing."""
    if unknown := [r.run_id for r in runs if r.file_type != "parquet"]:
        raise ValueError(f"only Parquet datasets can be masked; nothing was changed for the sake of {unknown}")
    roots = {}
    for run in runs:
        roots.setdefault(run.live_root(lake_base), []).append(run)
    for root, own in roots.items():
        rewrites.finish_rewrites(spark, root, [own[0].key1, own[0].key2])
    back_up(spark, runs, lake_base, backup_base)
    for root, own in roots.items():
        mask_values(spark, own, root)
    return reduce(DataFrame.unionByName, (read_lake(spark, root) for root in sorted(roots)))


def _masked_sql(column: str) -> str:
    if column not in MASKABLE:
        return column
    text = isinstance(LAKE_FILE_SCHEMA[column].dataType, StringType)
    values = "v" if text else "list_transform(list_filter(v, lambda x: regexp_full_match(x, '[+-]?[0-9]+')), lambda x: TRY_CAST(x AS BIGINT))"
    return (f"CASE WHEN EXISTS (SELECT 1 FROM r WHERE a = '{column}' AND pv = l.partition_version AND list_contains(days, l.dt) "
            f"AND list_contains({values}, l.{column})) THEN {repr(MASK) if text else 'NULL'} ELSE l.{column} END AS {column}")


APPLIED_RUNS_SQL = f"""
WITH r AS (SELECT attribute_name AS a, partition_value_1 AS pv, part_dates AS days, attribute_values AS v FROM scramble_runs)
SELECT {', '.join(map(_masked_sql, LAKE_COLUMNS))} FROM token_lake l
"""
