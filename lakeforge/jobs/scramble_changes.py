"""What changed between each scramble run's backup and the live lake, and which changes the run asked for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.jobs.lake import LAKE_FILE_SCHEMA
from lakeforge.jobs.masking import MASKABLE
from lakeforge.jobs.scramble import Run
from lakeforge.plans import audit
from lakeforge.sources import partitions

_DAY = ["run_id", "partition_version", "dt"]


def _entries(rows: DataFrame, run: Run, live: bool) -> DataFrame:
    """One row per stored value: the day, row_id, column name, the value as text, and the side it is stored on."""
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in MASKABLE)))
    cells = rows.select(F.col(run.key1).alias("partition_version"), F.col(run.key2).alias("dt"), "row_id", value.alias("cell"))
    return cells.select("partition_version", "dt", "row_id", "cell.*", F.lit(live).alias("live"))


def change_audit(spark: SparkSession, runs: list[Run], lake_base: str, backup_base: str) -> DataFrame:
    """Per backed-up run, requested day and column: rows compared, changed, and changed with or without a request.

    Rows are paired by ``row_id``. A row stored several times has a set of
    values, which is compared whole, so copies make no difference. A change was
    requested if the run scrambles that column and the backup holds one of its
    values. Sets are compared by counting each value per side, so no task holds
    all copies of a row. Nothing is written.
    """
    runs = [r for r in runs if r.backup_enabled and r.dates]
    days = spark.createDataFrame([(r.run_id, r.value1, d) for r in runs for d in r.dates], ", ".join(f"{c} string" for c in _DAY))
    targets = {(r.run_id, r.attribute_name, audit.target_key(LAKE_FILE_SCHEMA[r.attribute_name].dataType, v))
               for r in runs if r.attribute_name in MASKABLE for v in r.attribute_values}
    wanted = spark.createDataFrame([t for t in targets if t[2] is not None], "run_id string, column_name string, value string").withColumn("wanted", F.lit(True))

    parts = []
    for run in runs:
        for live, root in ((True, run.live_root(lake_base)), (False, run.backup_root(backup_base))):
            rows = partitions.partition_scan(
                spark, root, run.file_type, (run.key1, run.value1), run.key2, run.dates, on_missing="skip", schema=LAKE_FILE_SCHEMA)
            if rows is not None:
                parts.append(_entries(rows, run, live).withColumn("run_id", F.lit(run.run_id)))
    columns = days.select(*_DAY, F.explode(F.array(*map(F.lit, MASKABLE))).alias("column_name"))
    if not parts:
        return columns.select("*", *(F.lit(0).cast("long").alias(c) for c in ("n_compared", "n_changed", "n_requested", "n_unrequested")))
    cell = [*_DAY, "row_id", "column_name"]
    values = reduce(DataFrame.unionByName, parts).groupBy(*cell, "value").agg(F.bool_or("live").alias("live"), F.bool_or(~F.col("live")).alias("backup"))
    asked = F.bool_or(F.col("backup") & F.coalesce("wanted", F.lit(False)))
    cells = values.join(F.broadcast(wanted), ["run_id", "column_name", "value"], "left").groupBy(*cell).agg(
        (F.bool_or("live") & F.bool_or("backup")).alias("paired"), F.bool_or(F.col("live") != F.col("backup")).alias("changed"), asked.alias("requested"))
    counts = cells.where("paired").groupBy(*_DAY, "column_name").agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if("changed").alias("n_changed"), F.count_if(F.col("changed") & F.col("requested")).alias("n_requested"))
    number = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_compared", "n_changed", "n_requested")}
    return columns.join(counts, [*_DAY, "column_name"], "left").select(
        *_DAY, "column_name", *(n.alias(c) for c, n in number.items()), (number["n_changed"] - number["n_requested"]).alias("n_unrequested"))


def _column_sql(column: str) -> str:
    kind = LAKE_FILE_SCHEMA[column].dataType.simpleString()
    hit = "v = old_value" if kind == "string" else "regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) = TRY_CAST(old_value AS BIGINT)"
    return f"""
SELECT q.run_id, q.partition_version, q.dt, '{column}' AS column_name, count(n.row_id) AS n_compared, count(*) FILTER (old IS DISTINCT FROM new) AS n_changed,
       count(*) FILTER (old IS DISTINCT FROM new AND a = '{column}' AND len(list_filter(old, lambda old_value: len(list_filter(vals, lambda v: {hit})) > 0)) > 0) AS n_requested
FROM req q LEFT JOIN (
  SELECT * FROM (SELECT run_id, partition_version, dt, row_id, list_sort(list(DISTINCT coalesce({column}::VARCHAR, chr(1)))) AS old FROM token_backup GROUP BY ALL)
  JOIN (SELECT partition_version, dt, row_id, list_sort(list(DISTINCT coalesce({column}::VARCHAR, chr(1)))) AS new FROM token_lake GROUP BY ALL)
  USING (partition_version, dt, row_id)) n USING (run_id, partition_version, dt)
GROUP BY ALL"""


CHANGE_AUDIT_SQL = f"""
WITH req AS (SELECT DISTINCT run_id, partition_value_1 AS partition_version, unnest(part_dates) AS dt, attribute_name AS a, attribute_values AS vals
             FROM scramble_runs WHERE backup_enabled = 'yes'),
found AS ({' UNION ALL '.join(map(_column_sql, MASKABLE))})
SELECT run_id, partition_version, dt, column_name, n_compared, n_changed, n_requested, n_changed - n_requested AS n_unrequested FROM found
"""
