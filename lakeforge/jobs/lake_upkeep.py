"""Keeping the partitioned token lake: appending deliveries and compacting small files.

Both jobs change a live lake, so both can be run again after a stop: a delivery
is appended once however often it is repeated, and a compaction that stopped is
completed first by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.jobs.lake import LAKE_COLUMNS, PARTITION_KEYS, partition_file_sizes, read_lake, token_lake
from lakeforge.plans import workspace
from lakeforge.sinks import rewrites, writers

FILE_BYTES = 128 * 1024 * 1024


def append_delivery(spark: SparkSession, rows: DataFrame, lake_root: str, batch: str) -> DataFrame:
    """Append the rows of one delivery to the lake and report what each partition gained.

    Every partition that the delivery has rows for gains one file; stored rows
    stay as they are. The report is written before any file moves into the
    lake, so a repeated call gives the same one and adds nothing twice.
    """
    added = rows.groupBy(*PARTITION_KEYS).agg(F.count("*").alias("rows_added"))

    def write_report(path: str) -> None:
        before = None
        if any(not name.startswith(("_", ".")) for name in workspace.list_dir(spark, lake_root)):
            days = [r["dt"] for r in added.select("dt").distinct().collect()]
            before = read_lake(spark, lake_root).where(F.col("dt").isin(days)).groupBy(*PARTITION_KEYS).agg(F.count("*").alias("rows_before"))
        report = added.join(before, PARTITION_KEYS, "left") if before else added.withColumn("rows_before", F.lit(0))
        report.select(F.lit(batch).alias("batch"), *PARTITION_KEYS, F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), "rows_added").write.parquet(path)

    report = workspace.written_once(spark, f"{lake_root}/_reports/{batch}", write_report)
    writers.parquet_append_batch(rows, lake_root, PARTITION_KEYS, batch, one_file=True)
    return spark.read.parquet(report)


def append_by_month(spark: SparkSession, rows: DataFrame, lake_root: str) -> DataFrame:
    """Append the rows of each calendar month of ``ingested_at`` as one delivery, in order; all reports together."""
    month = F.date_format("ingested_at", "yyyy-MM")
    out = None
    for (batch,) in sorted(rows.select(month).distinct().collect()):
        start = F.to_timestamp_ntz(F.lit(f"{batch}-01"), F.lit("yyyy-MM-dd"))
        own = rows.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 1 MONTH")))
        report = append_delivery(spark, own, lake_root, batch)
        out = report if out is None else out.unionByName(report)
    return out


def lake_batch_append(spark: SparkSession, root: str) -> DataFrame:
    """Fill an empty lake with the monthly deliveries of ``token_lake``; rows before and rows gained per batch and partition."""
    return append_by_month(spark, token_lake(spark, root).select(*LAKE_COLUMNS), workspace.fresh_dir(spark, "lake-by-month"))


BATCH_APPEND_SQL = """
WITH b AS (SELECT strftime(ingested_at, '%Y-%m') AS batch, partition_version, dt, count(*) AS n FROM token_lake GROUP BY ALL)
SELECT batch, partition_version, dt,
       coalesce(sum(n) OVER (PARTITION BY partition_version, dt ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS rows_before,
       n AS rows_added
FROM b
"""


def compact_partitions(spark: SparkSession, lake_root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have more files than their size needs into as many files as it does.

    One report row per partition. Rows stay the same, and other partitions keep
    their files. Only one row per partition reaches the driver.
    """
    rewrites.finish_rewrites(spark, lake_root, PARTITION_KEYS)
    columns = [*PARTITION_KEYS, "n_rows", "total_bytes", "n_files"]
    before = [tuple(r) for r in partition_file_sizes(spark, lake_root).select(*columns).collect()]
    needed = {(version, day): -(-size // file_bytes) for version, day, _, size, files in before if files > -(-size // file_bytes)}
    if needed:
        named = spark.createDataFrame(list(needed), ", ".join(f"{k} string" for k in PARTITION_KEYS))
        rewrites.rewrite_partitions(read_lake(spark, lake_root).join(F.broadcast(named), PARTITION_KEYS, "left_semi"), lake_root, PARTITION_KEYS, needed)
    known = spark.createDataFrame(before, "partition_version string, dt string, n_rows long, total_bytes long, files_before long")
    after = partition_file_sizes(spark, lake_root).select(*PARTITION_KEYS, F.col("n_files").alias("files_after"))
    done = F.col("files_before") > F.ceil(F.col("total_bytes") / file_bytes)
    return known.join(after, PARTITION_KEYS, "left").select(
        *PARTITION_KEYS, "n_rows", "total_bytes", "files_before", "files_after", done.alias("compacted"))


def lake_partition_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact a lake that monthly deliveries have filled, one file for each partition and delivery."""
    lake_root = workspace.fresh_dir(spark, "lake-by-month")
    append_by_month(spark, token_lake(spark, root).select(*LAKE_COLUMNS), lake_root)
    return compact_partitions(spark, lake_root)
