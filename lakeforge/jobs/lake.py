"""Token-lake analytics and layout jobs.

The token lake holds one row per token of a sentence, partitioned by
``partition_version`` and ``dt`` and stored in files named by ``source_file``.
The analytics here read the lake as a table; the layout jobs read the
partition folders themselves.

Every aggregate is keyed so that Spark pre-aggregates per task before the
shuffle: the one profile that holds a tenth of all rows costs one partial row
per task, never a hot reducer full of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakeforge.functions.paths import last_segment, path_parts
from lakeforge.operators import filters, ranking
from lakeforge.plans import workspace
from lakeforge.sinks import writers
from lakeforge.sources import partitions
from lakeforge.sources.lines import decoded_path
from lakeforge.sources.tables import load_table

LAKE_COLUMNS = [
    "row_id",
    "profile_id",
    "sentence_id",
    "token_pos",
    "semioticclass",
    "inputtoken",
    "outputtoken",
    "partition_version",
    "dt",
    "source_file",
    "ingested_at",
]

# Columns stored inside each lake data file; partition_version and dt live in the folder names.
LAKE_FILE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("profile_id", LongType()),
        StructField("sentence_id", LongType()),
        StructField("token_pos", IntegerType()),
        StructField("semioticclass", StringType()),
        StructField("inputtoken", StringType()),
        StructField("outputtoken", StringType()),
        StructField("source_file", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

PARTITION_KEYS = ["partition_version", "dt"]


def token_lake(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "token_lake")


def read_lake(spark: SparkSession, lake_root: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole lake folder under the lake schema, partition columns as text."""
    schema = partitions.with_partition_columns(LAKE_FILE_SCHEMA, PARTITION_KEYS)
    return spark.read.format(fmt).schema(schema).load(lake_root).select(*LAKE_COLUMNS)


# -- analytics over the lake table ---------------------------------------------


def class_counts_by_day(lake: DataFrame) -> DataFrame:
    """Rows and distinct profiles per (version, day, semiotic class); classes compared exactly."""
    return lake.groupBy("partition_version", "dt", "semioticclass").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("profile_id").alias("n_profiles")
    )


def lake_class_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per day, version and class, to watch class mix and masking over time."""
    return class_counts_by_day(token_lake(spark, root))


CLASS_COUNTS_BY_DAY_SQL = """
SELECT partition_version, dt, semioticclass, count(*) AS n_rows, count(DISTINCT profile_id) AS n_profiles
FROM token_lake GROUP BY ALL
"""


def profile_skew(lake: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` profiles by row count with their share of all rows and their number of days."""
    # The total is a column-free count: Parquet answers it from file footers.
    total = lake.select(F.count(F.lit(1))).scalar()
    per_profile = (
        lake.where(F.col("profile_id").isNotNull())
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("dt").alias("n_days"))
    )
    ranked = ranking.top_n(per_profile, top, [F.col("n_rows").desc(), F.col("profile_id").asc()])
    return ranked.select(
        "rank", "profile_id", "n_rows", (F.col("n_rows") / total).cast("double").alias("share"), "n_days"
    ).orderBy("rank")


def lake_profile_skew(spark: SparkSession, root: str) -> DataFrame:
    """The 20 profiles with the most rows and their share of all rows, to expose skewed keys."""
    return profile_skew(token_lake(spark, root), 20)


PROFILE_SKEW_SQL = """
WITH p AS (
  SELECT profile_id, count(*) AS n_rows, count(DISTINCT dt) AS n_days FROM token_lake
  WHERE profile_id IS NOT NULL GROUP BY profile_id)
SELECT (row_number() OVER (ORDER BY n_rows DESC, profile_id))::INTEGER AS rank, profile_id, n_rows,
       n_rows::DOUBLE / (SELECT count(*) FROM token_lake) AS share, n_days
FROM p ORDER BY n_rows DESC, profile_id LIMIT 20
"""


#: Rows that one task compares in :func:`exact_duplicates`.
ROWS_PER_TASK = 250_000


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct full row occurring at least twice, with its number of copies (NULL equals NULL).

    Nearly all full rows differ, so counting them where they are read would
    keep every row of a file split in memory and save no shuffling. They are
    dealt out by content first, over more tasks the more rows there are, so
    that a task's memory stays the same as the table grows.
    """
    cols = df.columns
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def lake_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows stored more than once, with their copy counts."""
    return exact_duplicates(token_lake(spark, root).select(*LAKE_COLUMNS))


EXACT_DUPLICATES_SQL = f"""
SELECT {', '.join(LAKE_COLUMNS)}, count(*) AS n_copies FROM token_lake
GROUP BY ALL HAVING count(*) >= 2
"""


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order`` then by the remaining columns.

    ``max`` over a struct compares field by field, so the winner is
    deterministic even for full ties, and the aggregate is partial: each task
    keeps one candidate per key before the shuffle. Running it on its own
    output changes nothing.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_best")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def lake_latest_row_per_id(spark: SparkSession, root: str) -> DataFrame:
    """One row per row_id: the most recently ingested version (ties: greatest source file)."""
    return latest_per_key(token_lake(spark, root).select(*LAKE_COLUMNS), "row_id", ["ingested_at", "source_file"])


def late_arrivals(lake: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per (version, day): rows, rows more than ``late_hours`` after the day began, rows before it.

    The delay is measured in microseconds between two time-zone-free
    timestamps, so no session time zone or daylight-saving shift enters it.
    """
    day_start = F.to_timestamp_ntz(F.col("dt"), F.lit("yyyy-MM-dd"))
    delay = F.timestamp_diff("MICROSECOND", day_start, F.col("ingested_at"))
    limit_us = late_hours * 3600 * 1_000_000
    return (
        lake.select("partition_version", "dt", delay.alias("_delay"))
        .groupBy("partition_version", "dt")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("_delay") > limit_us, True)).alias("n_late"),
            F.count(F.when(F.col("_delay") < 0, True)).alias("n_early"),
            (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def lake_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows that arrived more than two days late or before their day."""
    return late_arrivals(token_lake(spark, root))


LATE_ARRIVALS_SQL = """
SELECT partition_version, dt, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(strptime(dt, '%Y-%m-%d')) > 172800000000) AS n_late,
       count(*) FILTER (WHERE ingested_at < strptime(dt, '%Y-%m-%d')) AS n_early,
       max(epoch_us(ingested_at) - epoch_us(strptime(dt, '%Y-%m-%d'))) / 3600000000.0 AS max_delay_hours
FROM token_lake GROUP BY ALL
"""


def daily_profiles_approx(lake: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL profiles per day (HyperLogLog++, relative std. error ``rsd``).

    Each task keeps one fixed-size sketch per day, so memory does not grow
    with the number of profiles.
    """
    return lake.groupBy("dt").agg(F.approx_count_distinct("profile_id", rsd).alias("approx_profiles"))


def lake_daily_profiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Cheap distinct-profile estimate per day at scale."""
    return daily_profiles_approx(token_lake(spark, root))


PROFILE_VALUES = ["4611686018427387941", "0184", "n/a", " 7"]


def lake_filter_profile_values(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows whose profile_id is one of a list of text arguments read as integers."""
    return filters.filter_in(token_lake(spark, root).select(*LAKE_COLUMNS), "profile_id", PROFILE_VALUES)


FILTER_PROFILE_VALUES_SQL = f"""
SELECT {', '.join(LAKE_COLUMNS)} FROM token_lake WHERE profile_id IN (4611686018427387941, 184)
"""


def lake_repartition_write(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the lake as unpartitioned snappy Parquet over at most 60 files; read it back."""
    target = workspace.fresh_dir(spark, "lake-60-files")
    writers.repartition_write(token_lake(spark, root).select(*LAKE_COLUMNS), target, 60, codec="snappy")
    return spark.read.parquet(target)


REPARTITION_WRITE_SQL = f"SELECT {', '.join(LAKE_COLUMNS)} FROM token_lake"


def schema_drift_report(lake: DataFrame, watched: Sequence[str]) -> DataFrame:
    """Per (version, day): rows, and which ``watched`` columns are NULL in every row (sorted)."""
    present = [F.max(F.col(c).isNotNull()).alias(c) for c in watched]
    per_part = lake.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias("n_rows"), *present)
    absent = F.filter(
        F.array(*[F.when(~F.col(c), F.lit(c)) for c in sorted(watched)]), lambda x: x.isNotNull()
    )
    return per_part.select(*PARTITION_KEYS, "n_rows", absent.alias("absent_columns"))


DRIFT_WATCHED = ["profile_id", "sentence_id", "token_pos", "semioticclass", "inputtoken", "outputtoken"]


def lake_schema_drift_report(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per lake partition folder, the watched columns that are entirely absent (read as NULL)."""
    return schema_drift_report(read_lake(spark, lake_root), DRIFT_WATCHED)


# -- jobs over the partition folders -------------------------------------------


def source_file_tag(spark: SparkSession, lake_root: str) -> DataFrame:
    """Each row with the folder below the root it was read from and its file name."""
    schema = partitions.with_partition_columns(LAKE_FILE_SCHEMA, PARTITION_KEYS)
    df = spark.read.schema(schema).parquet(lake_root)
    rel = partitions.relative_to(spark, lake_root, "_path")
    tagged = df.select("row_id", F.col("_metadata.file_path").alias("_path"))
    parent, _ = path_parts(rel)
    return tagged.select("row_id", parent.alias("parent"), last_segment(decoded_path(F.col("_path"))).alias("file_name"))


def partition_preview(
    spark: SparkSession, lake_root: str, version: str, days: Sequence[str], n: int = 5, fmt: str = "parquet"
) -> DataFrame:
    """The ``n`` rows with the smallest row_id in the named day partitions (each must exist)."""
    df = partitions.partition_scan(
        spark, lake_root, fmt, ("partition_version", version), "dt", days, on_missing="error", schema=LAKE_FILE_SCHEMA
    )
    return df.select(*LAKE_COLUMNS).orderBy("row_id").limit(n)


PREVIEW_DAYS = ["2023-02-22", "2023-02-23", "2023-02-24"]


def lake_partition_preview(spark: SparkSession, lake_root: str) -> DataFrame:
    """Preview three named day partitions of version v1: first five rows by row_id."""
    return partition_preview(spark, lake_root, "v1", PREVIEW_DAYS, 5)


def listed_days(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last`` inclusive, as 'YYYY-MM-DD'."""
    import datetime as _dt

    d = _dt.date.fromisoformat(first)
    end = _dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d.isoformat())
        d += _dt.timedelta(days=1)
    return out


def partition_file_counts(spark: SparkSession, lake_root: str, report_path: str) -> DataFrame:
    """Files holding rows per day partition of version v1, 2023-01-01 to 2023-04-30, as a one-file CSV report."""
    from lakeforge.plans import audit

    days = listed_days("2023-01-01", "2023-04-30")
    return audit.file_count_report(
        spark, lake_root, "parquet", ("partition_version", "v1"), "dt", days, report_path, schema=StructType([])
    )


def load_new_partitions(
    spark: SparkSession, batch: DataFrame, registry_path: str, target_root: str, table_name: str, database: str, batch_id: str
) -> DataFrame:
    """Load only batch partitions not yet in the catalog registry, register them, report every partition.

    The report is fixed (written) before anything else changes, so it reflects
    the registry as it was. Rows are added to what a partition already holds,
    as it may have data without being registered. ``batch_id`` names the
    delivery: a retry under the same name adds nothing twice. Registration comes
    last; a second run reports every partition as existing and loads nothing.
    """
    from lakeforge.plans import audit

    registry = spark.read.parquet(registry_path)
    registered = registry.where(
        (F.col("table_name") == table_name) & (F.size("partition_values") == len(PARTITION_KEYS))
    ).select(
        F.col("partition_values")[0].alias("partition_version"), F.col("partition_values")[1].alias("dt")
    )
    actions = audit.new_partition_actions(batch, registered, PARTITION_KEYS)
    report_path = workspace.fresh_dir(spark, "new-partitions-report")
    actions.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    loaded = report.where(F.col("action") == "loaded").select(*PARTITION_KEYS)
    rows = batch.join(loaded, on=PARTITION_KEYS, how="left_semi")
    writers.parquet_append_batch(rows, target_root, PARTITION_KEYS, batch_id)
    name = F.concat(F.lit("partition_version="), F.col("partition_version"), F.lit("/dt="), F.col("dt"))
    entries = loaded.select(
        name.alias("partition_name"),
        F.lit(database).alias("database_name"),
        F.lit(table_name).alias("table_name"),
        F.array("partition_version", "dt").alias("partition_values"),
        F.concat(F.lit(target_root.rstrip("/") + "/"), name, F.lit("/")).alias("location"),
        F.localtimestamp().alias("registered_at"),
    )
    entries.write.mode("append").parquet(registry_path)
    return report.select("partition_version", "dt", "action", "n_rows")


def partition_file_sizes(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per lake partition: data files, rows, total bytes and smallest and largest file, for compaction planning.

    File sizes come from ``_metadata.file_size`` of the rows read, so only
    files holding rows count. One grouped pass per (partition, file), then per
    partition.
    """
    schema = partitions.with_partition_columns(StructType([]), PARTITION_KEYS)
    df = spark.read.schema(schema).parquet(lake_root)
    per_file = df.groupBy(*PARTITION_KEYS, F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("_metadata.file_size")).alias("_bytes")
    )
    return per_file.groupBy(*PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("_rows").alias("n_rows"),
        F.sum("_bytes").alias("total_bytes"),
        F.min("_bytes").alias("min_file_bytes"),
        F.max("_bytes").alias("max_file_bytes"),
    )


NEW_PARTITION_LOAD_SQL = """
WITH b AS (SELECT partition_version, dt, count(*) AS n_rows FROM token_lake GROUP BY ALL),
r AS (SELECT DISTINCT partition_values[1] AS pv, partition_values[2] AS day FROM partition_registry
      WHERE table_name = 'token_lake' AND len(partition_values) = 2)
SELECT b.partition_version, b.dt, CASE WHEN r.pv IS NULL THEN 'loaded' ELSE 'exists' END AS action, b.n_rows
FROM b LEFT JOIN r ON b.partition_version = r.pv AND b.dt = r.day
"""

PARTITION_FILE_COUNTS_SQL = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS dt FROM range(DATE '2023-01-01', DATE '2023-05-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT dt, count(DISTINCT source_file) AS n FROM token_lake WHERE partition_version = 'v1' GROUP BY dt)
SELECT 'dt=' || days.dt AS partition_date, coalesce(c.n, 0)::BIGINT AS file_count FROM days LEFT JOIN c USING (dt)
"""

SOURCE_FILE_TAG_SQL = """
SELECT row_id, 'partition_version=' || partition_version || '/dt=' || dt AS parent, source_file AS file_name
FROM token_lake
"""

SCHEMA_DRIFT_REPORT_SQL = "SELECT partition_version, dt, count(*) AS n_rows, list_filter([" + ", ".join(
    f"CASE WHEN count({c}) = 0 THEN '{c}' END" for c in sorted(DRIFT_WATCHED)
) + "], lambda x: x IS NOT NULL) AS absent_columns FROM token_lake GROUP BY ALL"
