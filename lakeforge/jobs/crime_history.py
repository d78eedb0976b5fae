"""Every version of each reported offense, with the extract that brought it and the one that replaced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.jobs.crime import ORC_SCHEMA, PROVENANCE, crime_lines
from lakeforge.jobs.crime_clean import extract_records
from lakeforge.plans import workspace
from lakeforge.sinks import rewrites
from lakeforge.sources import csv_records
from lakeforge.sources.partitions import with_partition_columns

KEY = ["incident_number", "offense_code"]
TRACKED = ["district", "reporting_area", "shooting", "ucr_part", "street"]
HISTORY_COLUMNS = [*KEY, "version", *TRACKED, "valid_from", "valid_to"]
_BUCKET = "bucket"


def offense_states(lines: DataFrame) -> DataFrame:
    """What each extract says about an offense: the key, the extract and the tracked values of its last line."""
    rows = csv_records.typed_columns(extract_records(lines), [c for c in ORC_SCHEMA if c[0] in KEY + TRACKED], signed_plus=True, keep=PROVENANCE)
    last = rows.dropna(subset=KEY).groupBy(*KEY, "source_file").agg(F.max(F.struct("line_no", *TRACKED)).alias("r"))
    return last.select(*KEY, F.col("source_file").alias("valid_from"), *(F.col(f"r.{c}").alias(c) for c in TRACKED))


def versions(states: DataFrame) -> DataFrame:
    """Number the states of each offense in the order of their extracts, leaving out those that repeat the one before."""
    order = Window.partitionBy(*KEY).orderBy("valid_from")
    values = F.struct(*TRACKED)
    changed = states.withColumn("_same", values.eqNullSafe(F.lag(values).over(order))).where("NOT _same")
    return changed.select(*KEY, F.row_number().over(order).alias("version"), *TRACKED, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def add_extracts(spark: SparkSession, states: DataFrame, path: str, buckets: int = 16) -> DataFrame:
    """Add the states of one or more extracts to the history stored at ``path`` and return all of it.

    Extracts must come in order; one that comes again changes nothing. A stored
    version is itself a state, that of the extract which brought it, so old and
    new ones are numbered together. The table is partitioned by a hash of the
    offense, and only partitions that the extracts have offenses for are rewritten.
    """
    rewrites.finish_rewrites(spark, path, [_BUCKET])
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("string")
    new = states.withColumn(_BUCKET, bucket).persist()
    try:
        touched = [r[_BUCKET] for r in new.select(_BUCKET).distinct().collect()]
        stored, known = _stored(spark, path), new
        if stored is not None:
            old = stored.where(F.col(_BUCKET).isin(touched)).select(*new.columns)
            known = new.unionByName(old.join(new, [*KEY, "valid_from"], "left_anti"))
        rewrites.rewrite_partitions(versions(known).withColumn(_BUCKET, bucket), path, [_BUCKET], {(b,): 1 for b in touched})
    finally:
        new.unpersist()
    history = _stored(spark, path)
    return (versions(states) if history is None else history).select(*HISTORY_COLUMNS)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if not any(name.startswith(f"{_BUCKET}=") for name in workspace.list_dir(spark, path)):
        return None
    return spark.read.schema(with_partition_columns(spark.read.parquet(path).schema, [_BUCKET])).parquet(path)


def crime_offense_history(spark: SparkSession, root: str) -> DataFrame:
    """The offense history of all crime extracts."""
    return add_extracts(spark, offense_states(crime_lines(spark, root)), workspace.fresh_dir(spark, "offense-history"))
