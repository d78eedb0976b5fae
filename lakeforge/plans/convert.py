"""Conversions between raw text and partitioned columnar datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lakeforge.operators.columns import cast_all_to_string
from lakeforge.sinks import writers
from lakeforge.sources import csv, partitions


def csv_to_partitioned_parquet(
    spark: SparkSession, src: str, dst: str, by: str | Sequence[str], infer: bool = False, mode: str = "overwrite"
) -> DataFrame:
    """Land CSV (with a header) as all-string Parquet partitioned by ``by``; return it read back.

    With ``infer`` the values are typed first and then turned back into text
    (``007`` becomes ``7``); without it the text is kept as written.
    ``overwrite`` replaces the whole target, ``append`` adds to it. The read
    declares every column a string, so date-like partition values stay text.
    """
    by = [by] if isinstance(by, str) else list(by)
    raw = csv.csv_scan_infer(spark, src) if infer else csv.csv_scan_header(spark, src)
    rows = cast_all_to_string(raw)
    if mode == "overwrite":
        writers.parquet_overwrite_partitioned(rows, dst, by)
    elif mode == "append":
        writers.parquet_append_partitioned(rows, dst, by)
    else:
        raise ValueError("mode must be 'overwrite' or 'append'")
    schema = StructType([StructField(c, StringType()) for c in rows.columns])
    return spark.read.schema(partitions.with_partition_columns(schema, by)).parquet(dst).select(*rows.columns)
