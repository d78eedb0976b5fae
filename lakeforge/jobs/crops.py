"""Crop production text: an external table under Hive text rules, a CSV reading, yields.

The same headerless files are read two ways. The external table keeps Hive's
text rules (quotes are plain characters, so a quoted crop name with a comma
shifts the later fields; seasons keep their padding). The CSV reading honours
quotes and reads numbers strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import csv_records, delimited
from lakeforge.sources.lines import read_lines
from lakeforge.sources.tables import load_table

# Declared columns of the external crop table (``distict`` is the declared spelling).
EXTERNAL_SCHEMA = [
    ("state", "string"),
    ("distict", "string"),
    ("cropyear", "int"),
    ("season", "string"),
    ("crop", "string"),
    ("area", "bigint"),
    ("production", "decimal(10,0)"),
]

CSV_SCHEMA = [
    ("state", "string"),
    ("district", "string"),
    ("cropyear", "int"),
    ("season", "string"),
    ("crop", "string"),
    ("area", "bigint"),
    ("production", "double"),
]


def crop_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "crop_lines")


def crop_rows(lines: DataFrame) -> DataFrame:
    """Rows of the external crop table computed from raw lines."""
    return delimited.parse_delimited(lines, EXTERNAL_SCHEMA)


def external_table(spark: SparkSession, text_root: str, name: str) -> DataFrame:
    """Register the crop files as a database-qualified external table (if absent) and query it."""
    delimited.declare_text_table(spark, name, text_root, EXTERNAL_SCHEMA)
    return spark.table(name)


def csv_scan_schema(spark: SparkSession, text_root: str) -> DataFrame:
    """Read headerless crop CSV into the declared nullable fields by position; bad numbers are NULL."""
    names = [c for c, _ in CSV_SCHEMA]
    raw = csv_records.parse_csv_lines(read_lines(spark, text_root), names, header=False, keep=(), multi_line=False)
    return csv_records.typed_columns(raw, CSV_SCHEMA)


def yield_by_state_year(rows: DataFrame) -> DataFrame:
    """Per (state, crop year): rows, total area, total production, production per unit area."""
    sums = rows.groupBy("state", "cropyear").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("area").alias("total_area"),
        F.sum("production").alias("total_production"),
    )
    ratio = F.when(
        F.col("total_area") != 0, F.col("total_production").cast("double") / F.col("total_area").cast("double")
    )
    return sums.select("state", "cropyear", "n_rows", "total_area", "total_production", ratio.alias("yield_per_area"))


def crops_yield_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Crop area, production and yield per state and crop year, over the external table's rows."""
    return yield_by_state_year(crop_rows(crop_lines(spark, root)))


_LENIENT_INT = r"'-?[0-9]+(\.[0-9]*)?'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

# The external crop table's rows as SQL over the crop_lines table, for tests.
CROP_ROWS_SQL = rf"""
WITH f AS (SELECT [CASE WHEN x = '\N' THEN NULL ELSE x END FOR x IN string_split(line, ',')] AS p FROM crop_lines)
SELECT p[1] AS state, p[2] AS distict,
  CASE WHEN regexp_full_match(p[3], {_LENIENT_INT}) THEN TRY_CAST(regexp_extract(p[3], '^(-?[0-9]+)', 1) AS INTEGER) END AS cropyear,
  p[4] AS season, p[5] AS crop,
  CASE WHEN regexp_full_match(p[6], {_LENIENT_INT}) THEN TRY_CAST(regexp_extract(p[6], '^(-?[0-9]+)', 1) AS BIGINT) END AS area,
  CASE WHEN regexp_full_match(p[7], {_NUMBER}) THEN TRY_CAST(round(TRY_CAST(p[7] AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) END AS production
FROM f
"""

YIELD_BY_STATE_YEAR_SQL = f"""
SELECT state, cropyear, count(*) AS n_rows, sum(area)::BIGINT AS total_area, sum(production)::DECIMAL(20,0) AS total_production,
       CASE WHEN sum(area) <> 0 THEN sum(production)::DOUBLE / sum(area)::DOUBLE END AS yield_per_area
FROM ({CROP_ROWS_SQL}) GROUP BY state, cropyear
"""
