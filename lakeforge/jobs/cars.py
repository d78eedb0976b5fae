"""Car specifications: headerless text to a typed ORC table, file audit, summary.

The text is read by Hive text-table rules (see :mod:`lakeforge.sources.delimited`)
and converted to a managed ORC table with ZLIB compression. Copies of the ORC
files can be published as an external table whose declared columns are
checked against the files, because ORC binds columns by name and a wrong name
would silently read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import delimited
from lakeforge.sources.tables import load_table

# Declared columns of the car text and ORC tables; origin is char(1).
CARS_SCHEMA = [
    ("name", "string"),
    ("miles_per_gallon", "int"),
    ("cylinders", "int"),
    ("displacement", "int"),
    ("horsepower", "int"),
    ("weight_in_lbs", "int"),
    ("acceleration", "decimal(10,0)"),
    ("year", "date"),
    ("origin", "char(1)"),
]
COLUMNS = [c for c, _ in CARS_SCHEMA]


def _ddl(schema) -> str:
    return ", ".join(f"`{c}` {'string' if t.startswith('char') else t}" for c, t in schema)


def car_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "car_lines")


def car_rows(lines: DataFrame) -> DataFrame:
    """Typed car rows from raw lines, by the lenient text rules."""
    return delimited.parse_delimited(lines, CARS_SCHEMA)


def text_to_orc(spark: SparkSession, text_root: str, database: str) -> DataFrame:
    """Declare the text files as an external table and convert them into a managed ZLIB ORC table.

    The ORC table is created if absent and its rows are replaced on every
    load (``INSERT OVERWRITE``), so the conversion can be rerun.
    """
    ext = delimited.declare_text_table(
        spark, f"{database}.car_text", text_root, CARS_SCHEMA, comment="Engine, weight and fuel economy of car models"
    )
    orc = f"{database}.car_models"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {orc} ({_ddl(CARS_SCHEMA)}) USING ORC "
        "OPTIONS (compression 'zlib') COMMENT 'Engine, weight and fuel economy of car models'"
    )
    spark.sql(f"INSERT OVERWRITE TABLE {orc} SELECT {', '.join(COLUMNS)} FROM {ext}")
    return spark.table(orc)


def table_location(spark: SparkSession, name: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{name} has no location")


class DeclaredColumnsMissing(ValueError):
    """Declared columns that the files do not hold."""


def check_declared_columns(spark: SparkSession, location: str, schema, fmt: str = "orc") -> None:
    """Raise if a declared column is absent from the files' stored schema (names compared case-insensitively)."""
    stored = {f.name.lower() for f in spark.read.format(fmt).load(location).schema.fields}
    missing = [c for c, _ in schema if c.lower() not in stored]
    if missing:
        raise DeclaredColumnsMissing(f"declared columns not in the files at {location}: {missing}")


def external_orc_table(spark: SparkSession, name: str, location: str, schema=CARS_SCHEMA) -> DataFrame:
    """Query ORC files in place under a declared schema with the ZLIB property.

    The declared names are checked against the files first: a name the files
    lack would read as NULL, so it is reported instead of returned. Dropping
    the table leaves the files.
    """
    check_declared_columns(spark, location, schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING ORC LOCATION '{location}' "
        "TBLPROPERTIES ('orc.compress'='ZLIB')"
    )
    return spark.table(name)


def origin_summary(cars: DataFrame) -> DataFrame:
    """Per origin (NULL is a group): cars, fuel economy range, mean weight, newest model year first."""
    return (
        cars.groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("n_cars"),
            F.min("miles_per_gallon").alias("min_mpg"),
            F.max("miles_per_gallon").alias("max_mpg"),
            F.avg(F.col("weight_in_lbs").cast("double")).alias("avg_weight"),
            F.max("year").alias("newest_year"),
        )
        .orderBy(F.col("newest_year").desc_nulls_last(), F.col("origin").asc_nulls_last())
    )


def cars_origin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, fuel economy range and average weight per origin, newest model year first."""
    return origin_summary(car_rows(car_lines(spark, root)))


# The text rows of the car table as SQL over the car_lines table, for tests.
CAR_ROWS_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS p FROM car_lines),
g AS (SELECT [CASE WHEN x = '\N' THEN NULL ELSE x END FOR x IN p] AS p FROM f),
v AS (SELECT p[1] AS name, p[2] AS mpg, p[3] AS cyl, p[4] AS disp, p[5] AS hp, p[6] AS w, p[7] AS acc,
             p[8] AS yr, p[9] AS origin FROM g)
SELECT name,
  CASE WHEN regexp_full_match(mpg, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(mpg, '^(-?[0-9]+)', 1) AS INTEGER) END AS miles_per_gallon,
  CASE WHEN regexp_full_match(cyl, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(cyl, '^(-?[0-9]+)', 1) AS INTEGER) END AS cylinders,
  CASE WHEN regexp_full_match(disp, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(disp, '^(-?[0-9]+)', 1) AS INTEGER) END AS displacement,
  CASE WHEN regexp_full_match(hp, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(hp, '^(-?[0-9]+)', 1) AS INTEGER) END AS horsepower,
  CASE WHEN regexp_full_match(w, '-?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(w, '^(-?[0-9]+)', 1) AS INTEGER) END AS weight_in_lbs,
  CASE WHEN regexp_full_match(acc, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(round(TRY_CAST(acc AS DECIMAL(38,10)), 0) AS DECIMAL(10,0)) END AS acceleration,
  CASE WHEN regexp_full_match(yr, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(yr AS DATE) END AS year,
  CASE WHEN origin IS NULL THEN NULL WHEN origin = '' THEN ' ' ELSE substring(origin, 1, 1) END AS origin
FROM v
"""

ORIGIN_SUMMARY_SQL = f"""
SELECT origin, count(*) AS n_cars, min(miles_per_gallon) AS min_mpg, max(miles_per_gallon) AS max_mpg,
       avg(weight_in_lbs::DOUBLE) AS avg_weight, max(year) AS newest_year
FROM ({CAR_ROWS_SQL}) GROUP BY origin
ORDER BY newest_year DESC NULLS LAST, origin NULLS LAST
"""
