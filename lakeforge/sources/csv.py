"""CSV files through Spark's own reader.

Three ways a schema arrives: names from the header with every column a string,
types inferred from the values (an extra pass over the data), or a declared
schema applied by position. Options for quoted line breaks and doubled quotes
are passed through; type inference is best avoided on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

QUOTING = {"quote": '"', "escape": '"'}


def csv_scan_header(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with column names from the header line; every column is a string."""
    return spark.read.options(**QUOTING).csv(path, header=True, inferSchema=False, multiLine=multi_line)


def csv_scan_infer(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header and types inferred from the values (keys such as ``007`` come back as 7)."""
    return spark.read.options(**QUOTING).csv(path, header=True, inferSchema=True, multiLine=multi_line)


def csv_scan_schema(spark: SparkSession, path: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """Headerless (by default) CSV read by position into declared nullable fields; bad values are NULL."""
    return spark.read.options(**QUOTING).schema(schema).csv(path, header=header, mode="PERMISSIVE")
