"""Token test data: CSV with spaced, capitalised headers, landed under plain column names.

Files carry ``Sentence Id,Token Id,Semiotic Class,Input Token,Output Token``;
the job reads them with their headers (every value kept as text, quoted
tokens with commas, doubled quotes or line breaks included) and renames the
columns to the lake's lower-case, space-free names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators.columns import normalize_header_names
from lakeforge.sources import csv_records
from lakeforge.sources.tables import load_table

# The header names of the token CSV files.
HEADER = ["Sentence Id", "Token Id", "Semiotic Class", "Input Token", "Output Token"]


def token_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "token_csv_lines")


def renamed_tokens(lines: DataFrame) -> DataFrame:
    """All-string token records under ``sentenceid, tokenid, semioticclass, inputtoken, outputtoken``."""
    records = csv_records.parse_csv_lines(lines, HEADER, header=True, keep=())
    return normalize_header_names(records)


def tokens_csv_renamed(spark: SparkSession, root: str) -> DataFrame:
    """Token CSV records with the spaced headers renamed to plain lower-case names."""
    return renamed_tokens(token_csv_lines(spark, root))
