"""Clean offenses, quarantine and stored types of crime extracts, and the monthly deaths report, against plain Python."""

import csv
import datetime
import os
import re

import pyarrow.parquet as pq
import pytest


def csv_rows(folder, table):
    """File, line number and fields by lower-case header name of each record on one line."""
    heads, out = {}, []
    for r in sorted(pq.read_table(f"{folder}/{table}.parquet").to_pylist(), key=lambda r: (r["source_file"], r["line_no"])):
        line = r["line"].rstrip("\r")
        fields = next(csv.reader([line], doublequote=True), [])
        if r["source_file"] not in heads:
            heads[r["source_file"]] = [f.strip().lower() for f in fields]
        elif fields:
            out.append((r["source_file"], r["line_no"], dict(zip(heads[r["source_file"]], fields, strict=False))))
    return out


def moment(text):
    for pattern, form in ((r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d\d/\d\d/\d{4} \d\d:\d\d", "%m/%d/%Y %H:%M")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.datetime.strptime(text, form)
            except ValueError:
                return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_line_ends_do_not_pass_as_numbers(spark):
    from lakeforge.functions.text_values import whole_number_text

    df = spark.createDataFrame([("12",), ("12.0",), ("12\n",), ("12\r",), ("12.5",)], "t string")
    assert [r[0] for r in df.selectExpr(whole_number_text("t")).collect()] == [12, 12, None, None, None]
