import os
import tempfile

import pytest
from oracle import rows_of_spark
from pyspark.sql import functions as F

from lakeforge.functions.paths import path_parts
from lakeforge.plans import convert, tables, workspace
from lakeforge.sources import csv


def _csv(text):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "part.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return root


# made-up rows: a zero-padded key, a quoted comma, an empty value
SAMPLE = 'key,name,year\n007,"Smith, J",2001\n8,Lee,2002\n9,,2001\n'


def test_csv_readers(spark):
    root = _csv(SAMPLE)
    header = csv.csv_scan_header(spark, root)
    assert [f.dataType.simpleString() for f in header.schema.fields] == ["string"] * 3
    assert sorted(rows_of_spark(header), key=repr)[0] == ("007", "Smith, J", "2001")
    inferred = csv.csv_scan_infer(spark, root)
    assert dict(inferred.dtypes)["key"] == "int"
    typed = csv.csv_scan_schema(spark, root, "key int, name string, year int", header=True)
    assert sorted(rows_of_spark(typed), key=repr)[0] == (7, "Smith, J", 2001)


def test_csv_to_partitioned_parquet_overwrites_whole_dataset_and_appends(spark):
    root = _csv(SAMPLE)
    dst = workspace.fresh_dir(spark, "convert")
    kept = convert.csv_to_partitioned_parquet(spark, root, dst, "year")
    assert sorted(r[0] for r in kept.collect()) == ["007", "8", "9"]
    inferred = convert.csv_to_partitioned_parquet(spark, root, dst, "year", infer=True)
    assert sorted(r[0] for r in inferred.collect()) == ["7", "8", "9"]
    only_2002 = _csv("key,name,year\n1,A,2002\n")
    out = convert.csv_to_partitioned_parquet(spark, only_2002, dst, "year")
    assert rows_of_spark(out) == [("1", "A", "2002")]
    out = convert.csv_to_partitioned_parquet(spark, only_2002, dst, "year", mode="append")
    assert out.count() == 2


def test_view_ctas_and_inserts(spark):
    db = workspace.fresh_database(spark, "tables")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, s string")
    assert tables.sql_over_view(df, "tiny_view", "SELECT count(*) FROM tiny_view").collect()[0][0] == 2
    orc_table = tables.ctas(df, f"{db}.tiny_orc")
    assert orc_table.count() == 2
    name = f"{db}.managed"
    tables.insert_overwrite(df, name, [("id", "int"), ("s", "string")])
    tables.insert_overwrite(df, name, [("id", "int"), ("s", "string")])
    assert spark.table(name).count() == 2
    tables.insert_append(df, name)
    assert spark.table(name).count() == 4
    target = f"{db}.keyed"
    tables.create_table(spark, target, [("n", "bigint"), ("t", "string"), ("x", "double")])
    # made-up rows: a number as text, text that is not a number, an int into a string column
    src = spark.createDataFrame([("12", 5, 1.5), ("x", 6, None)], "a string, b int, c double")
    got = sorted(rows_of_spark(tables.insert_coerced(src, target)), key=repr)
    assert got == sorted([(12, "5", 1.5), (None, "6", None)], key=repr)


def test_path_parts(spark):
    df = spark.createDataFrame([("s3://b/raw/v=1/dt=2/f.parquet",), ("name",)], "p string")
    parent, last = path_parts(F.col("p"))
    assert rows_of_spark(df.select(parent, last)) == [("s3://b/raw/v=1/dt=2", "f.parquet"), ("name", "name")]
