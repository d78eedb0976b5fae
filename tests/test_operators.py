from decimal import Decimal

from oracle import rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeforge.operators import aggregates, columns, ranking


def test_band_gives_null_the_last_label(spark):
    # made-up ratings, one missing
    df = spark.createDataFrame([(1, 6.9), (2, 7.0), (3, 7.99), (4, 8.0), (5, None)], "id int, r double")
    got = dict(rows_of_spark(columns.add_band(df, "band", "r", [7, 8], ["OK", "Good", "Great"]).select("id", "band")))
    assert got == {1: "OK", 2: "Good", 3: "Good", 4: "Great", 5: "Great"}


def test_rename_normalise_drop_and_stringify(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "`Semiotic Class` int, `Input Token` string, v double")
    assert columns.normalize_header_names(df).columns == ["semioticclass", "inputtoken", "v"]
    assert columns.rename_columns(df, {"v": "w", "absent": "z"}).columns == ["Semiotic Class", "Input Token", "w"]
    assert columns.drop_columns(df, ["v", "Input Token"]).columns == ["Semiotic Class"]
    assert rows_of_spark(columns.cast_all_to_string(df)) == [("1", "x", "2.5")]


def test_pivot_keeps_one_row_and_only_listed_keys(spark):
    df = spark.createDataFrame([(1995, 3), (1995, 9), (1997, 4), (2003, 100), (None, 50)], "y int, v int")
    got = aggregates.pivot_max(df, "y", "v", [1995, 1996, 1997])
    assert got.columns == ["1995", "1996", "1997"]
    assert rows_of_spark(got) == [(9, None, 4)]
    empty = aggregates.pivot_max(df.where("y > 3000"), "y", "v", [1995])
    assert rows_of_spark(empty) == [(None,)]


def test_summary_is_exact_for_decimals(spark):
    df = spark.createDataFrame(
        [(1, 5, Decimal("0.10")), (1, 7, Decimal("0.20")), (1, None, None), (2, None, None)],
        "g int, b long, r decimal(18,2)",
    )
    got = {r[0]: tuple(r[1:]) for r in aggregates.group_summary(df, "g", "b", "r").collect()}
    assert got[1] == (5, 7, Decimal("0.30"), Decimal("0.150000"), Decimal("0.150000"))
    assert got[2] == (None, None, None, None, None)
    assert aggregates.row_count(df).collect()[0][0] == 4
    assert sorted(r[0] for r in aggregates.distinct_values(df, "g").collect()) == [1, 2]


def test_top_n_breaks_ties_by_the_order_given(spark):
    df = spark.createDataFrame([(i, 10 if i < 4 else i) for i in range(1, 8)], "id int, v int")
    top = ranking.top_n(df, 3, [F.col("v").desc(), F.col("id").asc()])
    assert [(r["rank"], r["id"]) for r in top.orderBy("rank").collect()] == [(1, 1), (2, 2), (3, 3)]


def test_ranks_match_sql_rank_with_nulls_and_ties(spark):
    # made-up values with NULLs, ties and a hot value
    rows = [(i, None if i % 9 == 0 else (4 if i % 2 else i % 13), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v int, g int")
    got = ranking.rank_global(df, "v", "r").select("id", "r")
    want = df.select("id", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())).alias("r"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))
    got = ranking.rank_in_group(df, "g", "v", "r").select("id", "r")
    want = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(want))


def test_text_types_are_inferred_then_stringified(spark):
    # made-up text columns: padded integers, a decimal, words, booleans, an all-NULL column
    df = spark.createDataFrame(
        [("007", "1", "x", "true", None), ("12", "2.5", "7", "False", None), (None, "3e2", "y", None, None)],
        "a string, b string, c string, d string, e string",
    )
    assert columns.infer_text_types(df, df.columns) == {
        "a": "int", "b": "double", "c": "string", "d": "boolean", "e": "string",
    }
    got = sorted(rows_of_spark(columns.retype_then_stringify(df)), key=repr)
    assert got == sorted(
        [("7", "1.0", "x", "true", None), ("12", "2.5", "7", "false", None), (None, "300.0", "y", None, None)], key=repr
    )
