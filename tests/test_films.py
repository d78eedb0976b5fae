import pytest
from oracle import assert_same_rows, duck, rows_of_spark
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeforge.jobs import films as J

CASES = [
    (J.films_yearly_summary, J.YEARLY_SUMMARY_SQL, True),
    (J.films_sql_view, J.SQL_VIEW_SQL, False),
    (J.films_add_constant, J.ADD_CONSTANT_SQL, False),
    (J.films_add_typed_null, J.ADD_TYPED_NULL_SQL, False),
    (J.films_scaled_budget, J.SCALED_BUDGET_SQL, False),
    (J.films_rating_band, J.RATING_BAND_SQL, False),
    (J.films_budget_bucket_udf, J.BUDGET_BUCKET_SQL, False),
    (J.films_select_aliased, J.SELECT_ALIASED_SQL, False),
    (J.films_drop_columns, J.DROP_COLUMNS_SQL, False),
    (J.films_cast_all_string, J.CAST_ALL_STRING_SQL, False),
    (J.films_rating_open_range, J.RATING_OPEN_RANGE_SQL, False),
    (J.films_rating_between, J.RATING_BETWEEN_SQL, False),
    (J.films_title_like_nocase, J.TITLE_LIKE_NOCASE_SQL, False),
    (J.films_title_like_sql, J.TITLE_LIKE_SQL_SQL, False),
    (J.films_year_rating_chain, J.YEAR_RATING_CHAIN_SQL, False),
    (J.films_missing_budget, J.MISSING_BUDGET_SQL, False),
    (J.films_with_budget, J.WITH_BUDGET_SQL, False),
    (J.films_revenue_pivot_max, J.REVENUE_PIVOT_MAX_SQL, False),
    (J.films_rank_global, J.RANK_GLOBAL_SQL, False),
    (J.films_rank_in_year, J.RANK_IN_YEAR_SQL, False),
    (J.films_top_revenue, J.TOP_REVENUE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_film_job_matches_sql(spark, request, job, sql, ordered, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql, ordered=ordered)


def test_bucketed_table_keeps_rows_and_groups_without_exchange(spark, tables):
    saved = J.films_bucketed_table(spark, tables)
    con = duck(tables)
    assert_same_rows(saved, con, f"SELECT {J.FILM_COLUMNS} FROM film_stats")
    per_year = saved.groupBy("year").count()
    assert_same_rows(per_year, con, "SELECT year, count(*) FROM film_stats GROUP BY year")
    plan = per_year._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_budget_rule_sees_no_nulls(spark):
    # made-up rows for the test, including a NULL budget and the boundary value
    df = spark.createDataFrame([(1, None), (2, 149), (3, 150), (4, 10_000)], "id long, budget long")
    out = dict(rows_of_spark(J.udf.apply_udf(df, "b", J.udf.budget_bucket, "string", "budget").select("id", "b")))
    assert out == {1: None, 2: "bucket_1", 3: "bucket_2", 4: "bucket_2"}


def test_laws_between_filters(spark, tables):
    open_ids = {r[0] for r in J.films_rating_open_range(spark, tables).select("film_id").collect()}
    closed_ids = {r[0] for r in J.films_rating_between(spark, tables).select("film_id").collect()}
    assert open_ids <= closed_ids
    nocase = {r[0] for r in J.films_title_like_nocase(spark, tables).select("film_id").collect()}
    exact = {r[0] for r in J.films_title_like_sql(spark, tables).select("film_id").collect()}
    assert exact <= nocase
    total = J.films(spark, tables).count()
    assert J.films_missing_budget(spark, tables).count() + J.films_with_budget(spark, tables).count() == total


def test_rank_matches_window_on_skewed_ties(spark):
    # made-up rows: one hot value holding a third of the rows, NULLs and ties
    rows = [(i, 5 if i % 3 == 0 else (None if i % 17 == 0 else i % 11), i % 4) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, v long, g long")

    from lakeforge.operators import ranking

    got = ranking.rank_by_counts(df, "v", by=["g"], ascending=False, rank_name="r", slices=5)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert sorted(rows_of_spark(got.select("id", "r"))) == sorted(rows_of_spark(want.select("id", "r")))
    got = ranking.rank_by_counts(df, "v", rank_name="r", slices=7)
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    assert sorted(rows_of_spark(got.select("id", "r"))) == sorted(rows_of_spark(want.select("id", "r")))


def test_bucketed_table_writes_one_file_per_bucket(spark, tables):
    saved = J.films_bucketed_table(spark, tables)
    assert 0 < len(saved.inputFiles()) <= 10


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    from lakeforge.operators import ranking

    df = spark.range(40_000).select("id", (F.xxhash64("id") % 15_000).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ranking.rank_by_counts(df, "v", rank_name="r", slices=9).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first()))).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
