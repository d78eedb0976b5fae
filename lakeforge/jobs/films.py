"""Film-figure analytics: projections, filters, summaries, pivots and rankings.

Every job reads the ``film_stats`` table of a table folder and returns a
DataFrame. The jobs are thin compositions of the generic operators; what each
one computes is stated in its docstring. ``*_SQL`` constants state the same
results in plain SQL over a ``film_stats`` view and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lakeforge.operators import aggregates, columns, filters, ranking, udf
from lakeforge.plans import workspace
from lakeforge.sinks import writers
from lakeforge.sources.tables import load_table

FILM_SCHEMA = StructType(
    [
        StructField("film_id", LongType()),
        StructField("title", StringType()),
        StructField("year", IntegerType()),
        StructField("avg_ratings", DoubleType()),
        StructField("budget", LongType()),
        StructField("revenue", DecimalType(18, 2)),
    ]
)

FILM_COLUMNS = "film_id, title, year, avg_ratings, budget, revenue"


def films(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "film_stats")


# -- landing and summary ------------------------------------------------------


def yearly_summary(df: DataFrame) -> DataFrame:
    """Per year: budget range, exact revenue total and average; newest year first, NULL year last."""
    out = aggregates.group_summary(df, "year", "budget", "revenue")
    return out.orderBy(F.col("year").desc_nulls_last())


def films_yearly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Land films as Parquet partitioned by year (replacing the whole dataset), read back, summarize."""
    target = workspace.fresh_dir(spark, "films-by-year")
    writers.parquet_overwrite_partitioned(films(spark, root), target, "year")
    landed = spark.read.schema(FILM_SCHEMA).parquet(target)
    return yearly_summary(landed).select(
        "year", "min_budget", "max_budget", "total_revenue", "avg_revenue", "mean_revenue"
    )


YEARLY_SUMMARY_SQL = """
SELECT year,
       min(budget) AS min_budget,
       max(budget) AS max_budget,
       sum(revenue)::DECIMAL(28,2) AS total_revenue,
       round(sum(revenue)::DECIMAL(38,6) / count(revenue), 6)::DECIMAL(22,6) AS avg_revenue,
       round(sum(revenue)::DECIMAL(38,6) / count(revenue), 6)::DECIMAL(22,6) AS mean_revenue
FROM film_stats
GROUP BY year
ORDER BY year DESC NULLS LAST
"""


def films_bucketed_table(spark: SparkSession, root: str) -> DataFrame:
    """Save films as a catalog table in 10 hash buckets by year, sorted by rating; read it back.

    Grouping the saved table by year plans without an exchange, because the
    bucketing already co-locates each year.
    """
    db = workspace.fresh_database(spark, "films")
    name = f"`{db}`.films_bucketed"
    writers.bucketed_table_write(films(spark, root), name, 10, "year", "avg_ratings")
    return spark.table(name).select(*FILM_SCHEMA.fieldNames())


def films_sql_view(spark: SparkSession, root: str) -> DataFrame:
    """Name the films as a session view and ask SQL for films per year and the best rating."""
    from lakeforge.plans import tables

    view = "film_stats_view"
    return tables.sql_over_view(
        films(spark, root), view, f"SELECT year, count(*) AS n_films, max(avg_ratings) AS best_rating FROM {view} GROUP BY year"
    )


SQL_VIEW_SQL = "SELECT year, count(*) AS n_films, max(avg_ratings) AS best_rating FROM film_stats GROUP BY year"


# -- projections ----------------------------------------------------------------


def films_add_constant(spark: SparkSession, root: str) -> DataFrame:
    """Every film row plus ``new_column`` = 'xyz'."""
    return columns.add_constant(films(spark, root), "new_column", "xyz")


ADD_CONSTANT_SQL = f"SELECT {FILM_COLUMNS}, 'xyz' AS new_column FROM film_stats"


def films_add_typed_null(spark: SparkSession, root: str) -> DataFrame:
    """Every film row plus a string column that is NULL everywhere."""
    return columns.add_typed_null(films(spark, root), "new_column", StringType())


ADD_TYPED_NULL_SQL = f"SELECT {FILM_COLUMNS}, NULL::VARCHAR AS new_column FROM film_stats"


def films_scaled_budget(spark: SparkSession, root: str) -> DataFrame:
    """Every film row plus the budget times 1.4, as double."""
    return columns.add_scaled(films(spark, root), "new_column", "budget", 1.4)


SCALED_BUDGET_SQL = f"SELECT {FILM_COLUMNS}, budget * 1.4::DOUBLE AS new_column FROM film_stats"


def films_rating_band(spark: SparkSession, root: str) -> DataFrame:
    """Every film row plus ``test_col3``: OK below 7, Good below 8, Great otherwise (NULL too)."""
    return columns.add_band(films(spark, root), "test_col3", "avg_ratings", [7, 8], ["OK", "Good", "Great"])


RATING_BAND_SQL = f"""
SELECT {FILM_COLUMNS},
       CASE WHEN avg_ratings < 7 THEN 'OK' WHEN avg_ratings < 8 THEN 'Good' ELSE 'Great' END AS test_col3
FROM film_stats
"""


def films_budget_bucket_udf(spark: SparkSession, root: str) -> DataFrame:
    """Every film row plus the budget bucket from a Python rule (split at 150; NULL stays NULL)."""
    return udf.apply_udf(films(spark, root), "new_column", udf.budget_bucket, StringType(), "budget")


BUDGET_BUCKET_SQL = f"""
SELECT {FILM_COLUMNS},
       CASE WHEN budget IS NULL THEN NULL WHEN budget < 150 THEN 'bucket_1' ELSE 'bucket_2' END AS new_column
FROM film_stats
"""


def films_select_aliased(spark: SparkSession, root: str) -> DataFrame:
    """Only title and year, renamed ``existing_1`` and ``new_1``."""
    return columns.select_aliased(films(spark, root), {"title": "existing_1", "year": "new_1"})


SELECT_ALIASED_SQL = "SELECT title AS existing_1, year AS new_1 FROM film_stats"


def films_drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Films without the budget and revenue columns."""
    return columns.drop_columns(films(spark, root), ["budget", "revenue"])


DROP_COLUMNS_SQL = "SELECT film_id, title, year, avg_ratings FROM film_stats"


def films_cast_all_string(spark: SparkSession, root: str) -> DataFrame:
    """Every film column cast to text, names and NULLs kept."""
    return columns.cast_all_to_string(films(spark, root))


# -- filters --------------------------------------------------------------------


def films_rating_open_range(spark: SparkSession, root: str) -> DataFrame:
    """Films rated strictly between 7.5 and 8.2."""
    return filters.filter_open_range(films(spark, root), "avg_ratings", 7.5, 8.2)


RATING_OPEN_RANGE_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE avg_ratings > 7.5 AND avg_ratings < 8.2"


def films_rating_between(spark: SparkSession, root: str) -> DataFrame:
    """Films rated from 7.5 to 8.2, bounds included."""
    return filters.filter_between(films(spark, root), "avg_ratings", 7.5, 8.2)


RATING_BETWEEN_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE avg_ratings BETWEEN 7.5 AND 8.2"


def films_title_like_nocase(spark: SparkSession, root: str) -> DataFrame:
    """Films whose lower-cased title contains 'ace'."""
    return filters.filter_like_nocase(films(spark, root), "title", "%ace%")


TITLE_LIKE_NOCASE_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE lower(title) LIKE '%ace%'"


def films_title_like_sql(spark: SparkSession, root: str) -> DataFrame:
    """Films whose title contains 'ace' in exactly that case, as a SQL predicate."""
    return filters.filter_sql(films(spark, root), "title like '%ace%'")


TITLE_LIKE_SQL_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE title LIKE '%ace%'"


def films_year_rating_chain(spark: SparkSession, root: str) -> DataFrame:
    """Films not from 1998 (compared with a text literal, as arguments arrive) rated at least 6."""
    df = films(spark, root)
    return filters.filter_chain(df, F.col("year") != F.lit("1998"), F.col("avg_ratings") >= 6.0)


YEAR_RATING_CHAIN_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE year <> 1998 AND avg_ratings >= 6.0"


def films_missing_budget(spark: SparkSession, root: str) -> DataFrame:
    """Films with no budget figure."""
    return filters.filter_null(films(spark, root), "budget")


MISSING_BUDGET_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE budget IS NULL"


def films_with_budget(spark: SparkSession, root: str) -> DataFrame:
    """Films with a budget figure."""
    return filters.filter_not_null(films(spark, root), "budget")


WITH_BUDGET_SQL = f"SELECT {FILM_COLUMNS} FROM film_stats WHERE budget IS NOT NULL"


# -- pivots and rankings --------------------------------------------------------

PIVOT_YEARS = [1995, 1996, 1997, 1998, 1999, 2000, 2001]


def films_revenue_pivot_max(spark: SparkSession, root: str) -> DataFrame:
    """One row: a column per year 1995..2001 holding that year's largest revenue."""
    out = aggregates.pivot_max(films(spark, root), "year", "revenue", PIVOT_YEARS)
    return out.select(*[F.col(str(y)) for y in PIVOT_YEARS])


REVENUE_PIVOT_MAX_SQL = "SELECT " + ", ".join(
    f'max(revenue) FILTER (WHERE year = {y}) AS "{y}"' for y in PIVOT_YEARS
) + " FROM film_stats"


def films_rank_global(spark: SparkSession, root: str) -> DataFrame:
    """Every film's rank by revenue ascending, NULL first, ties sharing a rank."""
    df = films(spark, root).select("film_id", "title", "year", "revenue")
    ranked = ranking.rank_global(df, "revenue", rank_name="revenue_rank")
    return ranked.select("film_id", "title", "year", "revenue_rank")


RANK_GLOBAL_SQL = """
SELECT film_id, title, year,
       (rank() OVER (ORDER BY revenue ASC NULLS FIRST))::INTEGER AS revenue_rank
FROM film_stats
"""


def films_rank_in_year(spark: SparkSession, root: str) -> DataFrame:
    """Every film's rank by revenue inside its year, highest first, NULL last, ties sharing a rank."""
    df = films(spark, root).select("film_id", "title", "year", "revenue")
    ranked = ranking.rank_in_group(df, "year", "revenue", rank_name="revenue_rank")
    return ranked.select("film_id", "title", "year", "revenue_rank")


RANK_IN_YEAR_SQL = """
SELECT film_id, title, year,
       (rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST))::INTEGER AS revenue_rank
FROM film_stats
"""


def films_top_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue films, best first, ties by film id."""
    df = films(spark, root).where(F.col("revenue").isNotNull()).select("film_id", "title", "year", "revenue")
    top = ranking.top_n(df, 10, [F.col("revenue").desc(), F.col("film_id").asc()], position_name="rank")
    return top.select("rank", "film_id", "title", "year", "revenue").orderBy("rank")


TOP_REVENUE_SQL = """
SELECT (row_number() OVER (ORDER BY revenue DESC, film_id ASC))::INTEGER AS rank, film_id, title, year, revenue
FROM film_stats WHERE revenue IS NOT NULL
ORDER BY revenue DESC, film_id ASC
LIMIT 10
"""


CAST_ALL_STRING_SQL = """
SELECT film_id::VARCHAR AS film_id, title, year::VARCHAR AS year, avg_ratings::VARCHAR AS avg_ratings,
       budget::VARCHAR AS budget, revenue::VARCHAR AS revenue
FROM film_stats
"""
