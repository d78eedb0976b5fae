import os

import pytest
from lake_fixture import build_lake
from oracle import assert_same_rows, duck, rows_of_spark
from pyspark.sql import functions as F

from lakeforge.jobs import lake as L
from lakeforge.sources.tables import load_table

TABLE_CASES = [
    (L.lake_class_counts_by_day, L.CLASS_COUNTS_BY_DAY_SQL, False),
    (L.lake_profile_skew, L.PROFILE_SKEW_SQL, True),
    (L.lake_exact_duplicates, L.EXACT_DUPLICATES_SQL, False),
    (L.lake_late_arrivals, L.LATE_ARRIVALS_SQL, False),
    (L.lake_filter_profile_values, L.FILTER_PROFILE_VALUES_SQL, False),
    (L.lake_repartition_write, L.REPARTITION_WRITE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", TABLE_CASES, ids=[c[0].__name__ for c in TABLE_CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_lake_job_matches_sql(spark, request, job, sql, ordered, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root), sql, ordered=ordered)


def test_exact_duplicates_deals_rows_out_before_counting(spark, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 10)
    # made-up rows: 0 to 9 come twice, NULL three times
    rows = spark.range(990).selectExpr("id AS a", "'x' AS b").union(spark.range(10).selectExpr("id", "'x'"))
    rows = rows.union(spark.range(3).selectExpr("NULL", "'x'"))
    found = L.exact_duplicates(rows)
    assert sorted(found.collect(), key=repr) == sorted([(k, "x", 2) for k in range(10)] + [(None, "x", 3)], key=repr)
    counted, read = found._jdf.queryExecution().sparkPlan().toString(), "Exchange hashpartitioning(a"
    assert "HashAggregate" in counted.split(read)[0] and "HashAggregate" not in counted.split(read)[1]
    assert ", 101)" in counted.split(read)[1].splitlines()[0]


def test_repartition_write_makes_at_most_60_nonempty_files(spark, tables):
    out = L.lake_repartition_write(spark, tables)
    files = out.select(F.input_file_name().alias("f")).groupBy("f").count().collect()
    assert 0 < len(files) <= 60 and all(r["count"] > 0 for r in files)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_latest_row_per_id_is_latest_and_idempotent(spark, request, which):
    root = request.getfixturevalue(which)
    got = L.lake_latest_row_per_id(spark, root)
    want = duck(root).sql(
        "SELECT row_id, max(ingested_at) AS t FROM token_lake GROUP BY row_id"
    ).fetchall()
    assert sorted(rows_of_spark(got.select("row_id", "ingested_at"))) == sorted(
        (r, t.isoformat(sep=" ")) for r, t in want
    )
    again = L.latest_per_key(got, "row_id", ["ingested_at", "source_file"])
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(got))


def test_approx_profiles_within_stated_error(spark, tables):
    approx = dict(rows_of_spark(L.lake_daily_profiles_approx(spark, tables)))
    exact = dict(duck(tables).sql("SELECT dt, count(DISTINCT profile_id) FROM token_lake GROUP BY dt").fetchall())
    assert approx.keys() == exact.keys()
    errors = [abs(approx[d] - exact[d]) / max(exact[d], 1) for d in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    assert all(abs(approx[d] - exact[d]) <= 1 for d in exact if exact[d] < 100)


def test_filter_values_parse_like_arguments(spark):
    # made-up rows: a NULL id, a big id and 184 with leading zeros among the arguments
    df = spark.createDataFrame([(None,), (184,), (7,), (4611686018427387941,)], "profile_id long")
    got = {r[0] for r in L.filters.filter_in(df, "profile_id", L.PROFILE_VALUES).collect()}
    assert got == {184, 4611686018427387941}


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(folder, n)
                out[os.path.relpath(p, root)] = os.stat(p).st_mtime_ns
    return out


def test_new_partition_load_twice_loads_nothing_the_second_time(spark, tables, tmp_path):
    registry = str(tmp_path / "registry")
    load_table(spark, tables, "partition_registry").write.parquet(registry)
    batch = L.token_lake(spark, tables).select(*L.LAKE_COLUMNS)
    first = L.load_new_partitions(spark, batch, registry, str(tmp_path / "target"), "token_lake", "raw_zone", "b1")
    first_rows = rows_of_spark(first)
    assert any(r[2] == "loaded" for r in first_rows)
    loaded_rows = sum(r[3] for r in first_rows if r[2] == "loaded")
    assert spark.read.parquet(str(tmp_path / "target")).count() == loaded_rows
    second = L.load_new_partitions(spark, batch, registry, str(tmp_path / "target"), "token_lake", "raw_zone", "b1")
    assert all(r[2] == "exists" for r in rows_of_spark(second))
    assert spark.read.parquet(str(tmp_path / "target")).count() == loaded_rows


def test_batch_append_keeps_live_rows_and_adds_a_batch_once(spark, tmp_path):
    from lakeforge.sinks.writers import parquet_append_batch

    target = str(tmp_path / "live")
    rows = spark.createDataFrame([(1, "v1", "2023-01-01"), (2, "v1", "2023-01-02")], "row_id long, partition_version string, dt string")
    rows.limit(1).write.partitionBy("partition_version", "dt").parquet(target)
    for _ in range(2):  # the second call is a retry
        parquet_append_batch(rows, target, ["partition_version", "dt"], "b1")
    assert sorted(r.row_id for r in spark.read.parquet(target).collect()) == [1, 1, 2]


def test_file_counts_and_tags_on_a_built_lake(spark, tables, tmp_path):
    lake_base, _ = build_lake(tables)
    root = os.path.join(lake_base, "raw/portal/profile")
    report = dict(rows_of_spark(L.partition_file_counts(spark, root, str(tmp_path / "report"))))
    want = dict(
        duck(tables)
        .sql("SELECT 'dt=' || dt, count(DISTINCT source_file) FROM token_lake WHERE partition_version = 'v1' GROUP BY dt")
        .fetchall()
    )
    assert len(report) == 120
    assert all(report[k] == want.get(k, 0) for k in report)
    assert len([f for f in os.listdir(tmp_path / "report") if f.endswith(".csv")]) == 1
    tags = L.source_file_tag(spark, root)
    assert_same_rows(
        tags,
        duck(tables),
        "SELECT row_id, 'partition_version=' || partition_version || '/dt=' || dt, source_file FROM token_lake",
    )
    drift = {(r[0], r[1]): r[3] for r in L.lake_schema_drift_report(spark, root).collect()}
    assert drift[("v1", "2023-01-01")] == ["outputtoken"]
    with pytest.raises(FileNotFoundError):
        L.partition_preview(spark, root, "v1", ["2023-02-22", "1999-01-01"])


def test_partition_file_sizes_on_a_built_lake(spark, tables):
    lake_base, _ = build_lake(tables)
    root = os.path.join(lake_base, "raw/portal/profile")
    got = {(r[0], r[1]): tuple(r[2:]) for r in L.partition_file_sizes(spark, root).collect()}
    want = duck(tables).sql(
        "SELECT partition_version, dt, count(DISTINCT source_file), count(*) FROM token_lake GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(want)
    for pv, dt, files, rows in want:
        n_files, n_rows, total, smallest, largest = got[(pv, dt)]
        assert (n_files, n_rows) == (files, rows)
        assert 0 < smallest <= largest <= total


def test_a_partition_with_only_an_empty_file_counts_zero_files(spark, tables, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    lake_base, _ = build_lake(tables)
    root = os.path.join(lake_base, "raw/portal/profile")
    folder = os.path.join(root, "partition_version=v1", "dt=2023-04-30")
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(folder):
        os.remove(os.path.join(folder, f))
    # made-up empty file: the folder exists but holds no rows
    pq.write_table(pa.table({"row_id": pa.array([], pa.int64())}), os.path.join(folder, "empty.parquet"))
    report = dict(rows_of_spark(L.partition_file_counts(spark, root, str(tmp_path / "report"))))
    assert report["dt=2023-04-30"] == 0
