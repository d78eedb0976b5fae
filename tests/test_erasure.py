"""Erased profiles: counts against the tables, rows and files that stay, repeated and stopped jobs."""

import os

import pyarrow.parquet as pq
import pytest
from lake_fixture import PREFIX, build_lake
from oracle import duck
from test_lake_upkeep import all_rows, data_files

from lakeforge.jobs.erasure import erase_profiles
from lakeforge.jobs.lake import read_lake
from lakeforge.sinks import rewrites
from lakeforge.sources.tables import load_table


@pytest.fixture
def lake(tables):
    lake_base, backup_base = build_lake(tables)
    return f"{lake_base}/{PREFIX}", [f"{backup_base}/{run}/{PREFIX}" for run in sorted(os.listdir(backup_base))]


def requests(spark, profiles):
    return spark.createDataFrame([(p,) for p in profiles], "who long")


def test_only_rows_of_requested_profiles_go(spark, tables, lake):
    root, backups = lake
    con = duck(tables)
    rare = [p for p, in con.sql("SELECT profile_id FROM token_lake WHERE profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*), 1 LIMIT 3").fetchall()]
    roots, files = [root, *backups], data_files(root)
    stay = [all_rows(read_lake(spark, r).where(f"profile_id IS NULL OR profile_id NOT IN {tuple(rare)}")) for r in roots]
    report = {r.profile_id: r for r in erase_profiles(spark, requests(spark, [*rare, rare[0], None, -5]), root, [*backups, f"{root}-none"]).collect()}
    assert set(report) == {*rare, -5} and tuple(report[-5])[1:] == (0, 0, 0)
    for p in rare:
        expected = con.sql(f"SELECT count(*), count(DISTINCT (partition_version, dt)) FROM token_lake WHERE profile_id = {p}").fetchall()[0]
        assert (report[p].lake_rows, report[p].lake_partitions) == expected
        assert report[p].backup_rows == con.sql(f"SELECT count(*) FROM token_backup WHERE profile_id = {p}").fetchall()[0][0]
    assert [all_rows(read_lake(spark, r)) for r in roots] == stay
    hit = {f"partition_version={v}/dt={d}" for v, d in con.sql(f"SELECT DISTINCT partition_version, dt FROM token_lake WHERE profile_id IN {tuple(rare)}").fetchall()}
    now = data_files(root)
    assert hit and all(now.get(f) == v for f, v in files.items() if not any(h in f for h in hit))
    again = erase_profiles(spark, requests(spark, rare), root, backups).collect()
    assert {tuple(r)[1:] for r in again} == {(0, 0, 0)} and data_files(root) == now


def test_a_partition_may_lose_all_its_rows(spark, tables, lake):
    root, _ = lake
    everyone = load_table(spark, tables, "token_lake").select("profile_id")
    report = erase_profiles(spark, everyone, root, [])
    assert report.agg({"lake_rows": "sum"}).first()[0] == everyone.where("profile_id IS NOT NULL").count()
    left = read_lake(spark, root)
    assert left.where("profile_id IS NOT NULL").count() == 0
    assert left.count() == duck(tables).sql("SELECT count(*) FROM token_lake WHERE profile_id IS NULL").fetchall()[0][0]
    for folder, _, files in os.walk(root):  # no copy of an erased row stays anywhere below the lake
        for file in files:
            if file.endswith(".parquet"):
                column = pq.read_table(os.path.join(folder, file), columns=["profile_id"])["profile_id"]
                assert column.null_count == len(column)


def test_a_stop_before_the_overwrite_loses_no_other_row(spark, tables, lake, monkeypatch):
    root, _ = lake
    one = duck(tables).sql("SELECT profile_id FROM token_lake WHERE profile_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1").fetchall()[0][0]
    stay = all_rows(read_lake(spark, root).where(f"profile_id IS DISTINCT FROM {one}"))

    def stops(*_):
        raise OSError("stopped for this test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(rewrites, "_overwrite", stops)
        erase_profiles(spark, requests(spark, [one]), root, [])
    erase_profiles(spark, requests(spark, [one]), root, [])
    assert all_rows(read_lake(spark, root)) == stay
