"""Catalog entries of a partitioned external table: against SQL, what unlisted folders return, and repeated calls."""

from lake_fixture import PREFIX, build_lake
from oracle import assert_same_rows, duck
from test_lake_upkeep import data_files

from lakeforge.jobs import lake_catalog
from lakeforge.plans import partition_catalog, workspace
from lakeforge.sources.tables import load_table


def test_entries_follow_the_folders(spark, tables):
    root = f"{build_lake(tables)[0]}/{PREFIX}"
    files, table = data_files(root), f"{workspace.fresh_database(spark, 'published')}.token_lake"
    registry = load_table(spark, tables, "partition_registry")
    assert_same_rows(lake_catalog.catalog_sync(spark, table, root, registry), duck(tables), lake_catalog.CATALOG_SYNC_SQL)
    again = lake_catalog.catalog_sync(spark, table, root, registry).collect()
    assert {r.action for r in again} == {"kept"} and all(r.rows_before == r.rows_after > 0 for r in again)
    assert sum(r.rows_after for r in again) == duck(tables).sql("SELECT count(*) FROM token_lake").fetchall()[0][0]
    spark.sql(f"DROP TABLE {table}")
    assert data_files(root) == files


def test_a_folder_has_rows_only_once_it_is_listed(spark, tmp_path):
    root, table = str(tmp_path / "letters"), f"{workspace.fresh_database(spark, 'letters')}.letters"
    values = ["a", "b'c\\d", "e=f/g h%20"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n int, letter string")
    rows.write.partitionBy("letter").parquet(root)
    partition_catalog.declare_partitioned_table(spark, table, rows.schema, ["letter"], root)
    assert spark.table(table).count() == 0
    partition_catalog.add_entries(spark, table, ["letter"], [(values[1],), ("gone",)])
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, values[1])]
    report = partition_catalog.sync_entries(spark, table, ["letter"], rows.select("letter"))
    assert {tuple(r) for r in report.collect()} == {("a", "added", 0, 1), (values[1], "kept", 1, 1), (values[2], "added", 0, 1), ("gone", "removed", 0, 0)}
    assert partition_catalog.listed_entries(spark, table) == {(v,) for v in values}
