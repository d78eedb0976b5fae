"""Deliveries and compaction: counts against SQL, the lake against its source, and stops at every kind of place."""

import os
from collections import Counter

import pytest
from oracle import assert_same_rows, duck, rows_of_spark
from pyspark.sql import functions as F

from lakeforge.jobs import lake_upkeep
from lakeforge.jobs.lake import LAKE_COLUMNS, read_lake, token_lake
from lakeforge.plans import workspace
from lakeforge.sinks import rewrites


def data_files(root):
    """Size and time of every data file, by path."""
    return {os.path.join(folder, f): (os.path.getsize(os.path.join(folder, f)), os.path.getmtime(os.path.join(folder, f)))
            for folder, _, files in os.walk(root) if "/_" not in folder[len(root):] for f in files if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def rows(spark, tables):
    return token_lake(spark, tables).select(*LAKE_COLUMNS).where("dt < '2023-01-20'").cache()


def all_rows(df):
    return Counter(rows_of_spark(df.select(*LAKE_COLUMNS)))


def test_monthly_deliveries(spark, tables, rows, tmp_path):
    assert_same_rows(lake_upkeep.lake_batch_append(spark, tables), duck(tables), lake_upkeep.BATCH_APPEND_SQL)
    root = str(tmp_path / "lake")
    report = rows_of_spark(lake_upkeep.append_by_month(spark, rows, root))
    files = data_files(root)
    assert len(files) == len(report) and any(r[3] for r in report)  # late rows join partitions that hold data
    assert all_rows(read_lake(spark, root)) == all_rows(rows)
    assert Counter(rows_of_spark(lake_upkeep.append_by_month(spark, rows, root))) == Counter(report) and data_files(root) == files


def test_a_delivery_that_stops_between_two_files_is_completed(spark, rows, tmp_path, monkeypatch):
    root, moved, move = str(tmp_path / "lake"), [], workspace.move_file

    def stops(spark, file, place):
        if len(moved) == 3:
            raise OSError("stopped for this test")
        moved.append(file)
        move(spark, file, place)

    first = rows.where("ingested_at < '2023-01-10'")
    lake_upkeep.append_delivery(spark, first, root, "a")
    monkeypatch.setattr(workspace, "MOVES_AT_A_TIME", 1)
    monkeypatch.setattr(workspace, "move_file", stops)
    second = rows.where("ingested_at >= '2023-01-10'")
    with pytest.raises(OSError, match="stopped"):
        lake_upkeep.append_delivery(spark, second, root, "b")
    assert first.count() < read_lake(spark, root).count() < rows.count()
    monkeypatch.setattr(workspace, "move_file", move)
    report = lake_upkeep.append_delivery(spark, second, root, "b")
    assert all_rows(read_lake(spark, root)) == all_rows(rows)
    before = first.groupBy("partition_version", "dt").count().collect()
    assert {(r[1], r[2]): r[3] for r in report.where("rows_before > 0").collect()}.items() <= {(v, d): n for v, d, n in before}.items()


def test_compaction(spark, rows, tmp_path):
    root = str(tmp_path / "lake")
    lake_upkeep.append_by_month(spark, rows, root)
    before = data_files(root)
    size = max(s for s, _ in before.values())
    report = {(r.partition_version, r.dt): r for r in lake_upkeep.compact_partitions(spark, root, file_bytes=size).collect()}
    after = data_files(root)
    in_partition = lambda files, key: {f: v for f, v in files.items() if f"/partition_version={key[0]}/dt={key[1]}/" in f}
    kinds = set()
    for key, r in report.items():
        old, new = in_partition(before, key), in_partition(after, key)
        needed = -(-sum(s for s, _ in old.values()) // size)
        assert (r.files_before, r.files_after, r.total_bytes) == (len(old), len(new), sum(s for s, _ in old.values()))
        assert r.compacted == (len(old) > needed)
        assert len(new) == needed if r.compacted else new == old
        kinds.add((r.compacted, min(len(new), 2)))
    assert {(True, 1), (False, 1)} <= kinds
    assert all_rows(read_lake(spark, root)) == all_rows(rows)
    assert not any(r.compacted for r in lake_upkeep.compact_partitions(spark, root, file_bytes=10 * size).where("files_before = 1").collect())


def test_partitions_spread_over_an_exact_number_of_files(spark, rows, tmp_path):
    root = str(tmp_path / "lake")
    lake_upkeep.append_delivery(spark, rows, root, "all")
    wanted = {(r[0], r[1]): i % 4 + 1 for i, r in enumerate(sorted(rows.select("partition_version", "dt").distinct().collect())[:8])}
    keys = ["partition_version", "dt"]
    rewrites.rewrite_partitions(read_lake(spark, root), root, keys, wanted)
    files = Counter(tuple(part.split("=")[1] for part in f.split("/")[-3:-1]) for f in data_files(root))
    assert {k: files[k] for k in wanted} == wanted and all_rows(read_lake(spark, root)) == all_rows(rows)


def test_the_copy_is_not_read_to_count_its_files(spark, rows, tmp_path, monkeypatch):
    root, keys, told, overwrite = str(tmp_path / "lake"), ["partition_version", "dt"], [], rewrites._overwrite
    lake_upkeep.append_delivery(spark, rows, root, "all")
    wanted = {(r[0], r[1]): 2 for r in sorted(rows.select(*keys).distinct().collect())[:3]}
    monkeypatch.setattr(rewrites, "_overwrite", lambda *args: told.append(args[4:]) or overwrite(*args))
    rewrites.rewrite_partitions(read_lake(spark, root), root, keys, wanted)
    assert told == [(6,)] and all_rows(read_lake(spark, root)) == all_rows(rows)


def test_the_first_rows_of_a_dataset_are_written_once(spark, rows, tmp_path, monkeypatch):
    root, keys = str(tmp_path / "lake"), ["partition_version", "dt"]
    wanted = {(r[0], r[1]): i % 3 + 1 for i, r in enumerate(sorted(rows.select(*keys).distinct().collect()))}
    monkeypatch.setattr(rewrites, "_overwrite", lambda *_: pytest.fail("there was nothing to make a copy for"))
    rewrites.rewrite_partitions(rows, root, keys, wanted)
    files = Counter(tuple(part.split("=")[1] for part in f.split("/")[-3:-1]) for f in data_files(root))
    assert files == wanted and all_rows(read_lake(spark, root)) == all_rows(rows)
    assert "_rewrites" not in os.listdir(root)


@pytest.mark.parametrize("lost", [False, True])
def test_a_stopped_compaction_is_completed(spark, rows, tmp_path, monkeypatch, lost):
    root = str(tmp_path / "lake")
    lake_upkeep.append_by_month(spark, rows, root)

    def stops(*_):
        raise OSError("stopped for this test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(rewrites, "_overwrite", stops)
        lake_upkeep.compact_partitions(spark, root)
    assert all_rows(read_lake(spark, root)) == all_rows(rows)
    if lost:  # the stop came after an old partition was removed and before its new files were in place
        staged = [os.path.join(root, "_rewrites", name) for name in os.listdir(os.path.join(root, "_rewrites"))][0]
        version = next(n for n in sorted(os.listdir(staged)) if n.startswith("partition_version="))
        day = sorted(os.listdir(os.path.join(staged, version)))[0]
        os.rename(os.path.join(root, version, day), str(tmp_path / "removed"))
        assert read_lake(spark, root).count() < rows.count()
    report = lake_upkeep.compact_partitions(spark, root)
    assert report.where("files_after <> 1 OR compacted").count() == 0
    assert all_rows(read_lake(spark, root)) == all_rows(rows)
    assert report.agg(F.sum("n_rows")).first()[0] == rows.count()
