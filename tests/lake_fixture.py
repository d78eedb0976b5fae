"""Small local folders built from the test tables: a partitioned lake, its backups, text files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

PREFIX = "raw/portal/profile"


def _write_partitioned(table, root, optional=("outputtoken",)):
    keys = ["partition_version", "dt"]
    data_cols = [c for c in table.column_names if c not in keys]
    groups = table.group_by(keys + ["source_file"]).aggregate([]).to_pylist()
    for g in groups:
        mask = pc.and_(
            pc.and_(pc.equal(table["partition_version"], g["partition_version"]), pc.equal(table["dt"], g["dt"])),
            pc.equal(table["source_file"], g["source_file"]),
        )
        part = table.filter(mask)
        keep = [c for c in data_cols if not (c in optional and part[c].null_count == len(part))]
        folder = os.path.join(root, f"partition_version={g['partition_version']}", f"dt={g['dt']}")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(part.select(keep), os.path.join(folder, g["source_file"]))


def build_lake(tables_dir: str) -> tuple[str, str]:
    """Write token_lake as a live lake and token_backup as per-run backups; return both bases."""
    base = tempfile.mkdtemp(prefix="lake-")
    lake_base, backup_base = os.path.join(base, "live"), os.path.join(base, "backup")
    _write_partitioned(pq.read_table(os.path.join(tables_dir, "token_lake.parquet")), os.path.join(lake_base, PREFIX))
    backup = pq.read_table(os.path.join(tables_dir, "token_backup.parquet"))
    for run_id in pc.unique(backup["run_id"]).to_pylist():
        rows = backup.filter(pc.equal(backup["run_id"], run_id)).drop(["run_id"])
        _write_partitioned(rows, os.path.join(backup_base, run_id, PREFIX))
    return lake_base, backup_base


def write_text_files(tables_dir: str, name: str, files=None) -> str:
    """Write a lines table as text files below a new folder (optionally only some source files)."""
    root = tempfile.mkdtemp(prefix=f"{name}-")
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    by_file: dict[str, list] = {}
    for r in table:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    for f, rows in by_file.items():
        if files is not None and f not in files:
            continue
        path = os.path.join(root, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for _, line in sorted(rows)))
    return root
