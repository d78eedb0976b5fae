"""A Parquet table with one row per key that batches are merged into.

Each column holds its latest value together with the version that wrote it, so
merging is one aggregate: the stored rows and the batch, grouped by key, with
the greatest version of every column. A batch may come twice, late or in any
split and gives the same table. The table is partitioned by a hash of the key,
and a merge rewrites the partitions that the batch has keys for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators import keyed
from lakeforge.plans import workspace
from lakeforge.sinks import rewrites
from lakeforge.sources.partitions import with_partition_columns

BUCKET = "bucket"


class KeyedTable:
    """The table at ``path``: one row per ``key``, the latest non-NULL value of each of ``columns``.

    ``version`` names the columns that order rows, for example source file and
    line number. ``buckets`` is fixed when the table is first written; choose
    it so that one bucket of the full table is a few files.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version: Sequence[str], columns: Sequence[str], buckets: int = 16):
        self.spark, self.path, self.key, self.version, self.columns, self.buckets = spark, path.rstrip("/"), key, list(version), list(columns), buckets

    def _stored(self) -> DataFrame | None:
        if not any(name.startswith(f"{BUCKET}=") for name in workspace.list_dir(self.spark, self.path)):
            return None
        schema = with_partition_columns(self.spark.read.parquet(self.path).schema, [BUCKET])
        return self.spark.read.schema(schema).parquet(self.path)

    def merge(self, rows: DataFrame) -> tuple[int, int]:
        """Merge rows with the key, version and value columns; returns how many had a key and how many were left out."""
        rewrites.finish_rewrites(self.spark, self.path, [BUCKET])
        seen, has_key = Observation(), F.col(self.key).isNotNull()
        counted = rows.observe(seen, F.count_if(has_key).alias("kept"), F.count_if(~has_key).alias("rejected"))
        batch = keyed.cell_versions(counted.where(has_key), self.key, self.version, self.columns)
        batch = batch.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("string")).persist()
        try:
            touched = [r[BUCKET] for r in batch.select(BUCKET).distinct().collect()]
            stored = self._stored()
            merged = batch  # one row per key already
            if stored is not None:
                both = batch.unionByName(stored.where(F.col(BUCKET).isin(touched)))
                merged = keyed.merge_cells(both, [self.key, BUCKET], self.columns)
            rewrites.rewrite_partitions(merged, self.path, [BUCKET], {(b,): 1 for b in touched})
        finally:
            batch.unpersist()
        return seen.get["kept"], seen.get["rejected"]

    def table(self) -> DataFrame:
        """The key, each column's latest value, and the key's latest version as ``last_<name>``."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"nothing was merged into {self.path} yet")
        return keyed.keyed_view(stored, self.key, self.columns, self.version)
