"""Reading partitioned datasets laid out as ``key=value`` folders.

A dataset root holds ``<fixed_key>=<fixed_value>/<key>=<value>/`` folders of
data files. Jobs that touch a few named partitions build their paths
explicitly (no listing of the whole root) and set ``basePath`` so the
partition columns survive. Partition columns are always declared as strings,
so a date-like value such as ``2023-01-05`` is never turned back into a date.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeforge.plans import workspace

# Characters Spark escapes in partition folder names (besides controls): these
# are the characters Hive's path escaping rule names.
_ESCAPED = '"#%\'*/:=?\\\x7f{[]^'


def escape_partition_value(value: str | None) -> str:
    """The folder form of a partition value, as Spark writes it."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    out = []
    for ch in value:
        if ch in _ESCAPED or ord(ch) < 0x20:
            out.append("%" + format(ord(ch), "02X"))
        else:
            out.append(ch)
    return "".join(out)


def partition_path(root: str, spec: Sequence[tuple[str, str]]) -> str:
    return root.rstrip("/") + "/" + "/".join(f"{k}={escape_partition_value(v)}" for k, v in spec)


def with_partition_columns(schema: StructType, keys: Sequence[str]) -> StructType:
    """``schema`` without ``keys``, followed by ``keys`` as string columns."""
    fields = [f for f in schema.fields if f.name not in keys]
    return StructType(fields + [StructField(k, StringType()) for k in keys])


class PartitionNotFound(FileNotFoundError):
    """A named partition has no folder."""


def partition_scan(
    spark: SparkSession,
    root: str,
    fmt: str,
    fixed: tuple[str, str] | None,
    key: str,
    values: Iterable[str],
    on_missing: str = "error",
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame | None:
    """Read only the partitions ``fixed / key=value`` for each of ``values``.

    ``on_missing='error'`` raises :class:`PartitionNotFound` for an absent
    folder; ``'skip'`` leaves it out (as a catalog batch lookup does). Returns
    ``None`` when nothing is left to read. With ``schema`` the files are read
    under it (absent columns are NULL) and partition columns are strings.
    """
    prefix = [fixed] if fixed else []
    keys = [k for k, _ in prefix] + [key]
    paths = []
    # One listing of the parent folder answers which requested partitions exist.
    parent = partition_path(root, prefix) if prefix else root.rstrip("/")
    present = set(workspace.list_dir(spark, parent))
    for v in dict.fromkeys(values):
        p = partition_path(root, prefix + [(key, v)])
        if f"{key}={escape_partition_value(v)}" in present:
            paths.append(p)
        elif on_missing == "error":
            raise PartitionNotFound(p)
    if not paths:
        return None
    reader = spark.read.format(fmt).option("basePath", root)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is None:
        # Resolve the files' own schema once, then read again with the
        # partition columns declared as strings instead of inferred types.
        schema = reader.load(paths).schema
    reader = reader.schema(with_partition_columns(schema, keys))
    return reader.load(paths)


_INFER_KEYS = "spark.sql.sources.partitionColumnTypeInference.enabled"


def parquet_scan_merged(spark: SparkSession, root: str, text_keys: bool = False) -> DataFrame:
    """Read every partition under the union of the files' schemas; absent columns are NULL.

    A type conflict between files (even int against bigint) fails the read
    rather than guessing a type. With ``text_keys`` partition columns are
    strings as written, and the folders are still listed only once.
    """
    usual = spark.conf.get(_INFER_KEYS)
    if text_keys:
        spark.conf.set(_INFER_KEYS, "false")
    try:
        return spark.read.option("mergeSchema", "true").parquet(root)
    finally:
        spark.conf.set(_INFER_KEYS, usual)


def with_source_file(df: DataFrame, name: str = "source_path") -> DataFrame:
    """Tag each row with the full path of the file it was read from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


# A URI scheme and authority, e.g. ``file://`` or ``s3a://bucket``; paths are compared without them
# because ``file:/x`` and ``file:///x`` name the same file.
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _path_only(path: str) -> str:
    import re

    return re.sub(_SCHEME, "", path)


def relative_to(spark: SparkSession, root: str, path_col: str) -> F.Column:
    """The part of a file path column below ``root`` (no leading slash)."""
    prefix = _path_only(workspace.qualified(spark, root)).rstrip("/") + "/"
    bare = F.regexp_replace(F.col(path_col), _SCHEME, "")
    return F.when(bare.startswith(prefix), F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)
