"""Dataset writers.

Each writer states its save mode and, for partitioned writes, its partition
overwrite mode explicitly on the writer, so a session setting can never turn a
whole-dataset replace into a partial one (or the reverse).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.plans import workspace


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def by_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write, without a hot writer task.

    The ``rebalance`` hint shuffles by the partition columns, and adaptive
    execution then splits a partition that is far larger than the rest over
    several tasks (and merges tiny ones), so one huge day is written as a few
    files in parallel while small days stay one file each.
    """
    return df.hint("rebalance", *by)


def parquet_overwrite_partitioned(df: DataFrame, path: str, by: str | Sequence[str], codec: str = "snappy") -> None:
    """Replace the whole dataset at ``path``, including partitions absent from ``df``."""
    by = _as_list(by)
    (
        by_partition(df, by)
        .write.option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .mode("overwrite")
        .parquet(path, compression=codec)
    )


def parquet_append_partitioned(df: DataFrame, path: str, by: str | Sequence[str], codec: str = "snappy") -> None:
    """Add rows to the partitions of ``path``; existing rows and duplicates stay."""
    by = _as_list(by)
    by_partition(df, by).write.partitionBy(*by).mode("append").parquet(path, compression=codec)


def parquet_append_batch(df: DataFrame, path: str, by: str | Sequence[str], batch_id: str, one_file: bool = False) -> None:
    """Add rows to the partitions of ``path`` once, however often the call is repeated for ``batch_id``.

    The rows are first written to a folder beside the partitions that readers
    skip. Its files then move into place one by one; a repeated call finds the
    finished folder and moves only what is left in it. With ``one_file`` every
    partition gains exactly one file; otherwise a huge one is split over tasks.
    """
    spark, by = df.sparkSession, _as_list(by)
    rows = df.repartition(*by) if one_file else by_partition(df, by)
    written = workspace.written_once(spark, f"{path.rstrip('/')}/_batches/{batch_id}", lambda place: rows.write.partitionBy(*by).parquet(place))
    workspace.move_files(spark, written, path)


def parquet_overwrite_partitions(df: DataFrame, path: str, by: str | Sequence[str], codec: str = "snappy") -> None:
    """Replace only the partitions present in ``df``; all other partitions keep their files."""
    by = _as_list(by)
    (
        by_partition(df, by)
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .mode("overwrite")
        .parquet(path, compression=codec)
    )


def parquet_write(df: DataFrame, path: str, mode: str = "overwrite", codec: str = "snappy") -> None:
    """Write unpartitioned Parquet with a chosen codec."""
    df.write.mode(mode).parquet(path, compression=codec)


def orc_write(df: DataFrame, path: str, codec: str = "zlib", mode: str = "errorifexists") -> None:
    """Write ORC with an explicit codec; by default fail if the path exists."""
    df.write.mode(mode).orc(path, compression=codec)


def csv_report_write(df: DataFrame, path: str) -> None:
    """Overwrite a small report as exactly one CSV file with a header line.

    Only for reports whose size is bounded by their definition (one row per
    listed partition, say): ``coalesce(1)`` puts every row in one task.
    """
    df.coalesce(1).write.mode("overwrite").csv(
        path, header=True, escape='"', quoteAll=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def repartition_write(df: DataFrame, path: str, n: int, codec: str = "snappy") -> None:
    """Rewrite ``df`` as unpartitioned Parquet spread evenly over at most ``n`` files.

    Every task deals its rows round-robin, which fills all files once there are
    many more rows than files. Fewer rows are dealt from one task, to as many
    files as there are rows at most, so that no file stays empty.
    """
    few = df.limit(1_000 * n).count()
    if few < 1_000 * n:
        df, n = df.coalesce(1), max(1, min(n, few))
    df.repartition(n).write.mode("overwrite").parquet(path, compression=codec)


def bucketed_table_write(
    df: DataFrame, name: str, n: int, by: str | Sequence[str], sort: str | Sequence[str], fmt: str = "parquet"
) -> None:
    """Save a catalog table hashed into ``n`` buckets by ``by``, each file sorted by ``sort``.

    The preceding ``repartition(n, by)`` uses the same hash as the bucketing, so
    each task writes exactly one file per bucket: ``n`` files, not ``n`` per task.
    """
    by = _as_list(by)
    sort = _as_list(sort)
    (
        df.repartition(n, *by)
        .write.format(fmt)
        .bucketBy(n, *by)
        .sortBy(*sort)
        .mode("overwrite")
        .saveAsTable(name)
    )


NULL_TEXT = "\\N"


def delimited_text_column(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``value`` column: every column as text joined by ``sep``, NULL as ``\\N``, no quoting.

    Timestamps are written ``YYYY-MM-DD HH:MM:SS`` and decimals keep their scale,
    which is the form the delimited reader parses back.
    """
    from pyspark.sql.types import TimestampNTZType, TimestampType

    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = c.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_TEXT)))
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def check_delimitable(df: DataFrame, sep: str = ",") -> None:
    """Raise if any string value holds the separator or a line feed.

    Such a value cannot be written unquoted without shifting or splitting the
    row, so the export refuses it before writing anything. A carriage return
    is kept: lines are split on line feeds only, so it reads back unchanged.
    """
    from pyspark.sql.types import StringType

    bad_chars = [sep, "\n"]
    conds = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            conds.extend(F.col(f.name).contains(ch) for ch in bad_chars)
    if not conds:
        return
    bad = F.lit(False)
    for c in conds:
        bad = bad | F.coalesce(c, F.lit(False))
    offending = df.where(bad).limit(1).count()
    if offending:
        raise ValueError("a value holds the field separator or a line break; unquoted text cannot hold it")


def delimited_write(df: DataFrame, path: str, sep: str = ",", mode: str = "append") -> None:
    """Write unquoted, headerless delimited text that the lenient text reader reads back."""
    check_delimitable(df, sep)
    delimited_text_column(df, sep).write.mode(mode).text(path)
