"""Keep a keyed table current as extract files land, with Structured Streaming.

The file stream source lists the landing folder, hands each new file to one
micro-batch exactly once and records that durably in the query's checkpoint,
so a stopped query resumes where it stopped. Each micro-batch stages its
files' lines and merges them into the keyed store with ``foreachBatch``.

The merge keeps, per key and column, the value with the greatest (file, line)
version, so it gives the same table as applying all files in file-name order
however the files are split into micro-batches or in which order they
arrive; a micro-batch replayed after a failure (before its checkpoint commit)
merges the same rows again and changes nothing.

A merge rewrites the stored table. Micro-batches are therefore sized by the
bytes that have landed, not by a number of files: a backlog is merged in a few
parts however large it is, and the work grows with the data alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeforge.jobs import crime
from lakeforge.plans import workspace
from lakeforge.sources.lines import number_lines, with_split_columns

#: A micro-batch may hold all landed bytes divided by ``BACKLOG_PARTS``, or ``LEAST_BATCH`` bytes if that is more.
BACKLOG_PARTS, LEAST_BATCH = 2, 1 << 30


def start_crime_upsert(
    spark: SparkSession,
    landing_root: str,
    store_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming merge of crime extract files under ``landing_root`` into ``store_root``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps polling for new files. ``files_per_batch`` limits a
    micro-batch to so many files, for smaller steps between commits at the
    price of more merges.
    """
    store = crime.KeyedStore(spark, store_root)
    if files_per_batch:
        limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        limit = {"maxBytesPerTrigger": max(LEAST_BATCH, -(-workspace.folder_bytes(spark, landing_root) // BACKLOG_PARTS))}
    files = with_split_columns(
        spark.readStream.options(recursiveFileLookup="true", **limit).text(landing_root, lineSep="\n")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds whole new files, read in splits; number their lines like a batch read.
        lines = number_lines(batch.sparkSession, batch, landing_root)
        store.apply(crime.staged_rows(lines))

    writer = files.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_crime_upsert(spark: SparkSession, landing_root: str, store_root: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every landed file not yet applied, then return the keyed table."""
    query = start_crime_upsert(spark, landing_root, store_root, checkpoint, files_per_batch, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return crime.KeyedStore(spark, store_root).table()
