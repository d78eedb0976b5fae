"""Small helpers that the operators share: running Python in tasks and storing tables between steps."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakeforge
from lakeforge.plans.workspace import fresh_dir, ship_package

#: Bytes of text that a task works on at a time.
SLICE_BYTES = 4 << 20
#: Bytes that Spark passes to a Python worker at a time while tables are stored.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Rows of narrow columns (keys and numbers) that may be broadcast after counting them.
BROADCAST_ROWS = 2_000_000


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors.

    Workers live on from stage to stage, so each task ends by giving memory
    back, and drops what earlier tasks kept for another operator.
    """
    ship_package(df.sparkSession, lakeforge)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _returning_memory(fn, batches)

    return df.mapInArrow(run, schema)


def _returning_memory(fn: Callable, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _used.clear()
    try:
        yield from fn(batches)
    finally:
        for key in _kept.keys() - _used:
            del _kept[key]
        pa.default_memory_pool().release_unused()
        if _trim:
            _trim(0)


#: Where the C library has it, a call that returns freed memory to the system.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
_kept: dict[Hashable, Any] = {}
_used: set[Hashable] = set()


def kept_in_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """An object that a worker process keeps from task to task, until a task runs that does not ask for it."""
    _used.add(key)
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing
    above is computed twice. Python tasks get rows in batches of ``BATCH_BYTES``.
    """
    path, conf = fresh_dir(df.sparkSession, label), df.sparkSession.conf
    usual = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH_SETTING, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column's texts hold about ``max_bytes`` at most; a longer text stands alone."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.binary_length(batch[column]).cast(pa.int64()).fill_null(0)).to_numpy()
        at = 0
        while at < len(batch):
            base = int(ends[at - 1]) if at else 0
            end = max(at + 1, int(ends.searchsorted(base + max_bytes, "right")))
            yield batch.slice(at, end - at)
            at = end


def without(df: DataFrame, dropped: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not in the one-column table ``dropped``; rows with a null there stay."""
    gone = stored(dropped.toDF("dropped_value").distinct(), "dropped")
    return df.join(broadcast_if_small(gone), df[column] == gone["dropped_value"], "left_anti")
