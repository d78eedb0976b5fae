"""A positional inverted index over documents, and the search for benchmark passages in it.

The index is dealt by documents: each row is a segment that holds the
postings of some texts, for every word the sorted places where it stands.
Segments are built and searched without moving any text between tasks, and a
passage that a third of all documents share is spread as the documents are.

A search takes windows of consecutive benchmark words. In each segment it
starts from the window's rarest word, shifts that word's places to where the
window would begin, and intersects them with the shifted places of the next
rarest words until none or all are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.llm.tasks import map_batches, slices, stored
from lakeforge.llm.word_hashes import letter_and_digit_words

#: Free places between two texts of a segment, so that no window reaches from one into the next.
GAP = 64
#: Benchmark words that are sent to the tasks at a time; a larger benchmark takes more passes over the index.
BLOCK_WORDS = 2_000_000

#: Bytes of text in a segment: its arrays then stay a few MB long, which a JVM heap holds without large holes.
SEGMENT_BYTES = 1 << 20

_SEGMENT = "segment long, doc_ids array<long>, n_words array<long>, bases array<int>, terms array<long>, ends array<int>, places array<int>"
_MATCH = "segment long, slot int, item int, exact boolean, start int, stop int"


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of all texts, one row per segment.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Null and empty texts take a slot without words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stored(map_batches(rows, _segments, _SEGMENT), "postings")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, first = letter_and_digit_words(), TaskContext.get().partitionId() << 32
    for number, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
        words, starts = split(batch["text"])
        counts = np.diff(starts)
        bases = starts[:-1] + GAP * np.arange(1, len(batch) + 1)
        places = np.arange(len(words)) + np.repeat(bases - starts[:-1], counts)
        order = np.argsort(words, kind="stable")
        sorted_words = words[order]
        ends = np.flatnonzero(np.append(sorted_words[1:] != sorted_words[:-1], True)[:len(words)]) + 1
        cells = [batch["doc_id"], pa.array(counts), pa.array(bases, pa.int32()), pa.array(sorted_words[ends - 1].view(np.int64)),
                 pa.array(ends, pa.int32()), pa.array(places[order], pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + number])] + [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in cells],
            ["segment", "doc_ids", "n_words", "bases", "terms", "ends", "places"],
        )


class Windows:
    """All windows of some benchmark texts; a text shorter than a window is one window."""

    def __init__(self, texts: list[str | None], size: int):
        words, starts = letter_and_digit_words()(pa.array(texts, pa.string()))
        self.terms, codes = np.unique(words, return_inverse=True)
        rows, self.item = [], []
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            for at in range(a, max(b - size, a) + 1 if b > a else a):
                rows.append(np.pad(codes[at:min(at + size, b)], (0, size - min(size, b - at)), constant_values=-1))
                self.item.append(i)
        self.codes = np.array(rows, np.int64).reshape(-1, size)
        self.item = np.array(self.item, np.int64)
        self.length = (self.codes >= 0).sum(axis=1)

    def find(self, terms: np.ndarray, ends: np.ndarray, places: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, start and exactness of every match in one segment's postings."""
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        begins = np.append(0, ends[:-1])
        counts = np.where(terms[at] == self.terms, ends[at] - begins[at], 0)
        often = np.where(self.codes >= 0, counts[self.codes], np.iinfo(np.int64).max)
        alive = np.flatnonzero(often.min(axis=1) > 0)
        rarest_first = np.argsort(often[alive], axis=1, kind="stable")
        listed = np.repeat(np.arange(len(terms), dtype=np.int64), ends - begins) << 32 | places
        offset = rarest_first[:, 0]
        code = at[self.codes[alive, offset]]
        n = ends[code] - begins[code]
        row = np.repeat(np.arange(len(alive)), n)
        start = places[np.repeat(begins[code] - np.cumsum(n) + n, n) + np.arange(n.sum())] - np.repeat(offset, n)
        exact = np.ones(len(row), bool)
        for step in range(1, self.codes.shape[1]):
            offset = rarest_first[row, step]
            code = self.codes[alive[row], offset]
            wanted = at[code] << 32 | np.maximum(start + offset, slack)
            near = np.minimum(np.searchsorted(listed, wanted - slack), len(listed) - 1)
            here = (listed[near] >= wanted - slack) & (listed[near] <= wanted + slack)
            if slack:
                exact &= (listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted) | (code < 0)
            keep = here | (code < 0)
            row, start, exact = row[keep], start[keep], exact[keep]
        return alive[row], start, exact


def find_passages(index: DataFrame, items: DataFrame, *, id_col: str = "item_id", text_col: str = "text",
                  window: int = 10, slack: int = 0) -> DataFrame:
    """Columns ``segment``, ``slot``, ``item_id``, ``exact``, ``start``, ``stop``: where documents hold windows of the items.

    ``start`` and ``stop`` count words of the document; overlapping windows of
    an item are one span. With ``slack``, a window also matches in proximity:
    each of its words stands at most so many places from where the phrase would
    have it, counted from the rarest word; such spans have ``exact`` false.
    Null and empty items match nothing.
    """
    spark, found = index.sparkSession, None
    for ids, texts in _blocks(items.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))):
        windows = spark.sparkContext.broadcast(Windows(texts, window))
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {items.schema[id_col].dataType.simpleString()}")
        matches = map_batches(index.drop("doc_ids"), _search(windows, window, slack), _MATCH)
        matches = stored(matches, "matches").join(F.broadcast(names), "item").drop("item")
        found = matches if found is None else found.unionByName(matches)
    return found


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "") // 4
        if size >= BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _search(windows, size: int, slack: int):
    if size + slack > GAP:
        raise ValueError(f"window and slack may span {GAP} words at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bases, n_words, terms, ends, places = (
                    batch[c][i].values.to_numpy().astype(np.int64, copy=False) for c in ("bases", "n_words", "terms", "ends", "places")
                )
                if len(terms) and len(windows.value.item):
                    yield _spans(batch["segment"][i].as_py(), bases, n_words, windows.value, *windows.value.find(terms.view(np.uint64), ends, places, slack))
    return run


def _spans(segment: int, bases: np.ndarray, n_words: np.ndarray, windows: Windows, window: np.ndarray, start: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
    """Join the overlapping matches of an item to spans and count their places from the text's first word."""
    item, length = windows.item[window], windows.length[window]
    order = np.lexsort((start, exact, item))
    item, length, start, exact = item[order], length[order], start[order], exact[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > start[:-1] + length[:-1])
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
    slot = np.searchsorted(bases, start[first] + length[first] - 1, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), segment)), pa.array(slot, pa.int32()), pa.array(item[first], pa.int32()), pa.array(exact[first]),
         pa.array(np.maximum(start[first] - bases[slot], 0), pa.int32()),
         pa.array(np.minimum(start[last] + length[last] - bases[slot], n_words[slot]), pa.int32())],
        ["segment", "slot", "item", "exact", "start", "stop"],
    )


def contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window: int = 10, slack: int = 2) -> DataFrame:
    """What of each document comes from the benchmark items, one row for each row of ``docs``.

    Columns ``doc_id``, ``n_words``, ``n_hit`` (words inside exact matches),
    ``item_ids`` (items matched exactly, as sorted strings), ``near_item_ids``
    (items matched in proximity only) and ``contaminated``. Documents without
    text have no words; items without an id count as hits but are not listed.
    """
    index = build_index(docs, id_col=id_col, text_col=text_col)
    spans = find_passages(index, items, id_col=item_id_col, text_col=item_text_col, window=window, slack=slack)
    before = Window.partitionBy("segment", "slot").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.when(F.col("exact"), F.col("stop"))).over(before), F.lit(0))
    item = F.col("item_id").cast("string")
    per_doc = (
        spans.withColumn("new", F.when(F.col("exact"), F.greatest(F.lit(0), F.col("stop") - F.greatest("start", reached))))
        .groupBy("segment", "slot").agg(
            F.sum("new").alias("n_hit"),
            F.sort_array(F.collect_set(F.when(F.col("exact"), item))).alias("item_ids"),
            F.sort_array(F.collect_set(F.when(~F.col("exact"), item))).alias("near"),
        )
    )
    slots = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("slot", "doc"))
    none = F.array().cast("array<string>")
    return slots.join(per_doc, ["segment", "slot"], "left").select(
        "doc.doc_ids", "doc.n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("near", "item_ids"), none).alias("near_item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    ).withColumnRenamed("doc_ids", "doc_id")
