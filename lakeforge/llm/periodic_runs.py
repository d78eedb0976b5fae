"""Find stretches of a text that repeat the same words over and over, and cut the repeats.

A run is a stretch of words with a period: every word equals the one a period
before it. Words are appended one piece after the other. For every power of
two there are catchers, each holding the hash of a completed block of so many
words. As words arrive, the newest block-sized window is compared with the
catchers behind it; the first time a block comes back, a square has been caught
(the same words twice in a row). Squares are then compared word by word in both
directions, so those of one period merge into their run, and runs that reach
the last word grow with the next piece.

All comparisons of a piece are single array operations, and a catcher is
dropped once words too far away for its size have arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import map_batches, slices
from lakeforge.llm.word_hashes import mix, white_space_words

#: A run has at least so many words and so many times its period.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Words appended at a time; bounds the scratch arrays, whatever a text's length.
PIECE = 1 << 20
_SEPARATORS = b" \t\n\x0b\x0c\r"
_TO_SPACE = bytes(32 if b in _SEPARATORS else b for b in range(256))
_IS_WORD = np.array([b not in _SEPARATORS for b in range(256)])


class Catchers:
    """Blocks of ``2 * step`` words, one at every multiple of ``step``, that wait to come back.

    A block that first comes back after more than ``step`` and at most
    ``2 * step`` words starts a square of that period. A run of four periods
    holds such a block whole, with its return. The smallest catchers also
    report a return after one word.
    """

    def __init__(self, step: int):
        self.step, self.at = step, 0
        self.halves = self.windows = np.zeros(0, np.uint64)

    def append(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take the hashes of new windows of ``step`` words.

        Returns the hashes of new windows of twice the size, and where squares begin with their periods.
        """
        step, none = self.step, np.zeros(0, np.int64)
        halves = np.concatenate([self.halves, halves])
        self.halves = halves[-step:]
        new = _joined(halves[:-step], halves[step:])
        if not len(new):
            return new, none, none
        windows = np.concatenate([self.windows, new])
        blocks = windows[::step, None]
        later = np.zeros((len(blocks) + 1) * step, np.uint64)
        later[:len(windows) - 1] = windows[1:]
        later = later.reshape(-1, step)
        near, far = later[:-1] == blocks, later[1:] == blocks
        soon = near.any(axis=1)
        period = np.where(soon, near.argmax(axis=1) + 1, step + 1 + far.argmax(axis=1))
        caught = np.flatnonzero(soon | far.any(axis=1) if step == 1 else far.any(axis=1) & ~soon)
        first = np.ones(len(caught), bool)  # of neighbouring squares with one period, the first stands for all
        first[1:] = (np.diff(caught) > 1) | (np.diff(period[caught]) != 0)
        begins = self.at + caught[first] * step
        done = max(0, (len(windows) - 1) // step - 1)
        self.windows, self.at = windows[done * step:], self.at + done * step
        return new, begins, period[caught[first]]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two windows side by side; scrambling the left one keeps the order from cancelling out."""
    left = left * np.uint64(0x9E3779B97F4A7C15)
    left ^= left >> np.uint64(32)
    left += right
    left *= np.uint64(0xD6E8FEB86659FD93)
    return left


class RunFinder:
    """The runs of all words appended so far; ``longest`` bounds the length of a run, if known."""

    def __init__(self, longest: int = 1 << 40):
        self.words = np.zeros(0, np.uint64)
        self.found = np.zeros((0, 3), np.int64)
        steps = [1]
        while LEAST_REPEATS * (2 * steps[-1] + 1) <= longest:
            steps.append(2 * steps[-1])
        self.catchers = [Catchers(step) for step in steps]

    def append(self, words: np.ndarray) -> None:
        was_open = self.found[:, 1] == len(self.words)
        self.words = np.concatenate([self.words, words])
        squares = [self.found[was_open][:, 1:] - self.found[was_open][:, 2:] * [1, 0]]
        windows = words
        for catchers in self.catchers:
            windows, begins, period = catchers.append(windows)
            squares.append(np.stack([begins, period], axis=1))
            if not len(windows):
                break
        at, period = np.concatenate(squares).T
        begin = at - self._agreeing(at - 1, period, -1)
        end = at + period + self._agreeing(at, period, 1)
        long = (end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)) | (end == len(self.words))
        self.found = np.unique(np.concatenate([self.found[~was_open], np.stack([begin, end, period], axis=1)[long]]), axis=0)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and period of each run, by start, then period."""
        begin, end, period = self.found.T
        long = end - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        order = np.lexsort((period[long], begin[long]))
        return tuple(x[long][order] for x in (begin, end - begin, period))

    def _agreeing(self, at: np.ndarray, period: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``at`` on, going one way, equal the word a period after them."""
        reach, left, size = np.zeros(len(at), np.int64), np.arange(len(at)), 8
        while len(left):
            place = (at[left] + way * reach[left])[:, None] + way * np.arange(size)
            other = place + period[left, None]
            same = (place >= 0) & (other < len(self.words))
            same &= self.words[np.where(same, place, 0)] == self.words[np.where(same, other, 0)]
            more = np.where(same.all(axis=1), size, same.argmin(axis=1))
            reach[left] += more
            left = left[more == size]
            size = min(2 * size, max(8, PIECE // max(1, len(left))))
        return reach


def find_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``n_words``, ``runs``, ``text``, one row for each row of ``docs``.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` and
    ``period``, by start, then period. ``text`` has each run cut to its first
    period, and one space between words. Words are compared exactly. Null and
    empty texts have no words and an empty text; repeated rows are judged each
    by itself; other columns are ignored. A very long text is worked on in
    pieces, but its words' hashes (8 bytes each) stay in memory.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    return map_batches(rows, _runs_of_batches, schema)


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = white_space_words(fold_case=False)
    for batch in slices(batches, "text"):
        words, first = hasher(batch["text"])
        n_words = np.diff(first)
        begins = first + np.arange(len(first))  # a word of its own after each text keeps texts apart
        words = np.insert(words, first[1:], mix(np.arange(len(n_words), dtype=np.uint64)))
        finder = RunFinder(int(n_words.max(initial=0)))
        for i in range(0, len(words), PIECE):
            finder.append(words[i:i + PIECE])
        start, length, period = finder.runs()
        text = np.searchsorted(begins, start, "right") - 1
        start -= begins[text]
        bounds = np.searchsorted(text, np.arange(len(begins)))
        cut = []
        for i, content in enumerate(batch["text"]):
            own = slice(bounds[i], bounds[i + 1])
            cut.append(_cut((content.as_py() or "").encode(), start[own] + period[own], start[own] + length[own]).decode())
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(cut, pa.string())],
            ["doc_id", "n_words", "runs", "text"])


def _cut(text: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    """The text without the words from each begin to its end, and with one space between words."""
    if len(begins):
        word = _IS_WORD[np.frombuffer(text, np.uint8)]
        place = np.append(np.flatnonzero(word & ~np.append(False, word[:-1])), len(text))
        kept, at = [], 0
        for begin, end in sorted(zip(begins.tolist(), ends.tolist(), strict=True)):
            if begin > at:
                kept.append(text[place[at]:place[begin]])
            at = max(at, end)
        text = b" ".join([*kept, text[place[at]:]])
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text.strip(b" ")


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run (the first of equal ones), and hashes of all runs and of the text with repeats cut."""
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    line = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return found.select("doc_id", "runs", "text", longest.alias("run")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("run.before")).alias("start"), F.col("run.length").alias("length"), (-F.col("run.short")).alias("period"),
        F.expr("1000 * run.length div -run.short").alias("exponent_milli"), F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
