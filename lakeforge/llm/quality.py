"""Score texts for quality from document statistics, by a kernel model that is fitted in one pass.

Every text becomes a few statistics: lengths, shares of kinds of characters,
and how much it repeats itself. Random Fourier features approximate a Gaussian
kernel over these. Each task sums the normal equations of its rows, the sums
are added, and a small linear system gives the ridge weights, so all labelled
rows count. Weights from one half of the rows score the other half, and an
isotonic fit of these scores turns a score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import map_batches, slices, stored
from lakeforge.llm.word_hashes import BLOCK, WordHasher, mix, utf8_bytes, white_space_words

#: Random features, the damping of the ridge fit, and the number of score steps that the isotonic fit sees.
FEATURES, RIDGE, STEPS = 256, 1e-3, 2_000
#: Kinds of bytes whose shares are statistics; bytes beyond ASCII count as small letters.
_KINDS = {
    "small letters": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "sentence ends": b".!?", "marks inside sentences": b",;:'\"()-", "other symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "line ends": b"\n\r"}
_IS_KIND = np.array([[b in kind for kind in _KINDS.values()] for b in range(256)], float)


def statistics(texts: pa.Array, words: WordHasher, lines: WordHasher) -> np.ndarray:
    """One row of statistics for each text; a null counts as empty."""
    data, offsets = utf8_bytes(texts)
    counts = np.zeros((len(texts), 256))
    for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(begin, end, BLOCK):
            counts[i] += np.bincount(data[at:min(end, at + BLOCK)], minlength=256)
    size = counts.sum(axis=1)
    share = counts / np.maximum(size, 1)[:, None]
    entropy = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)
    n_words, new_words, same_words = _repeats(*words(texts))
    n_lines, new_lines, _ = _repeats(*lines(texts))
    return np.column_stack([
        np.log1p(size), np.log1p(n_words), np.log1p(size / np.maximum(n_words, 1)), np.sqrt(share @ _IS_KIND), entropy,
        new_words / np.sqrt(np.maximum(n_words, 1)), same_words / np.maximum(n_words, 1), new_lines / np.maximum(n_lines, 1)]).astype(np.float32)


def _repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: its words, its different words, and words that equal the one before."""
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    _, place = np.unique(mix(hashes + mix(text.astype(np.uint64))), return_index=True)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    return n, np.bincount(text[place], minlength=len(n)), np.bincount(text[same], minlength=len(n))


def document_statistics(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``statistics``, one row for each row of ``docs``. Long texts are read in pieces; other columns are ignored."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, lines = white_space_words(), WordHasher(b"\n\r")
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(statistics(batch["text"], words, lines))], ["doc_id", "statistics"])

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, statistics array<float>")


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).astype(np.float64)


@dataclass
class QualityModel:
    """``centre`` and ``scale`` make the statistics comparable; ``levels`` maps raw scores to probabilities."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random waves over the statistics: their products approximate a Gaussian kernel. The last feature is constant."""
        rng, n = np.random.default_rng(11), len(self.centre)
        waves, shifts = rng.normal(size=(n, FEATURES)) / np.sqrt(n), rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((statistics - self.centre) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ waves + shifts) * np.sqrt(2 / FEATURES), np.ones(len(z))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities. A slight slope everywhere keeps texts of one level in the order of their raw scores."""
        if not len(self.weights):
            return np.full(len(statistics), 0.5)
        raw = self.features(statistics) @ self.weights
        return np.clip(0.998 * np.interp(raw, *self.levels) + 0.002 * np.clip(raw, 0, 1), 0, 1)


def learn_quality(labelled: DataFrame, *, label_col: str = "quality", order_col: str = "doc_id") -> QualityModel:
    """Learn from all rows with ``statistics`` and a label of 0 or 1. Rows without either teach nothing; without rows every score is 0.5."""
    rows = stored(labelled.select("statistics", F.col(label_col).cast("int").alias("label"), F.pmod(F.xxhash64(order_col), F.lit(2)).cast("int").alias("half"))
                  .where("statistics IS NOT NULL AND label IN (0, 1)"), "labelled-statistics")
    value = F.posexplode("statistics").alias("place", "value")
    spread = rows.select(value).groupBy("place").agg(F.avg("value").alias("centre"), F.stddev_pop("value").alias("scale")).orderBy("place").collect()
    if not spread:
        return QualityModel(np.zeros(0), np.ones(0), np.zeros(0))
    model = QualityModel(np.array([r.centre for r in spread]), np.array([max(r.scale, 1e-6) for r in spread]), np.zeros(FEATURES + 1))

    sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
    for r in map_batches(rows, _normal_equations(model), "half int, place int, sums array<double>").groupBy("half", "place").applyInArrow(_added, "half int, place int, sums array<double>").collect():
        sums[r.half, r.place] = r.sums
    by_other_half = [_ridge(sums[1 - half]) for half in (0, 1)]
    seen = map_batches(rows, _steps(model, by_other_half), "step int, n long, good long").groupBy("step").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).orderBy("step").collect()
    model.weights = _ridge(sums.sum(axis=0))
    model.levels = _isotonic(np.array([r.step for r in seen]) / STEPS, np.array([r.n for r in seen], float), np.array([r.good for r in seen], float))
    return model


def _normal_equations(model: QualityModel):
    """The sums of a task's rows: for each half and feature its products with all features and the label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 1, FEATURES + 2))
        for batch in (b.slice(i, 5_000) for b in batches for i in range(0, len(b), 5_000)):
            x, label, half = model.features(_matrix(batch["statistics"])), batch["label"].to_numpy(), batch["half"].to_numpy()
            for h in (0, 1):
                sums[h] += x[half == h].T @ np.column_stack([x, label])[half == h]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([0, 1], FEATURES + 1), pa.int32()), pa.array(np.tile(np.arange(FEATURES + 1), 2), pa.int32()), _lists(sums.reshape(-1, FEATURES + 2))],
            ["half", "place", "sums"])
    return run


def _added(rows: pa.Table) -> pa.Table:
    """One row that holds the sum of all, for a feature's sums from every task."""
    total = sum(_matrix(chunk).sum(axis=0) for chunk in rows["sums"].chunks if len(chunk))
    return pa.table({"half": rows["half"][:1], "place": rows["place"][:1], "sums": _lists(total[None, :])})


def _ridge(sums: np.ndarray) -> np.ndarray:
    """Weights from normal equations; the constant is hardly damped."""
    products, target = sums[:, :-1], sums[:, -1]
    damping = np.full(len(target), RIDGE * max(1.0, products[-1, -1]))
    damping[-1] = 1e-9
    return np.linalg.solve(products + np.diag(damping), target)


def _steps(model: QualityModel, weights: list[np.ndarray]):
    """How many rows, and how many with label 1, have each rounded score; weights come from the half that a row is not in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 5_000) for b in batches for i in range(0, len(b), 5_000)):
            x, half = model.features(_matrix(batch["statistics"])), batch["half"].to_numpy()
            score = np.where(half == 0, x @ weights[0], x @ weights[1])
            step, place = np.unique(np.round(np.clip(score, -1, 2) * STEPS).astype(np.int32), return_inverse=True)
            good = np.bincount(place, batch["label"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(np.bincount(place)), pa.array(good.astype(np.int64))], ["step", "n", "good"])
    return run


def _isotonic(score: np.ndarray, n: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the shares of good rows, as corners of a line: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for s, weight, hits in zip(score, n, good, strict=True):
        pools.append([s, s, weight, hits])
        while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
            _, last, weight, hits = pools.pop()
            pools[-1][1:] = last, pools[-1][2] + weight, pools[-1][3] + hits
    return np.array([s for p in pools for s in p[:2]]), np.array([p[3] / p[2] for p in pools for _ in range(2)])


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Columns ``doc_id``, ``score`` (0 to 1, higher is better), ``predicted`` (1 from 0.5), one row for each row with ``doc_id`` and ``statistics``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 5_000) for b in batches for i in range(0, len(b), 5_000)):
            score = model.score(_matrix(batch["statistics"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    rows = statistics.select("doc_id", "statistics")
    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
