"""Tell in which languages a text is written, as a mixture.

Each language has a model of letter trigrams. A text is taken as words that
each come from one language; expectation-maximisation estimates the share of
every language from the words' likelihoods. Languages are then added in the
order of their shares as long as the likelihood gains more than a penalty for
one more language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import map_batches, slices
from lakeforge.llm.word_hashes import utf8_bytes

TRIGRAM_BITS = 18
ROUNDS = 8
#: Bytes worked on at a time when texts are scored.
SLICE = 1 << 20
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass
class LanguageModels:
    """Log likelihoods of trigrams, one column for each language."""

    languages: list[str]
    trigrams: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram that ends at each byte inside a word or just after it, where words begin among these, and the word that each text begins with."""
    data, offsets = utf8_bytes(texts)
    lengths = np.diff(offsets)
    shifted = offsets[:-1] + np.arange(1, len(lengths) + 1)  # a free byte before each text keeps words apart
    codes = np.zeros(len(data) + len(lengths) + 1, np.uint32)
    codes[np.arange(len(data)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)] = _LETTER[data]
    before = np.append(np.uint32(0), codes[:-1])
    wanted = np.flatnonzero((codes > 0) | (before > 0))
    two_before = np.append(np.zeros(2, np.uint32), codes[:-2])
    grams = (two_before << np.uint32(16) | before << np.uint32(8) | codes)[wanted] * np.uint32(2654435761) >> np.uint32(32 - TRIGRAM_BITS)
    begins = np.flatnonzero(before[wanted] == 0)
    return grams, begins, np.searchsorted(wanted[begins], np.append(shifted, len(codes)))


def learn_languages(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id", max_rows: int = 10_000) -> LanguageModels:
    """Count trigrams of at most ``max_rows`` labelled texts, taken by a hash of ``order_col``; rows without text or language teach nothing."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(order_col).alias("order")).where("text IS NOT NULL AND lang IS NOT NULL")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod("order", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    counts = map_batches(rows.select("text", "lang"), _count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((1 << TRIGRAM_BITS, len(languages)), 0.05)
    for i, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        table[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return LanguageModels(languages, np.log(table / table.sum(axis=0, keepdims=True)).astype(np.float32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        for name in batch["lang"].unique().to_pylist():
            n = np.bincount(_trigrams(batch.filter(pa.array([x == name for x in batch["lang"].to_pylist()]))["text"])[0])
            gram = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram), pa.string()), pa.array(gram, pa.int32()), pa.array(n[gram], pa.int64())], ["lang", "gram", "n"])


def mixtures(models: LanguageModels, texts: pa.Array, penalty: float) -> np.ndarray:
    """Shares of the languages in each text; those outside the chosen set are 0, and a text without words has none."""
    grams, begins, first = _trigrams(texts)
    shares = np.zeros((len(texts), len(models.languages)))
    filled = np.flatnonzero(np.diff(first))
    if not len(filled) or not len(models.languages):
        return shares
    fit = np.add.reduceat(models.trigrams[grams], begins, axis=0)
    fit = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -12))  # one odd word never rules a language out
    starts, n_words = first[filled], np.diff(first)[filled]
    share = np.full((len(filled), fit.shape[1]), 1 / fit.shape[1])
    for _ in range(ROUNDS):
        part = fit * np.repeat(share, n_words, axis=0)
        share = np.add.reduceat(part / part.sum(axis=1, keepdims=True), starts, axis=0) / n_words[:, None]
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best, chosen = np.full(len(filled), -np.inf), share
    for size in range(1, fit.shape[1] + 1):
        some = np.where(rank < size, np.maximum(share, 1e-9), 0)
        some /= some.sum(axis=1, keepdims=True)
        gain = np.add.reduceat(np.log((fit * np.repeat(some, n_words, axis=0)).sum(axis=1)), starts) - penalty * size * np.log(n_words + 1)
        better = gain > best
        best, chosen = np.where(better, gain, best), np.where(better[:, None], some, chosen)
    shares[filled] = chosen
    return shares


def identify_languages(docs: DataFrame, models: LanguageModels, *, id_col: str = "doc_id", text_col: str = "text", penalty: float = 2.0) -> DataFrame:
    """Columns ``doc_id``, ``lang_pred``, ``score``, ``languages``, one row for each row of ``docs``.

    ``lang_pred`` has the largest share, ``score`` is that share and
    ``languages`` maps all chosen languages to theirs. Null texts and texts
    without a letter are ``und`` with a score of 0.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in slices(batches, "text", SLICE):
            share = mixtures(shared.value, batch["text"], penalty)
            for i in np.flatnonzero(share.any(axis=1)):
                text = batch["text"][int(i)]
                if share[i].any() and not _has_letter(text.as_py()):
                    share[i] = 0
            top = np.where(share.any(axis=1), share.argmax(axis=1) if share.shape[1] else 0, len(names) - 1)
            mix = [[(str(n), float(v)) for n, v in zip(names, row, strict=False) if v > 0] for row in share]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[top], pa.string()), pa.array(share.max(axis=1, initial=0)), pa.array(mix, pa.map_(pa.string(), pa.float64()))],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>")


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)
