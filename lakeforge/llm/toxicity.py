"""Score texts for toxicity with a weighted lexicon of words and word beginnings.

Texts are folded first: lower case, look-alike letters of other alphabets to
Latin, digits to the letters they stand for. The lexicon is learned from
labelled texts: word beginnings and whole words that make up a far larger share
of the words of toxic texts, weighted by log odds. Shares count repeats, so a
beginning that clean texts hit by chance still counts if toxic texts keep using it. Whole words that begin like an entry but are
common in clean texts are exceptions. One Aho-Corasick automaton finds all
entries in a pass over the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.tasks import map_batches, slices, stored

#: Cyrillic, Greek and full-width letters that look like Latin ones, and digits used as letters.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһοαενικρτυ013457", "aeopcyxijsdhoaevikptuoieast") | {0xFF41 + i: 97 + i for i in range(26)}
STEM_LENGTHS = range(4, 10)
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    return text.lower().translate(LOOK_ALIKES)


@dataclass
class Lexicon:
    """Weights of entries, exceptions, and how a text's weight becomes a probability. An entry that ends in a space is a whole word."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        machine = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            machine.add_word(entry.rstrip(), (len(entry.rstrip()), entry.endswith(" "), weight))
        machine.make_automaton()
        return machine if len(machine) else None

    def measures(self, text: str, machine: ahocorasick.Automaton | None) -> tuple[float, float]:
        """The weight found, and the weight per 100 characters, both on a log scale. A word counts once, by its heaviest entry."""
        text, words = fold(text), {}
        for end, (length, whole, weight) in machine.iter(text) if machine else ():
            start = end - length + 1
            if start and text[start - 1].isalpha() or whole and text[end + 1:end + 2].isalpha():
                continue
            if weight > words.get(start, 0) and _WORD.match(text, start)[0] not in self.exceptions:
                words[start] = weight
        total = sum(words.values())
        return math.log1p(total), math.log1p(100 * total / (len(text) + 20))

    def score(self, measures: np.ndarray) -> np.ndarray:
        base, *slopes = self.scale
        return 1 / (1 + np.exp(-(base + measures @ np.array(slopes))))


def learn_lexicon(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic", order_col: str = "doc_id",
                  max_rows: int = 20_000, least_odds: float = 3.0) -> Lexicon:
    """Learn from at most ``max_rows`` labelled texts, taken by a hash of ``order_col``.

    Rows without text or label teach nothing. If one of the two labels is
    missing, the lexicon is empty and every score is the same.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"), F.xxhash64(order_col).alias("order"))
    rows = rows.where("text IS NOT NULL AND toxic IS NOT NULL")
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod("order", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    rows = rows.select("text", "toxic")
    n = rows.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not n.toxic or not n.clean:
        return Lexicon({})
    counts = stored(map_batches(rows, _entry_counts, "entry string, texts long, toxic long, clean long").groupBy("entry").agg(
        *(F.sum(c).alias(c) for c in ("texts", "toxic", "clean"))), "entries")
    words = counts.where("entry = ''").first()
    odds = F.log((F.col("toxic") + 0.5) / (words.toxic + 1)) - F.log((F.col("clean") + 0.5) / (words.clean + 1))
    heavy = {r.entry: r for r in counts.withColumn("odds", odds).where((odds >= least_odds) & (F.col("texts") >= max(5, n.toxic // 25))).collect()}
    weights = {e: r.odds for e, r in heavy.items() if e and not any(e[:k] in heavy and heavy[e[:k]].odds >= r.odds - 2 for k in STEM_LENGTHS if k < len(e))}
    stems = [e for e in weights if not e.endswith(" ")]
    clean_words = counts.where(F.col("entry").endswith(" ") & (F.col("clean") >= 3) & (odds < 0) & F.array_contains(
        F.lit(stems) if stems else F.array().cast("array<string>"), F.substring("entry", 1, STEM_LENGTHS[0])))
    lexicon = Lexicon(weights, {r.entry.rstrip() for r in clean_words.collect()})
    seen = map_batches(rows, _measures(lexicon), "a double, b double, toxic int").collect()
    lexicon.scale = _logistic(np.array([(r.a, r.b) for r in seen]), np.array([r.toxic for r in seen]))
    return lexicon


def _entry_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic texts hold an entry, and how often it occurs in toxic and in clean texts; the empty entry counts all words.

    A word that one text repeats adds one for each doubling, so a text that
    says a word a thousand times does not decide its weight.
    """
    for batch in slices(batches, "text"):
        texts, occurrences = Counter(), (Counter({"": 0}), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            own = Counter()
            for word, n in Counter(_WORD.findall(fold(text))).items():
                for entry in ("", *(word[:k] for k in STEM_LENGTHS if len(word) > k), *([word + " "] if len(word) >= 3 else [])):
                    own[entry] += n.bit_length()
            occurrences[bool(toxic)].update(own)
            texts.update(own.keys() if toxic else ())
        entries = list(occurrences[0].keys() | occurrences[1].keys())
        yield pa.RecordBatch.from_pydict({"entry": pa.array(entries, pa.string())} | {
            name: pa.array([found[e] for e in entries], pa.int64()) for name, found in (("texts", texts), ("toxic", occurrences[1]), ("clean", occurrences[0]))})


def _measures(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in slices(batches, "text"):
            found = np.array([lexicon.measures(t, machine) for t in batch["text"].to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch["toxic"]], ["a", "b", "toxic"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a slightly damped logistic regression with both labels counting alike, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - y)) + 0.1 * w
        w -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(float(v) for v in w)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5), one row for each row of ``docs``; a null text scores like an empty one."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in slices(batches, "text"):
            score = lexicon.score(np.array([lexicon.measures(t or "", machine) for t in batch["text"].to_pylist()]).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, predicted int")
