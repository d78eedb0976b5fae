"""Find credentials in texts and tell copied examples from live ones by who holds them.

Patterns find candidates. Each distinct value is then counted over the whole
corpus: a value that several owners hold was copied from documentation, one that
a single owner holds is probably in use, in however many places. Such a value is
looked up among all words that mix letters and digits, which finds the places where
it stands without a keyword, and it is masked wherever it stands.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import lakeforge
from lakeforge.llm.tasks import broadcast_if_small, map_batches, slices, stored
from lakeforge.plans.workspace import ship_package

#: Kinds in the order in which spans that begin together are listed; the group that holds the value; its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
_KEYWORD = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)

_WORD = re.compile("[A-Za-z0-9]")
#: A word of the characters of a value with at least one digit.
_DIGIT_WORD = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z+/_.=-]*+[0-9][A-Za-z0-9+/_.=-]*+")
#: The kind of a span that only the lookup of live values finds.
COPY = "copy"

_SPANS = "array<struct<kind:string,start:int,stop:int,value_start:int,value:string,random:boolean>>"
_WORDS = "array<struct<start:int,stop:int,value:string>>"


def find_secrets(text: str) -> list[tuple[str, int, int, int, str]]:
    """Kind, start, end, start of the value and value of each candidate, by start and then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "access" and "AKIA" not in text or kind == "assign" and not _KEYWORD.search(text):
            continue
        found += [(m.start(), order, kind, m.end(), m.start(group), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end, at, value) for start, _, kind, end, at, value in sorted(found)]


def _core(value: str) -> str:
    """The value without punctuation around it, such as the full stop of its sentence."""
    return value.strip("+/_.=-") or value


def mixed_words(text: str, spans: list[tuple[str, int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Start, end and text of the words outside ``spans`` that could be a value: letters and digits, six characters or more."""
    found, covered, at = [], sorted((start, stop) for _, start, stop, *_ in spans), 0
    for m in _DIGIT_WORD.finditer(text):
        word = _core(m[0])
        if len(word) < 6 or not re.search("[A-Za-z]", word):
            continue
        start = m.start() + m[0].index(word)
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at == len(covered) or covered[at][0] >= start + len(word):
            found.append((start, start + len(word), word))
    return found


def _digest(value: str) -> str:
    return hashlib.sha256(_core(value).encode()).hexdigest()


def looks_random(value: str) -> bool:
    """Long, with letters and digits, and not one character over and over."""
    return len(value) >= 16 and bool(re.search("[0-9]", value)) and bool(re.search("[A-Za-z]", value)) and len(set(value)) >= 8


def scan(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
         repository_col: str | None = None, copied_by: int = 3, copied_into: int = 10) -> DataFrame:
    """Columns ``row_id``, ``doc_id``, ``secrets``, one row for each row of ``docs``.

    ``secrets`` lists ``kind``, ``start``, ``stop`` (code points, end exclusive),
    ``value_start``, ``n_owners``, ``n_repositories`` and ``verdict``:
    ``example`` for a value that at least ``copied_by`` owners hold, or two owners
    in ``copied_into`` repositories; ``live`` for any other that follows a keyword,
    is an access key or looks random, else ``weak``. Spans of kind ``copy`` are words
    equal to a live value that no pattern found. Values are only kept as SHA-256. Without ``repository_col`` each document is a repository. Null texts
    hold nothing; null owners together count as one.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col or id_col).cast("string"), F.lit("")).alias("repository"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(map_batches(rows, _scan, f"row_id long, doc_id {kind}, owner string, repository string, spans {_SPANS}, words {_WORDS}"), "secrets")
    each = found.select("row_id", "owner", "repository", F.posexplode("spans").alias("at", "span"))
    holders = each.select(F.col("span.value").alias("value"), "owner", "repository").groupBy("value").agg(
        F.count_distinct("owner").alias("n_owners"), F.count_distinct("repository").alias("n_repositories"))
    verdict = F.when((F.col("n_owners") >= copied_by) | ((F.col("n_owners") > 1) & (F.col("n_repositories") >= copied_into)), "example").when(
        F.col("span.random") | F.col("span.kind").isin("assign", "access"), "live").otherwise("weak")
    judged = stored(each.withColumn("value", F.col("span.value")).join(holders, "value").select(
        "row_id", "span.start", "at", "span.kind", "span.stop", "span.value_start", "value", "n_owners", "n_repositories", verdict.alias("verdict")), "judged")
    live = stored(judged.where("verdict = 'live'").select("value", "n_owners", "n_repositories", "verdict").distinct(), "live")
    copies = found.select("row_id", F.explode("words").alias("word")).select("row_id", "word.*").join(broadcast_if_small(live, 200_000), "value")
    places = judged.unionByName(copies.withColumns({"at": F.lit(-1), "kind": F.lit(COPY), "value_start": F.col("start")}))
    judged = places.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct(*(c for c in judged.columns if c != "row_id")))).alias("secrets"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.select("row_id", "doc_id").join(judged, "row_id", "left").select("row_id", "doc_id", F.coalesce("secrets", none).alias("secrets"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 33
    for batch in slices(batches, "text"):
        spans, words = [], []
        for text in batch["text"].to_pylist():
            found = find_secrets(text or "")
            spans.append([{"kind": kind, "start": start, "stop": stop, "value_start": at, "value": _digest(value), "random": looks_random(value)}
                          for kind, start, stop, at, value in found])
            words.append([{"start": start, "stop": stop, "value": _digest(word)} for start, stop, word in mixed_words(text or "", found)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("value_start", pa.int32()), ("value", pa.string()), ("random", pa.bool_())])
        word = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("value", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(row, row + len(batch)), pa.int64()), batch["doc_id"], batch["owner"], batch["repository"], pa.array(spans, pa.list_(kind)), pa.array(words, pa.list_(word))],
            ["row_id", "doc_id", "owner", "repository", "spans", "words"],
        )
        row += len(batch)


def span_list(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def mask_live(docs: DataFrame, secrets: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", mark: str = "<secret>") -> DataFrame:
    """``docs`` with every live credential of the ``scan`` result replaced by ``mark``; all else stays.

    A value is replaced wherever it stands, in any document. One that does not
    look random must stand as a word of its own, and a plain word or number must
    follow a keyword, as elsewhere it is ordinary text.
    """
    live = F.filter("secrets", lambda s: (s["verdict"] == "live") & (s["kind"] != COPY))
    found = secrets.where(F.size(live) > 0).select(F.col("doc_id").alias("secret_id"), F.explode(live).alias("secret"))
    found = stored(found.groupBy("secret_id").agg(F.collect_set("secret.value").alias("secret_values")), "live")
    ship_package(docs.sparkSession, lakeforge)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = zip(batch["text"].to_pylist(), batch["digests"].to_pylist(), strict=True)
            yield pa.RecordBatch.from_pydict({"value": pa.array([_core(v) for t, digests in found for *_, v in find_secrets(t or "") if _digest(v) in digests], pa.string())})

    holders = docs.join(broadcast_if_small(found, 200_000), docs[id_col].eqNullSafe(found["secret_id"]))
    values = [r["value"] for r in map_batches(holders.select(docs[text_col].alias("text"), F.col("secret_values").alias("digests")), held, "value string").distinct().collect()]
    if not values:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(_automaton(values))

    @F.udf("string", useArrow=True)
    def masked(text):
        return text and _mask(text, shared.value, mark)

    return docs.select(*(masked(c).alias(c) if c == text_col else docs[c] for c in docs.columns))


def _automaton(values: list[str]) -> ahocorasick.Automaton:
    """Finds the values; each comes with its length, whether it looks random and whether it is a plain word or number."""
    found = ahocorasick.Automaton()
    for value in values:
        found.add_word(value, (len(value), looks_random(value), not (re.search("[0-9]", value) and re.search("[A-Za-z]", value))))
    found.make_automaton()
    return found


def _mask(text: str, values: ahocorasick.Automaton, mark: str) -> str:
    spans, assigned = [], None
    for last, (length, random, plain) in values.iter(text):
        start, end = last + 1 - length, last + 1
        if not random and (_WORD.match(text, end) or start and _WORD.match(text, start - 1)):
            continue
        if plain:
            if assigned is None:
                assigned = {at + value.index(_core(value)) for *_, at, value in find_secrets(text)}
            if start not in assigned:
                continue
        spans.append((start, end))
    out, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])
