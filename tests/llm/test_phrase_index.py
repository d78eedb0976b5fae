"""Benchmark passages in documents against a search that tries every place."""

import random
import re

from lakeforge.llm.phrase_index import build_index, contamination, find_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(doc, items, size=10):
    w, hit, found = words(doc), set(), set()
    for i, text in items:
        t = words(text)
        for a in range(max(1, len(t) - size + 1) if t else 0):
            part = t[a:a + size]
            for at in range(len(w) - len(part) + 1):
                if w[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(i))
    return len(w), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["the", "of", "été", "Ab", "b2", "c", "d-e", "rare%d" % rng.randrange(30)]) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30]))) for i in range(25)] + [(90, None), (91, ""), (92, "?!"), (93, items_twice := text(14)), (94, items_twice)]
    docs = []
    for i in range(80):
        a, b = rng.choice(items)[1] or "", rng.choice(items)[1] or ""
        docs.append((i, f"{text(rng.randrange(40))} {a.upper()}, {' '.join(words(b)[:rng.randrange(1, 14)])} {text(5)}"))
    docs += [(100, None), (101, ""), (102, items[3][1]), (103, (items[4][1] + " ") * 300)]
    result = contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in result.collect()}
    assert got == {i: brute_force(t, items) for i, t in docs}


def test_proximity_allows_moved_words(spark):
    docs = spark.createDataFrame([(1, "x one two three extra four five six"), (2, "one two three four five six"), (3, "six five four")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "one two three four five six")], "item_id string, text string")
    spans = find_passages(build_index(docs), items, window=6, slack=1)
    assert sorted((r.item_id, r.exact, r.stop - r.start) for r in spans.collect()) == [("a", False, 6), ("a", True, 6)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [(r.n_words, r.n_hit) for r in contamination(docs, items.limit(0)).collect()] == [(3, 0)]
