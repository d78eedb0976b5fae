"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from lakeforge.llm.near_duplicates import near_duplicate_groups


def shingle_set(text, size=2):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size=2, percent=80):
    sets = {i: shingle_set(t, size) for i, t in docs}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def edited_copies(seed=3, bases=12, copies=14):
    """Made-up texts: each base and copies of it with ever more words replaced, so that links form chains."""
    rng = random.Random(seed)
    docs = []
    for _ in range(bases):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(copies):
            docs.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, len(words) // 14)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(400)}"
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_groups_equal_brute_force(spark):
    docs = edited_copies() + [(900, None), (901, ""), (902, "  \n"), (903, "One"), (904, "one"), (905, "ÉTÉ two"), (906, "été two"),
                              (907, "a b " * 5000), (908, "B A\tb a")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    for size in (2, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df, shingle_words=size).collect()}
        assert got == brute_force(docs, size)


def test_odd_rows(spark):
    rows = [(None, "same words here", 1), (4, "same words here", 2), (4, "same words here", 3), (None, "alone without id", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(df).collect()}
    assert got == {(None, None, True), (None, 4, False), (4, 4, True)}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
