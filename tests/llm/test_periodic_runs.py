"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np
import pytest

from lakeforge.llm.periodic_runs import RunFinder, find_runs, run_digests


def brute_force(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.add((start, i - start, q))
                start = i - q + 1
    smallest = lambda a, n, q: not any(all(words[i] == words[i + p] for i in range(a, a + n - p)) for p in range(1, q))
    return sorted((a, n, q) for a, n, q in found if smallest(a, n, q))


def cut(words, runs):
    return [w for i, w in enumerate(words) if not any(a + q <= i < a + n for a, n, q in runs)]


def made_up_texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(rng.randrange(1, 6)):
            block = [rng.choice("aAbcé") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21]))]
            words += (block * rng.randrange(1, 8))[:rng.randrange(1, 90)] + [rng.choice("abcdefgh") for _ in range(rng.randrange(4))]
        yield words


def test_runs_and_cut_texts_equal_brute_force(spark):
    texts = list(made_up_texts(3, 120))
    rng = random.Random(4)
    thue_morse = [str(bin(i).count("1") % 2) for i in range(1 << 12)]  # without any run, though its halves have much in common
    docs = [(i, "".join(w + rng.choice([" ", "\n", " \t ", "  "]) for w in words)) for i, words in enumerate(texts)]
    odd = [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, " ".join(thue_morse)), (905, "x " * 30_000), (905, "x " * 30_000)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string").selectExpr("*", "'clash' AS runs", "1 AS n_words")
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in find_runs(df).collect()]
    want = [(i, len(w), runs := brute_force(w), " ".join(cut(w, runs))) for i, w in enumerate(texts)]
    assert got == [*want, (900, 0, [], ""), (901, 0, [], ""), (902, 0, [], ""), (903, 1, [], "one"), (904, 4096, [], " ".join(thue_morse)),
                   *[(905, 30_000, [(0, 30_000, 1)], "x")] * 2]
    assert find_runs(df.limit(0)).count() == 0


@pytest.mark.parametrize("pieces", [[1], [3, 1, 7, 20], [64]])
def test_runs_are_known_after_each_piece(pieces):
    for words in made_up_texts(7, 25):
        codes, finder, at = np.array([hash(w) & 0xFFFF for w in words], np.uint64), RunFinder(), 0
        while at < len(words):
            size = pieces[at % len(pieces)]
            finder.append(codes[at:at + size])
            at = min(at + size, len(words))
            assert list(zip(*(x.tolist() for x in finder.runs()), strict=True)) == brute_force(words[:at])


def test_digests(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.createDataFrame([(1, "go a b a b a b a b a, c c c c c c"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in run_digests(docs).collect()] == [
        (1, 2, 1, 8, 2, 4000, sha("1,8,2\n10,6,1\n"), sha("go a b a, c")), (2, 0, None, None, None, None, sha(""), sha(""))]
