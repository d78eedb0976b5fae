"""The trie of made-up conversations against one built from Python dictionaries."""

import hashlib
import random

import numpy as np
import pytest

from lakeforge.llm.prefix_trie import RangeMinima, prefix_trie, trie_digests


def brute_force(talks):
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:len(p)] == p] for p in members}

    def subtree(p):
        below = [subtree(q) for q in children[p]]
        own = (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    rows = set()
    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(p))
        rows.add((min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(children[p]), *subtree(p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_talks(seed, n):
    rng = random.Random(seed)
    talks = {}
    for c in range(n):
        base = rng.choice(list(talks.values())) if talks and rng.random() < 0.7 else []
        talks[c * 3 % 1000 + c // 1000 * 1000] = base[:rng.randrange(len(base) + 1)] + [
            (rng.choice(["user", "assistant", ""]), rng.choice(["hi", "", "é", "why so?"])) for _ in range(rng.randrange(4))]
    for c in range(5000, 5000 + n // 3):  # a third are copies
        talks[c] = [("user", "hello"), ("assistant", "hello to you")]
    return talks


@pytest.mark.parametrize("batch", ["10000", "7", "1"])
def test_nodes_equal_brute_force(spark, batch):
    talks = made_up_talks(int(batch), 300)
    df = spark.createDataFrame(list(talks.items()), "conv_id long, turns array<struct<role:string,text:string>>")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)  # blocks of so many conversations, over several tasks
    try:
        rows = [tuple(r) for r in trie_digests(df.repartition(5)).collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(talks)


def test_odd_rows(spark):
    schema = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
    rows = [(None, [("user", "x")], "a"), (4, None, "a"), (5, [], "b"), (6, [(None, None)], None), (7, [("", "")], None), (7, [("", "")], None)]
    got = {tuple(r) for r in trie_digests(spark.createDataFrame(rows, schema)).collect()}
    assert got == brute_force({4: [], 5: [], 6: [("", "")], 7: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], schema)).nodes.count() == 0
    assert {tuple(r) for r in trie_digests(spark.createDataFrame(rows[1:3], schema)).collect()} == brute_force({4: [], 5: []})


def test_range_minima():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 17, 64):
        values = rng.integers(0, 5, n)
        table = RangeMinima(values)
        for i in range(n):
            assert all(table.least(np.array([i]), np.array([j]))[0] == min(values[i:j]) for j in range(i + 1, n + 1))
            for bound in range(6):
                begin, end = i, i + 1
                while end < n and values[end] >= bound:
                    end += 1
                while begin > 0 and values[begin] >= bound:
                    begin -= 1
                assert [int(x[0]) for x in table.extent(np.array([i]), np.array([bound]))] == [begin, end]
