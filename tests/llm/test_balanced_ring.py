"""Laws of the ring: even shards, slots without gaps, few rows moved by a new shard."""

import zlib
from collections import Counter

from lakeforge.llm.balanced_ring import assign_shards


def check(df, docs, shards):
    rows = df.collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in docs)
    loads = Counter(r.shard for r in rows)
    counts = [loads[s] for s in range(shards)]
    assert sum(counts) == len(docs) and max(counts) - min(counts) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s in range(shards) for k in range(loads[s])}
    return {(r.doc_id, r.text_crc32): r.shard for r in rows}


def test_even_shards_and_limited_movement(spark):
    docs = [(i, f"text {i} é") for i in range(6000)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    before, after = (check(assign_shards(df, shards=n), docs, n) for n in (40, 41))
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(docs)


def test_odd_rows(spark):
    docs = [(None, None), (None, "a"), (1, "")] + [(7, "same")] * 500 + [(8, None)] * 3
    check(assign_shards(spark.createDataFrame(docs, "doc_id long, text string"), shards=7), docs, 7)
    few = [(1, "a"), (2, "b")]
    check(assign_shards(spark.createDataFrame(few, "doc_id long, text string"), shards=5), few, 5)
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
