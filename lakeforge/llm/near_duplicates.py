"""Group documents whose sets of word shingles are nearly equal.

Every text gets a MinHash signature by one-permutation hashing: its shingle
hashes fall into bins, each bin keeps its smallest hash, and an empty bin
borrows from a bin that a fixed random sequence leads to (optimal
densification). Signature values are joined in bands; texts that share a band
share a bucket. A bucket links each member to one centre only, so the number
of pairs grows with the members and not with their square. Every pair is then
confirmed on the full shingle sets.

A star can miss a link between two members that are both unlike the centre.
Buckets whose members are still in different components are therefore compared
in full: small ones pair by pair, large ones in blocks inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakeforge
from lakeforge.llm.components import connected_components
from lakeforge.llm.tasks import broadcast_if_small, map_batches, slices, stored
from lakeforge.llm.word_hashes import mix, white_space_words
from lakeforge.plans.workspace import ship_package

#: With 32 bands of 4 values, a pair at a similarity of 0.8 shares no bucket once in about 10 million.
BANDS, BAND_VALUES = 32, 4
BINS = BANDS * BAND_VALUES
#: Where an empty bin looks for a value: attempt by bin. The same in every task.
_BORROW = np.random.default_rng(20_240_229).integers(0, BINS, (4096, BINS))
_EDGES = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
_STEP = np.uint64(0x2545F4914F6CDD1D)
#: Buckets up to this size are compared pair by pair where a star is not enough; texts in a block of larger ones.
SMALL_BUCKET, BLOCK_TEXTS = 8, 2_000


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words count as one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mix(runs * _STEP + words[i:len(words) - size + 1 + i])
    return np.unique(runs)


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """One value for each bin from a sorted, non-empty set of hashes."""
    first = np.searchsorted(shingle_set, _EDGES)
    full = first < np.append(first[1:], len(shingle_set))
    values = shingle_set[np.minimum(first, len(shingle_set) - 1)]
    empty = np.flatnonzero(~full)
    for lender in _BORROW:
        if not len(empty):
            break
        found = full[lender[empty]]
        values[empty[found]] = shingle_set[first[lender[empty[found]]]]
        empty = empty[~found]
    return values


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 2, percent: int = 80) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, one row for each row of ``docs``.

    Two texts are linked if 100 * common >= ``percent`` * all of their distinct
    shingles; ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks the row that has it. Words are runs without white space,
    with A-Z in lower case. Null texts and texts without words have no
    shingles and stay alone. A row without an id is grouped by its text but
    never names a group; if the whole group has no ids, ``component_id`` is
    null and the rows are kept. Ids should be unique: rows that repeat one are
    judged each by its own text. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    marked = stored(
        map_batches(rows, _signatures(shingle_words), "doc_id long, n_shingles long, text_key binary, buckets array<long>"),
        "signatures",
    )
    classes = (
        marked.where("n_shingles > 0").groupBy("text_key")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")).where("node IS NOT NULL")
    )
    members = _shared_buckets(classes)
    nodes = stored(members.select("node").distinct(), "nodes")
    sets = stored(
        map_batches(rows.join(broadcast_if_small(nodes), rows.doc_id == nodes.node, "left_semi"), _sets(shingle_words),
                    "node long, shingles array<long>"),
        "shingles",
    )
    groups = _grow_groups(members, sets, percent)
    of_text = marked.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("node"))
    of_text = of_text.join(groups, "node", "left").select("text_key", F.coalesce("component", "node").alias("component"))
    found = marked.select("doc_id", "n_shingles", "text_key").join(of_text, "text_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = white_space_words()
        for batch in slices(batches, "text"):
            words, starts = split(batch["text"])
            sets = [shingles(words[a:b], size) for a, b in zip(starts[:-1], starts[1:], strict=True)]
            values = np.array([signature(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets], np.uint64)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for i in range(BAND_VALUES):
                bands = mix(bands * _STEP + values[:, i::BAND_VALUES])
            keys = [np.array([len(s), mix(s).sum(dtype=np.uint64), mix(s + _STEP).sum(dtype=np.uint64)], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()), _lists(bands)],
                ["doc_id", "n_shingles", "text_key", "buckets"],
            )
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = white_space_words()
        for batch in slices(batches, "text"):
            words, starts = split(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _lists([shingles(words[a:b], size) for a, b in zip(starts[:-1], starts[1:], strict=True)])],
                ["node", "shingles"],
            )
    return run


def _lists(rows) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(list(rows)).view(np.int64)))


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """Columns ``bucket``, ``node``, ``centre`` of buckets that hold more than one text."""
    buckets = classes.select("node", F.explode("buckets").alias("bucket"))
    place = F.struct(F.xxhash64("bucket", "node").alias("place"), "node")
    centres = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return stored(buckets.join(centres, "bucket").select("bucket", "node", F.col("first.node").alias("centre")), "buckets")


def _grow_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Columns ``node``, ``component``: stars first, then what stars can miss in small and in large buckets."""
    groups = stored(connected_components(_confirmed(members.where("node <> centre").select("node", "centre"), sets, percent)), "groups")
    few = stored(_open_buckets(members, groups, f"n BETWEEN 3 AND {SMALL_BUCKET}"), "open")
    other = few.select("bucket", F.col("node").alias("centre"), F.col("component").alias("its_component"))
    pairs = few.join(other, "bucket").where("node < centre AND component <> its_component").select("node", "centre")
    many = stored(_open_buckets(members, groups, f"n > {SMALL_BUCKET}"), "open")
    links = _confirmed(pairs, sets, percent).unionByName(_regional_links(many, sets, percent))
    if links.isEmpty():
        return groups
    return stored(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links)), "groups")


def _open_buckets(members: DataFrame, groups: DataFrame, size: str) -> DataFrame:
    """Members of the buckets of some ``size`` that hold several components."""
    placed = members.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    several = (
        placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where(f"{size} AND low <> high").select("bucket")
    )
    return placed.join(several, "bucket")


def _regional_links(many: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that meet in large buckets.

    Buckets with the same largest component make up a region. The region's
    texts outside that component are compared with all of the region, block by
    block inside tasks, and only links leave a task. This covers every pair of
    these buckets without writing the pairs down.
    """
    by_size = many.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = by_size.groupBy("bucket").agg(F.max(F.struct("n", "component")).getField("component").alias("region"))
    region = stored(many.join(largest, "bucket").select("region", "node", "component").distinct(), "regions")
    parts = region.groupBy("region").agg(
        F.expr(f"CAST(ceil(count(*) / {BLOCK_TEXTS}) AS int)").alias("rows"),
        F.expr(f"CAST(ceil(count_if(component <> region) / {BLOCK_TEXTS}) AS int)").alias("columns"),
    )
    full = region.join(parts, "region").join(sets, "node")
    place = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = ["region", "r", "c"]
    asked = full.withColumn("r", place("rows")).withColumn("c", every("columns")).select(*block, "node", "component", "shingles")
    asking = full.where("component <> region").withColumn("c", place("columns")).withColumn("r", every("rows")).select(
        *(F.col(name).alias(f"its_{name}") for name in (*block, "node", "component", "shingles")))

    def links(rows: pd.DataFrame, askers: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(askers):
            return pd.DataFrame({"a": [], "b": []})
        found = []
        sizes = rows["shingles"].map(len).to_numpy()
        words, codes = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
        starts, nodes, components = np.cumsum(sizes) - sizes, rows["node"].to_numpy(), rows["component"].to_numpy()
        for node, component, own in zip(askers["its_node"], askers["its_component"], askers["its_shingles"], strict=True):
            both = np.add.reduceat(np.isin(words, own, assume_unique=True)[codes], starts, dtype=np.int64)
            alike = np.flatnonzero((100 * both >= percent * (sizes + len(own) - both)) & (components != component))
            found += [(node, nodes[i]) for i in alike[np.unique(components[alike], return_index=True)[1]]]
        return pd.DataFrame(found, columns=["a", "b"])

    ship_package(sets.sparkSession, lakeforge)
    return stored(asked.groupBy(*block).cogroup(asking.groupBy("its_region", "its_r", "its_c")).applyInPandas(links, "a long, b long"), "links")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b``: the pairs whose full shingle sets are as similar as asked."""
    pairs = pairs.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    joined = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("both"))
    )
    return stored(joined.where(f"100 * both >= {percent} * (n_a + n_b - both)").select("a", "b"), "links")
