"""Deal documents to shards on a consistent-hash ring whose loads are bounded.

Every shard owns many virtual nodes on a ring of cells. A document belongs to
the first node clockwise of its hash. Each node has room for its part of the
shard's even load; documents beyond that go on clockwise to the next nodes
with free room. Shard sizes differ by one row at most, and most documents stay
at their own node when a shard is added.

Everything runs as DataFrame operations. Only row counts per virtual node are
brought together, whose number depends on the shards and not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeforge.llm.tasks import stored

#: Cells of the ring; with the virtual nodes this bounds every table that is broadcast.
CELLS = 1 << 16


def assign_shards(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shards: int = 40, virtual_nodes: int = 64) -> DataFrame:
    """Columns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, one row for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` counts from 0 inside
    the shard without gaps. The place on the ring follows from id and text, so
    rows that repeat an id spread out. A null text has no bytes and the
    checksum 0; rows equal in id and text are counted before they move.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
        .withColumn("place", F.xxhash64("doc_id", "text_crc32", "size"))
    )
    ring = _ring(docs.sparkSession, shards, virtual_nodes)
    cell = F.pmod("place", F.lit(CELLS))
    rows = stored(rows.withColumn("cell", cell).join(F.broadcast(ring.select("cell", "node")), "cell").drop("cell"), "rows")
    pieces = stored(_pieces(ring, rows, shards), "pieces")
    earlier = Window.partitionBy("node").orderBy("place", "doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("first", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    ranked = ranked.withColumn("rank", F.explode(F.expr("sequence(first, first + copies - 1)")))
    return ranked.join(F.broadcast(pieces), "node").where("rank >= low AND rank < high").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot_low") + F.col("rank") - F.col("low")).alias("slot")
    )


def _ring(spark, shards: int, virtual_nodes: int) -> DataFrame:
    """Columns ``cell``, ``node``, ``shard``: for each cell the first virtual node clockwise, named by its own cell."""
    nodes = (
        spark.range(shards * virtual_nodes)
        .select(F.expr(f"CAST(id DIV {virtual_nodes} AS int)").alias("shard"), (F.col("id") % virtual_nodes).alias("copy"))
        .groupBy(F.pmod(F.xxhash64("shard", "copy"), F.lit(CELLS)).alias("cell")).agg(F.min("shard").alias("shard"))
        .select("cell", F.struct(F.col("cell").alias("node"), "shard").alias("owner"))
    )
    ahead = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    owner = F.coalesce(F.last("owner", True).over(ahead), F.first("owner", True).over(whole))
    cells = spark.range(CELLS).withColumnRenamed("id", "cell").join(nodes, "cell", "left").select("cell", owner.alias("owner"))
    return stored(cells.select("cell", "owner.node", "owner.shard"), "ring")


def _pieces(ring: DataFrame, rows: DataFrame, shards: int) -> DataFrame:
    """Where the documents of each node go: ranks ``low`` to ``high`` of ``node`` take the slots of ``shard`` from ``slot_low``."""
    up_to = Window.orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    of_shard = Window.partitionBy("shard").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    loads = (
        ring.groupBy("node", "shard").agg(F.count("*").alias("cells"))
        .join(rows.groupBy("node").agg(F.sum("copies").alias("n")), "node", "left").fillna(0, ["n"])
        .withColumn("total", F.sum("n").over(everything))
        .withColumn("even", F.expr(f"total DIV {shards} + IF(shard < total % {shards}, 1, 0)"))
        .withColumn("cells_to", F.sum("cells").over(of_shard))
        .withColumn("shard_cells", F.sum("cells").over(Window.partitionBy("shard")))
        .withColumn("room", F.expr("even * cells_to DIV shard_cells - even * (cells_to - cells) DIV shard_cells"))
        .withColumn("home", F.least("n", "room"))
        .withColumn("over", F.col("n") - F.col("home")).withColumn("free", F.col("room") - F.col("home"))
        .withColumn("over_to", F.sum("over").over(up_to)).withColumn("free_to", F.sum("free").over(up_to))
        .withColumn("moving", F.sum("over").over(everything))
        .withColumn("from_behind", F.max(F.col("free_to") - F.col("over_to")).over(everything))
    )
    at_home = loads.where("home > 0").select("node", F.lit(0).cast("long").alias("low"), F.col("home").alias("high"), "shard")
    # Waiting documents and free places, both counted clockwise; the first places go to those that come round from the ring's end.
    start = "(over_to - over + from_behind) % nullif(moving, 0)"
    waiting = loads.where("over > 0").selectExpr(
        "node", f"inline(filter(array(struct({start} AS at, home AS rank, least(over, moving - {start}) AS len), "
        f"struct(0L AS at, home + moving - {start} AS rank, over - (moving - {start}) AS len)), x -> x.len > 0))"
    )
    cuts = (
        waiting.select("at", F.struct("at", "node", "rank").alias("who"), F.lit(None).cast("struct<at:bigint,shard:int>").alias("where"))
        .unionByName(loads.where("free > 0").selectExpr(
            "free_to - free AS at", "CAST(NULL AS struct<at:bigint,node:bigint,rank:bigint>) AS who", "struct(free_to - free AS at, shard) AS where"))
        .groupBy("at").agg(F.max("who").alias("who"), F.max("where").alias("where"))
    )
    along = Window.orderBy("at")
    moved = cuts.select(
        "at", F.last("who", True).over(along).alias("who"), F.last("where", True).over(along).alias("where"), F.lead("at").over(along).alias("next")
    ).crossJoin(F.broadcast(loads.agg(F.max("moving").alias("moving")))).selectExpr(
        "who.node", "who.rank + at - who.at AS low", "who.rank + coalesce(next, moving) - who.at AS high", "where.shard"
    )
    pieces = at_home.unionByName(moved)
    before = Window.partitionBy("shard").orderBy("node", "low").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("slot_low", F.coalesce(F.sum(F.col("high") - F.col("low")).over(before), F.lit(0)))
