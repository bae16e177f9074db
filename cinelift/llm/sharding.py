"""Balanced shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a hash ring, and a row belongs to the first point clockwise of its
key. A shard takes rows up to its bound; the rest walk on to the next shard clockwise that has
room. A shard that joins takes rows mostly into itself, as on any hash ring.

The walk is worked out on counts per arc between two points: `shards * points` numbers, however
many rows there are. Rows then find their shard by their rank within the arc. Ranks are counted in
cells, small parts of an arc, and a cell adds the counts of those before it. The rows of one key
are spread over several cells, so neither a long arc nor a very frequent key burdens one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

SHARDS = 24
POINTS = 64
#: Equal sectors of the ring; points lie on sector ends.
SECTORS = 1 << 16
#: Cells of a sector; a row's content decides between them.
LANES = 32


def ring(spark: SparkSession, shards: int, points: int = POINTS) -> DataFrame:
    """(arc, first, last, route): arcs in ring order with their first and last sector, and all
    shards in the order in which they follow clockwise. Arc 0 also closes the ring. An arc whose
    end is shared with the one before it is empty (first > last)."""
    spots = spark.range(shards * points).select(
        F.pmod(F.xxhash64(F.lit("ring point"), "id"), F.lit(SECTORS)).alias("last"),
        F.floor(F.col("id") / points).cast("int").alias("shard"),  # whatever the number of shards
    )
    turn = spots.agg(F.sort_array(F.collect_list(F.struct("last", "shard"))).alias("all"))
    return turn.select("all", F.posexplode("all").alias("arc", "at")).select(
        "arc",
        F.expr("IF(arc = 0, 0L, all[arc - 1].last + 1)").alias("first"),
        "at.last",
        F.array_distinct(F.expr("slice(concat(all, all), arc + 1, size(all)).shard")).alias("route"),
    )


def _sector_arcs(arcs: DataFrame) -> DataFrame:
    """(sector, arc) for each of the SECTORS sectors."""
    own = arcs.where("first <= last").select(F.expr("explode(sequence(first, last))").alias("sector"), "arc")
    rest = arcs.agg(F.max("last").alias("end")).where(F.col("end") < SECTORS - 1)
    return own.union(
        rest.select(F.explode(F.sequence(F.col("end") + 1, F.lit(SECTORS - 1).cast("bigint"))), F.lit(0))
    )


def _walk(loads: DataFrame, total: int, shards: int, slack: float) -> DataFrame:
    """(arc, shard, rank_from, rank_to, slot_from): which ranks of each arc go to which shard.

    One fold over the arcs in ring order; `free` holds the room left in each shard.
    """
    most = total + int(total * slack)
    room = F.array(*(F.lit(most // shards + (s < most % shards)).cast("bigint") for s in range(shards)))
    whole = loads.agg(F.sort_array(F.collect_list(F.struct("arc", "n", "route"))).alias("arcs"), room.alias("room"))
    return whole.select(
        F.explode(
            F.expr("""
            aggregate(arcs,
              named_struct('free', room, 'out', cast(array() AS
                array<struct<arc:int,shard:int,rank_from:bigint,rank_to:bigint,free:bigint>>)),
              (ring, a) -> """ + _STEP + ")")["out"]
        ).alias("part")
    ).select("part.*", (room[F.col("part.shard")] - F.col("part.free")).alias("slot_from")).drop("free")


#: One arc's walk: visit the shards of its route, taking what fits, until no rows are left.
_STEP = """
  aggregate(a.route,
    named_struct('free', ring.free, 'out', ring.out, 'done', 0L),
    (w, s) -> IF(w.done = a.n OR w.free[s] = 0, w, named_struct(
      'free', transform(w.free, (f, i) -> IF(i = s, f - least(f, a.n - w.done), f)),
      'out', w.out || array(named_struct('arc', a.arc, 'shard', s, 'rank_from', w.done,
                                         'rank_to', w.done + least(w.free[s], a.n - w.done),
                                         'free', w.free[s])),
      'done', w.done + least(w.free[s], a.n - w.done))),
    w -> named_struct('free', w.free, 'out', w.out))
"""


def assign_shards(
    rows: DataFrame, key: str = "doc_id", shards: int = SHARDS, points: int = POINTS, slack: float = 0.0
) -> DataFrame:
    """rows with `shard` (0 to shards - 1) and `slot` (gapless from 0 within a shard).

    slack: room that a shard has beyond its equal part. With 0, row counts differ by one at most;
    more slack moves fewer rows when a shard joins.

    Equal rows are counted before the shuffle and written out again after it, so a row repeated
    very often is no burden. A null key has a place on the ring like any other. An empty table
    gives an empty result. Columns named shard or slot are replaced.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot"))).alias("row")
    place = F.xxhash64(F.lit("ring key"), F.col(f"`{key}`")).alias("place")
    arcs = ring(rows.sparkSession, shards, points)
    sectors = F.broadcast(_sector_arcs(arcs))  # SECTORS rows
    placed = rows.select(row, place).withColumns(
        {"sector": F.pmod("place", F.lit(SECTORS)), "lane": F.pmod(F.xxhash64("row"), F.lit(LANES))}
    )
    cells = cut_lineage(placed.groupBy("sector", "lane").agg(F.count("*").alias("n"))).join(sectors, "sector")
    loads = cells.groupBy("arc").agg(F.sum("n").alias("n"))
    total = loads.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    parts = _walk(loads.join(arcs, "arc"), total, shards, slack).groupBy("arc").agg(
        F.collect_list(F.struct("shard", "rank_from", "rank_to", "slot_from")).alias("parts")
    )
    ahead = W.partitionBy("arc").orderBy("sector", "lane").rowsBetween(W.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0))).join(parts, "arc")
    counted = placed.groupBy("sector", "lane", "place", "row").agg(F.count("*").alias("copies"))
    order = W.partitionBy("sector", "lane").orderBy("place", "row").rowsBetween(W.unboundedPreceding, 0)
    # A row's copies have the ranks from upto - copies to upto - 1 within the arc.
    ranked = (
        counted.withColumn("within", F.sum("copies").over(order))
        .join(cells.select("sector", "lane", "before", "parts"), ["sector", "lane"])
        .withColumn("upto", F.col("before") + F.col("within"))
    )
    each = ranked.select("row", "parts", F.expr("explode(sequence(upto - copies, upto - 1))").alias("rank"))
    part = F.filter("parts", lambda p: (p.rank_from <= F.col("rank")) & (F.col("rank") < p.rank_to))[0]
    return each.select("row", "rank", part.alias("part")).select(
        "row.*", "part.shard", (F.col("part.slot_from") + F.col("rank") - F.col("part.rank_from")).alias("slot")
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in 24 shards whose row counts differ by one at most."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
