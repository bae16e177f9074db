"""Counting how often the fans of many seeds like each other movie.

A join of fans and likes would write a row for each fan, seed and like, which grows with the square of
a user's likes. Here seeds are cut into blocks, and each block is one task's work. A user's likes are
sent once to each block that holds one of their seeds, as one array, and the task counts a few seeds at
a time. So no row is written for a like of a fan, only for a seed and one of its candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelift.operators.skew import PAIRS_PER_CELL
from cinelift.session import cut_lineage

#: Like rows in a task at most; with more of them users are cut into blocks as well. About 1 GB.
LIKES_PER_BLOCK = 1 << 25
#: Likes of fans counted at a time.
PAIRS_AT_ONCE = 1 << 22
COUNTED = pa.schema([(c, pa.int64()) for c in ("seed_id", "movie_id", "co", "n", "fans")])


def _count_co_likes(asked: pa.Table, counts: pa.Table, threshold: float) -> pa.Table:
    """(seed_id, movie_id, co, n, fans) with co / fans > threshold within one block."""
    if not asked.num_rows:
        return COUNTED.empty_table()
    length = pc.list_value_length(asked["movies"]).to_numpy().astype(np.int64)
    first = np.cumsum(length) - length
    ids, movie = np.unique(pc.list_flatten(asked["movies"]).to_numpy(), return_inverse=True)
    # Movies liked once are not listed in counts.
    n, fans = np.ones(len(ids), np.int64), np.ones(len(ids), np.int64)
    place = np.minimum(np.searchsorted(ids, counts["movie_id"].to_numpy()), len(ids) - 1)
    known = ids[place] == counts["movie_id"].to_numpy()
    n[place[known]], fans[place[known]] = (counts[c].to_numpy()[known] for c in ("like_rows", "likers"))

    seed = np.searchsorted(ids, pc.list_flatten(asked["seeds"]).to_numpy())
    user = np.repeat(np.arange(asked.num_rows), pc.list_value_length(asked["seeds"]).to_numpy())
    by_seed = np.argsort(seed, kind="stable")
    seed, user = seed[by_seed], user[by_seed]
    starts = np.flatnonzero(np.r_[True, np.diff(seed) > 0])
    before = np.r_[0, np.cumsum(length[user])][starts]
    edges = np.r_[starts[np.r_[True, np.diff(before // PAIRS_AT_ONCE) > 0]], len(seed)]

    found = []
    for lo, hi in zip(edges, edges[1:]):
        liked = length[user[lo:hi]]
        at = np.repeat(first[user[lo:hi]] - (np.cumsum(liked) - liked), liked) + np.arange(liked.sum())
        pair, co = np.unique(np.repeat(seed[lo:hi], liked) * len(ids) + movie[at], return_counts=True)
        of, other = np.divmod(pair, len(ids))
        often = co / fans[of] > threshold
        of, other = of[often], other[often]
        found.append(pa.table([ids[of], ids[other], co[often], n[other], fans[of]], schema=COUNTED))
    return pa.concat_tables(found)


def in_blocks(
    fans: DataFrame,
    likes: DataFrame,
    counts: DataFrame,
    pairs_per_block: int = PAIRS_PER_CELL,
    likes_per_block: int = LIKES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame, int]:
    """Users' likes with those of their seeds that lie in a block, the counts each block needs, and the
    number of blocks of users. A user has one row per seed_block at most."""
    fans = cut_lineage(fans)
    repeated = F.array_repeat("movie_id", F.col("like_rows").cast("int"))
    lists = cut_lineage(likes.groupBy("user_id").agg(F.flatten(F.collect_list(repeated)).alias("movies")))
    rows = F.size("movies").cast("bigint")
    n_likes = lists.agg(F.coalesce(F.sum(rows), F.lit(0))).first()[0]
    per_user = fans.groupBy("user_id").agg(F.count(F.lit(1)).alias("seeds"))
    pairs = lists.join(per_user, "user_id").agg(F.coalesce(F.sum(rows * F.col("seeds")), F.lit(0))).first()[0]
    # Small tables are worth no more tasks than there are cores, large ones several for each.
    spread = min(3 * fans.sparkSession.sparkContext.defaultParallelism, 10 * pairs // pairs_per_block)
    seed_blocks, user_blocks = max(pairs // pairs_per_block, spread) + 1, n_likes // likes_per_block + 1

    def block(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = (
        fans.groupBy("user_id", block("seed_id", seed_blocks).alias("seed_block"))
        .agg(F.collect_list("seed_id").alias("seeds"))
        .join(lists, "user_id")
        .select("seed_block", block("user_id", user_blocks).alias("user_block"), "seeds", "movies")
    )
    counted = counts.where(F.col("like_rows") > 1).select("movie_id", "like_rows", "likers")
    return asked, counted.withColumn("seed_block", every(seed_blocks)).withColumn("user_block", every(user_blocks)), user_blocks


def co_likes(
    fans: DataFrame,
    likes: DataFrame,
    counts: DataFrame,
    threshold: float,
    pairs_per_block: int = PAIRS_PER_CELL,
    likes_per_block: int = LIKES_PER_BLOCK,
) -> DataFrame:
    """(seed_id, movie_id, co, n, fans) with co / fans > threshold.

    fans: (seed_id, user_id); likes: (user_id, movie_id, like_rows), each pair once; counts: (movie_id,
    like_rows, likers) of all likes. A block has about pairs_per_block likes of fans, more if a single seed does.
    """
    asked, counted, user_blocks = in_blocks(fans, likes, counts, pairs_per_block, likes_per_block)
    blocks = ["seed_block", "user_block"]
    # Only with all users in one block are its counts final.
    least = threshold if user_blocks == 1 else 0.0
    found = (
        asked.groupBy(blocks)
        .cogroup(counted.groupBy(blocks))
        .applyInArrow(lambda a, b: _count_co_likes(a, b, least), "seed_id bigint, movie_id bigint, co bigint, n bigint, fans bigint")
    )
    if user_blocks == 1:
        return found
    return (
        found.groupBy("seed_id", "movie_id")
        .agg(F.sum("co").alias("co"), F.max("n").alias("n"), F.max("fans").alias("fans"))
        .where(F.col("co") / F.col("fans") > threshold)
    )
