"""Counting the distinct users behind many sets of movies.

Each seed has a set of movies, each movie has users who like it, and wanted is the number of
distinct users per seed. A join on the movie would write a row for each seed and user. Here both
tables are cut into blocks, seeds on one side and users on the other, and each pair of blocks is
one task's work:

    a like goes to the blocks of seeds that hold its movie,
    a seed goes to every block of users, with its movies in one array.

So a user is sent once per block of seeds at most, not once per seed. A user lies in one block
only, hence the counts of a seed's tasks add up to its distinct users. Blocks are as large as a task
can hold, since what is sent grows with their number. A task ticks off the users of one seed at a
time, so no pair of seed and user is ever written or sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelift.operators.skew import PAIRS_PER_CELL, balanced_join

#: Likes, or movies of seeds, in a block: about 200 MB in a task.
ROWS_PER_BLOCK = 1 << 22
#: Likes ticked off at a time.
PAIRS_AT_ONCE = 1 << 22
COUNTED = pa.schema([("seed_id", pa.int64()), ("users", pa.int64())])


def _count_users(fans: pa.Table, sets: pa.Table) -> pa.Table:
    """Distinct users of each seed within one pair of blocks."""
    if not fans.num_rows or not sets.num_rows:
        return COUNTED.empty_table()
    users, user = np.unique(fans["user_id"].to_numpy(), return_inverse=True)
    user_mask = np.zeros(len(users), np.int64)
    user_mask[user] = fans["user_mask"].to_numpy()
    by_movie = np.argsort(fans["movie_id"].to_numpy(), kind="stable")
    likers = user[by_movie].astype(np.int32)
    movies, first = np.unique(fans["movie_id"].to_numpy()[by_movie], return_index=True)
    del fans, user, by_movie

    sets = sets.sort_by("mask")
    wanted = pc.list_flatten(sets["movies"]).to_numpy()
    seed = np.repeat(np.arange(sets.num_rows), pc.list_value_length(sets["movies"]).to_numpy())
    place = np.minimum(np.searchsorted(movies, wanted), len(movies) - 1)
    liked = movies[place] == wanted
    seed, place = seed[liked], place[liked]
    start, end = first[place], np.r_[first[1:], len(likers)][place]
    part = np.cumsum(end - start) // PAIRS_AT_ONCE
    edges = np.r_[0, np.flatnonzero((np.diff(seed) > 0) | (np.diff(part) > 0)) + 1, len(seed)] if len(seed) else []

    total = np.zeros(sets.num_rows, np.int64)
    masks = sets["mask"].to_numpy()
    seen, allowed, mask = np.zeros(len(users), bool), None, None
    for lo, hi in zip(edges, edges[1:]):
        one = seed[lo]
        seen[np.concatenate([likers[a:b] for a, b in zip(start[lo:hi].tolist(), end[lo:hi].tolist())])] = True
        if hi == len(seed) or seed[hi] != one:
            if masks[one] != mask:
                mask = masks[one]
                allowed = user_mask & mask == 0
            total[one] = np.count_nonzero(seen & allowed)
            seen[:] = False
    return pa.table([sets["seed_id"], total], schema=COUNTED)


def in_blocks(
    wanted: DataFrame, fans: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, pairs_per_cell: int = PAIRS_PER_CELL
) -> tuple[DataFrame, DataFrame]:
    """Seeds with their movies, and fans, one row per pair of seed_block and user_block they are needed in."""

    def cut(df: DataFrame, rows: int, by: str, block: str) -> DataFrame:
        return df.withColumn(block, F.pmod(F.xxhash64(F.lit(block), by), F.lit(rows // rows_per_block + 1)))

    movies, likes = wanted.where(F.col("movie_id").isNotNull()).count(), fans.count()
    seed_blocks = cut(wanted.select("seed_id", "movie_id"), movies, "seed_id", "seed_block").drop("seed_id").distinct()
    sets = wanted.groupBy("seed_id").agg(F.bit_or("mask").alias("mask"), F.collect_list("movie_id").alias("movies"))
    sets, fans = cut(sets, movies, "seed_id", "seed_block"), cut(fans, likes, "user_id", "user_block")
    every = F.sequence(F.lit(0).cast("bigint"), F.lit(likes // rows_per_block).cast("bigint"))
    return (
        sets.withColumn("user_block", F.explode(every)),
        balanced_join(fans, seed_blocks, "movie_id", "user_id", "seed_block", pairs_per_cell),
    )


def users_outside_mask(
    wanted: DataFrame, fans: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, pairs_per_cell: int = PAIRS_PER_CELL
) -> DataFrame:
    """(seed_id, users): distinct users who like one of the seed's movies and share no bit with its mask.

    wanted: (seed_id, movie_id, mask), where the masks of a seed's rows add up and a null movie only
    brings its mask; fans: (user_id, movie_id, user_mask), each pair once. Both are read several times,
    so they should come from stored tables. Seeds without such users may be missing. A task
    holds two blocks; of a user with very many likes it gets only those on movies that its seeds want.
    """
    blocks = ["seed_block", "user_block"]
    # Both tables may come from one; renaming tells their columns apart.
    sets, fans = (df.toDF(*df.columns) for df in in_blocks(wanted, fans, rows_per_block, pairs_per_cell))
    return (
        fans.groupBy(blocks)
        .cogroup(sets.groupBy(blocks))
        .applyInArrow(_count_users, "seed_id bigint, users bigint")
        .groupBy("seed_id")
        .agg(F.sum("users").alias("users"))
    )
