"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. When one user has rated a third of
everything, or most requests ask for the same movie, that task does most of the job. What it has
to do is the product of both sides' rows, so that product decides here: a key whose join output
is too large is cut into a grid of cells. Each side's rows are spread over one direction of the
grid and copied along the other, so every pair meets in exactly one cell. Results are unchanged.

The list of such keys is broadcast. A cell is never smaller than the whole output divided by
MAX_HOT_KEYS, hence the list has at most MAX_HOT_KEYS rows of three numbers, whatever the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 10_000
PAIRS_PER_CELL = 10_000_000
ROW, COLUMN = "_row", "_column"


def _hashed(key: str) -> Column:
    """Keys are listed by hash: a fixed size for long texts, and null counts as a key as well.
    Two keys with one hash only share their number of cells."""
    return F.xxhash64(key).alias("_key")


def _hot(sizes: DataFrame, pairs_per_cell: int) -> DataFrame:
    """(_key, _rows, _columns) for keys with too much output; sizes: (_key, _left, _right)."""
    pairs = F.col("_left") * F.col("_right")
    total = sizes.agg(F.coalesce(F.sum(pairs), F.lit(0.0))).scalar()
    cell = F.greatest(F.lit(float(pairs_per_cell)), total / MAX_HOT_KEYS)
    side = F.sqrt("_cell")
    return F.broadcast(
        sizes.withColumn("_cell", cell)
        .where(pairs > F.col("_cell"))
        .select(
            "_key",
            F.ceil(F.col("_left") * F.least("_right", side) / F.col("_cell")).cast("int").alias("_rows"),
            F.ceil(F.col("_right") * F.least("_left", side) / F.col("_cell")).cast("int").alias("_columns"),
        )
    )


def _rows_per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(_hashed(key)).agg(F.count(F.lit(1)).cast("double").alias(name))


def _placed(df: DataFrame, key: str, hot: DataFrame, by: str, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
    """df with its cells: spread over `own` by a hash of column `by`, copied along `other`."""
    n = F.coalesce(F.col(n_own), F.lit(1))
    copies = F.sequence(F.lit(0), F.coalesce(F.col(n_other), F.lit(1)) - 1)
    return (
        df.withColumn("_key", _hashed(key))
        .join(hot, "_key", "left")
        .withColumn(own, F.pmod(F.xxhash64(F.lit("cell"), F.col(by)), n).cast("int"))
        .withColumn(other, F.explode(copies))
        .drop("_key", "_rows", "_columns")
    )


def in_cells(
    left: DataFrame, right: DataFrame, key: str, left_by: str, right_by: str,
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> tuple[DataFrame, DataFrame]:
    """Both sides with the cell columns ROW and COLUMN, ready to be joined on key and cell."""
    sizes = _rows_per_key(left, key, "_left").join(_rows_per_key(right, key, "_right"), "_key")
    hot = _hot(sizes, pairs_per_cell)
    return (
        _placed(left, key, hot, left_by, ROW, "_rows", COLUMN, "_columns"),
        _placed(right, key, hot, right_by, COLUMN, "_columns", ROW, "_rows"),
    )


def balanced_join(
    left: DataFrame, right: DataFrame, key: str, left_by: str, right_by: str,
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Inner join on key. left_by, right_by: columns that differ among a key's rows."""
    a, b = in_cells(left, right, key, left_by, right_by, pairs_per_cell)
    return a.join(b, [key, ROW, COLUMN]).drop(ROW, COLUMN)


def lookup(
    requests: DataFrame, answers: DataFrame, key: str, by: str, answers_per_key: int = 10,
    pairs_per_cell: int = PAIRS_PER_CELL,
) -> DataFrame:
    """Left join of many requests to at most answers_per_key answers a key.

    Popular keys and null keys are spread by column `by`; only the short answers are copied.
    """
    sizes = _rows_per_key(requests, key, "_left").withColumn("_right", F.lit(float(answers_per_key)))
    # One column: a request must not be copied, or one without an answer would appear twice.
    hot = _hot(sizes, pairs_per_cell).withColumn("_columns", F.lit(1))
    left = _placed(requests, key, hot, by, ROW, "_rows", COLUMN, "_columns")
    right = _placed(answers, key, hot, key, COLUMN, "_columns", ROW, "_rows")
    return left.join(right, [key, ROW, COLUMN], "left").drop(ROW, COLUMN)
