"""The service's CSV files: catalogue (movieId,title,genres) and ratings
(userId,movieId,rating,timestamp), UTF-8 with one header row and double-quote quoting.

Columns are bound by header name, never by position, and every field is read as text first
and then converted, so a column order change or one odd value cannot shift or fail a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_HEADER = ("movieId", "title", "genres")
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")


def _read_text_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def _require(df: DataFrame, header: tuple[str, ...], path: str) -> None:
    missing = [c for c in header if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}; found {df.columns}")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """(movie_id, title, genres). Quoted titles may span lines, so the reader parses whole
    files (the catalogue is small); text is kept exactly, and an empty field is null."""
    raw = _read_text_csv(spark, path, multi_line=True)
    _require(raw, CATALOG_HEADER, path)
    return raw.select(
        F.col("movieId").try_cast("long").alias("movie_id"),
        F.col("title"),
        F.col("genres"),
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, movie_id, rating, rated_at), one row per data line, none dropped.

    rated_at is the timestamp that many seconds after the epoch (values that are really
    milliseconds are converted as seconds all the same). Ratings are numbers only, so files
    split across tasks.
    """
    raw = _read_text_csv(spark, path, multi_line=False)
    _require(raw, RATINGS_HEADER, path)
    return raw.select(
        F.col("userId").try_cast("long").alias("user_id"),
        F.col("movieId").try_cast("long").alias("movie_id"),
        F.col("rating").try_cast("double").alias("rating"),
        F.timestamp_seconds(F.col("timestamp").try_cast("long")).alias("rated_at"),
    )
