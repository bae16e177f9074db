"""Readers for the service's raw tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table. Column pruning and filters reach the Parquet scan later."""
    return spark.read.parquet(table_path(root, name))


def movies(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue: movie_id, title, genres."""
    return read_table(spark, root, "movies").select("movie_id", "title", "genres")


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events: user_id, movie_id, rating, ts (epoch seconds)."""
    return read_table(spark, root, "ratings").select("user_id", "movie_id", "rating", "ts")


def imported_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events taken over from another service, in the form of ratings."""
    return read_table(spark, root, "imported_ratings").select("user_id", "movie_id", "rating", "ts")


def search_timings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_timings")


def search_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_requests")


def seed_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_requests")


def mood_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mood_requests")


def chat_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_requests")


def chat_turns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_turns")


def key_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "key_events")


def mood_presets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mood_presets").select("mood", "text")
