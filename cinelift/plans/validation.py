"""Data checks: catalogue rows search or display cannot use, and malformed rating rows.

Each check returns the flagged rows with the first failing reason, and the jobs write them to a
quarantine table (ratings also get a clean table) under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws, tokens
from cinelift.plans.sqltext import strip
from cinelift.session import new_output_dir
from cinelift.sources import tables
from cinelift.sources.store import write_table

# A title's year: "(YYYY)" as the very last characters.
YEAR_AT_END = r"\([0-9]{4}\)\z"

# Valid star ratings: half steps from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Epoch seconds accepted as a rating time (zero, negatives and milliseconds are not).
MIN_TS, MAX_TS = 1, 9_999_999_999


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, failed in rules:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def catalog_problems(movies: DataFrame) -> DataFrame:
    """(movie_id, title, reason) for catalogue rows that fail a rule, first reason only.

    Rules in order: missing_title, no_tokens, no_year, duplicate_title (another id has the
    same title after stripping and lower-casing).
    """
    key = F.lower(strip_ws("title"))
    copies = (
        movies.where(F.col("title").isNotNull())
        .groupBy(key.alias("title_key"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    flagged = movies.withColumn("title_key", key).join(copies, "title_key", "left")
    reason = _first_reason(
        [
            ("missing_title", F.col("title").isNull() | (strip_ws("title") == "")),
            ("no_tokens", F.size(tokens("title")) == 0),
            ("no_year", ~F.col("title").rlike(YEAR_AT_END)),
            ("duplicate_title", F.col("copies") > 1),
        ]
    )
    return flagged.select("movie_id", "title", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Flag catalogue rows and write them to a quarantine table."""
    folder = new_output_dir(spark, "catalog_quarantine")
    return write_table(catalog_problems(tables.movies(spark, root)), folder)


CATALOG_VALIDATION_SQL = f"""
SELECT movie_id, title, reason FROM (
  SELECT m.movie_id, m.title,
         CASE WHEN m.title IS NULL OR {strip('m.title')} = '' THEN 'missing_title'
              WHEN len(regexp_extract_all(lower(regexp_replace(m.title, '[^a-zA-Z0-9 ]', '', 'g')),
                                          '[a-z0-9]{{2,}}')) = 0 THEN 'no_tokens'
              WHEN NOT regexp_matches(m.title, '\\([0-9]{{4}}\\)$') THEN 'no_year'
              WHEN c.copies > 1 THEN 'duplicate_title' END AS reason
  FROM movies m
  LEFT JOIN (SELECT lower({strip('title')}) AS k, count(*) AS copies FROM movies
             WHERE title IS NOT NULL GROUP BY 1) c
    ON c.k = lower({strip('m.title')})
) WHERE reason IS NOT NULL"""


def rating_problem(rating_col: str = "rating", ts_col: str = "ts") -> Column:
    """The first rule a rating row breaks, or null for a clean row."""
    r, ts = F.col(rating_col), F.col(ts_col)
    return _first_reason(
        [
            ("missing_movie", F.col("movie_id").isNull()),
            ("missing_rating", r.isNull() | F.isnan(r)),
            ("bad_rating", ~r.isin(VALID_RATINGS)),
            ("missing_ts", ts.isNull()),
            ("bad_ts", (ts < MIN_TS) | (ts > MAX_TS)),
        ]
    )


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): clean rows with rated_at, and failing rows with their reason."""
    checked = ratings.withColumn("reason", rating_problem())
    clean = checked.where(F.col("reason").isNull()).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("ts").alias("rated_at")
    )
    bad = checked.where(F.col("reason").isNotNull()).select(
        "user_id", "movie_id", "rating", "ts", "reason"
    )
    return clean, bad


def ratings_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean ratings table and the quarantine; return the quarantine."""
    clean, bad = split_ratings(tables.ratings(spark, root))
    folder = new_output_dir(spark, "ratings_checked")
    write_table(clean, f"{folder}/clean")
    return write_table(bad, f"{folder}/quarantine")


RATINGS_VALIDATION_SQL = """
SELECT user_id, movie_id, rating, ts, reason FROM (
  SELECT *,
         CASE WHEN movie_id IS NULL THEN 'missing_movie'
              WHEN rating IS NULL OR isnan(rating) THEN 'missing_rating'
              WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
              WHEN ts IS NULL THEN 'missing_ts'
              WHEN ts < 1 OR ts > 9999999999 THEN 'bad_ts' END AS reason
  FROM ratings
) WHERE reason IS NOT NULL"""
