"""Jobs over the front end's logs: keystrokes to settled queries, and chat transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.operators import lift
from cinelift.operators import search as S
from cinelift.operators import typing as T
from cinelift.operators.skew import lookup
from cinelift.plans import recommend as R
from cinelift.plans.search import published_index
from cinelift.plans.sqltext import strip
from cinelift.session import cut_lineage
from cinelift.sources import tables


def settled_queries(spark: SparkSession, root: str) -> DataFrame:
    """Queries the search page sends: text settled after an 800 ms pause, and submits."""
    events = tables.key_events(spark, root).dropDuplicates(["event_id"])
    return T.settled_queries(events)


SETTLED_CTE = f"""ev AS (
  SELECT DISTINCT event_id, user_id, ts, coalesce(text, '') AS text, is_submit FROM key_events
),
typing AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_ts
  FROM ev WHERE NOT is_submit
),
settled AS (
  SELECT event_id, kind, user_id, ts AS "at", {strip('text')} AS text FROM (
    SELECT event_id, 'settled' AS kind, user_id, ts, text FROM typing
    WHERE next_ts IS NULL OR epoch_us(next_ts) - epoch_us(ts) > 800000
    UNION ALL
    SELECT event_id, 'submitted' AS kind, user_id, ts, text FROM ev WHERE is_submit)
  WHERE length({strip('text')}) >= 3
)"""

SETTLED_QUERIES_SQL = (
    f'WITH {SETTLED_CTE} SELECT event_id, kind, user_id, "at", text FROM settled'
)


def recommendations_for_queries(
    queries: DataFrame, index: S.TitleIndex, movies: DataFrame, likes: DataFrame
) -> DataFrame:
    """(event_id, kind, match_id, rank, movie_id, score) for settled queries.

    Each distinct text is matched once (rank-1 title) and each distinct match recommended
    once; a query whose match has no recommendations keeps one row with null rank.
    """
    queries = cut_lineage(queries)
    best = S.search(queries.select("text"), index, movies, k=1, pad=True).select(
        "text", F.col("movie_id").alias("match_id")
    )
    matched = cut_lineage(
        lookup(queries, best, "text", by="event_id").select("event_id", "kind", "match_id")
    )
    seeds = matched.select(F.col("match_id").alias("seed_id")).distinct()
    recs = lift.recommend(likes, movies, seeds, R.PARAMS).select(
        F.col("seed_id").alias("match_id"), "rank", "movie_id", "score"
    )
    return lookup(matched, recs, "match_id", by="event_id").select(
        "event_id", "kind", "match_id", "rank", "movie_id", "score"
    )


def recommend_for_settled_queries(spark: SparkSession, root: str) -> DataFrame:
    """Replay what the page would have recommended for every settled or submitted query."""
    movies = tables.movies(spark, root)
    return recommendations_for_queries(
        settled_queries(spark, root), published_index(spark, root), movies, R.likes_of(spark, root)
    )


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """One ordered transcript per chat conversation, flagging missing turns."""
    return T.transcripts(tables.chat_turns(spark, root))


CHAT_TRANSCRIPTS_SQL = """
SELECT conv_id, count(*) AS n_turns, (min(turn) <> 1 OR max(turn) <> count(*)) AS has_gaps,
       list({'turn': turn, 'role': role, 'text': text} ORDER BY turn) AS transcript
FROM (SELECT DISTINCT conv_id, turn, role, text FROM chat_turns)
GROUP BY conv_id"""
