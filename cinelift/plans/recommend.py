"""Recommendation jobs over the raw tables: "more like this" for requested and all movies.

Each job takes the SparkSession and the folder holding the raw tables and returns a lazy
DataFrame; nothing is collected. The ``*_SQL`` constants state the same results in DuckDB's
dialect over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.functions.ids import checked_id, match_percent
from cinelift.functions.text import clean_title
from cinelift.operators import lift
from cinelift.operators.lift import LiftParams
from cinelift.operators.skew import lookup
from cinelift.plans.sqltext import LIKES_CTE, strip
from cinelift.session import cut_lineage, new_output_dir
from cinelift.sources import tables
from cinelift.sources.store import stored, write_table

PARAMS = LiftParams()


def likes_of(spark: SparkSession, root: str, params: LiftParams = PARAMS) -> DataFrame:
    """The like graph, stored once per job: every later step reads this compact table
    instead of scanning and aggregating the ratings again."""
    return cut_lineage(lift.movie_likes(tables.ratings(spark, root), params.min_rating))


def checked_seed_requests(requests: DataFrame) -> DataFrame:
    """(request_id, status, seed_id) for a table of raw movieId parameters."""
    status, seed = checked_id("raw_id")
    return requests.select("request_id", status.alias("status"), seed.alias("seed_id"))


def requested_seeds(checked: DataFrame) -> DataFrame:
    """Distinct valid seed ids: each seed is computed once however often it is asked for."""
    return checked.where(F.col("status") == "ok").select("seed_id").distinct()


def answer_seed_requests(checked: DataFrame, recs: DataFrame) -> DataFrame:
    """Join recommendations back to requests; a request without rows keeps one null row."""
    return lookup(checked, recs, "seed_id", by="request_id").select(
        "request_id", "status", "seed_id", "rank", "movie_id", "title", "genres", "score"
    )


# ---------------------------------------------------------------- jobs


def movie_likes(spark: SparkSession, root: str) -> DataFrame:
    """The user-to-movie like graph every recommendation job reads."""
    return likes_of(spark, root)


MOVIE_LIKES_SQL = f"WITH {LIKES_CTE} SELECT user_id, movie_id, like_rows FROM likes"


def item_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Like rows (the lift denominator) and distinct likers per movie."""
    return lift.item_like_counts(likes_of(spark, root))


ITEM_LIKE_COUNTS_SQL = f"""WITH {LIKES_CTE}
SELECT movie_id, CAST(sum(like_rows) AS BIGINT) AS like_rows, count(*) AS likers
FROM likes GROUP BY movie_id"""


def seed_id_check(spark: SparkSession, root: str) -> DataFrame:
    """Checked seed id or status for every recommendation call."""
    return checked_seed_requests(tables.seed_requests(spark, root))


CHECKED_SQL = f"""checked AS (
  SELECT request_id,
    CASE WHEN raw_id IS NULL OR s = '' THEN 'missing_id'
         WHEN regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL
           THEN 'ok'
         ELSE 'invalid_id' END AS status,
    CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS seed_id
  FROM (SELECT request_id, raw_id, {strip('raw_id')} AS s FROM seed_requests)
)"""

SEED_ID_CHECK_SQL = f"WITH {CHECKED_SQL} SELECT request_id, status, seed_id FROM checked"


def _seeds(spark: SparkSession, root: str) -> DataFrame:
    return requested_seeds(seed_id_check(spark, root))


def seed_fans(spark: SparkSession, root: str) -> DataFrame:
    """Fans of each requested seed."""
    return lift.seed_fans(_seeds(spark, root), likes_of(spark, root))


SEEDS_CTES = f"""{CHECKED_SQL},
{LIKES_CTE},
seeds AS (SELECT DISTINCT seed_id FROM checked WHERE status = 'ok'),
fans AS (SELECT s.seed_id, l.user_id FROM seeds s JOIN likes l ON l.movie_id = s.seed_id),
fan_n AS (SELECT seed_id, count(*) AS fans FROM fans GROUP BY seed_id),
cand AS (
  SELECT seed_id, movie_id, co, fans, co / fans AS support
  FROM (SELECT f.seed_id, l.movie_id, CAST(sum(l.like_rows) AS BIGINT) AS co
        FROM fans f JOIN likes l ON l.user_id = f.user_id GROUP BY f.seed_id, l.movie_id)
  JOIN fan_n USING (seed_id)
  WHERE co / fans > 0.10
),
item AS (
  SELECT movie_id, CAST(sum(like_rows) AS BIGINT) AS n, count(*) AS likers
  FROM likes GROUP BY movie_id
),
aud AS (
  SELECT c.seed_id, count(*) AS n_candidates, max(a.audience) AS audience
  FROM cand c JOIN (
    SELECT c2.seed_id, count(DISTINCT l.user_id) AS audience
    FROM cand c2 JOIN likes l ON l.movie_id = c2.movie_id GROUP BY c2.seed_id
  ) a ON a.seed_id = c.seed_id
  GROUP BY c.seed_id
),
scores AS (
  SELECT c.seed_id, c.movie_id, c.co, i.n, c.fans, a.audience,
         (c.co / c.fans) / (i.n / a.audience) AS score
  FROM cand c JOIN item i USING (movie_id) JOIN aud a USING (seed_id)
)"""

SEED_FANS_SQL = f"WITH {SEEDS_CTES} SELECT seed_id, user_id FROM fans"


def co_like_support(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of each requested seed with their co-like count and support."""
    likes = likes_of(spark, root)
    fans = lift.seed_fans(_seeds(spark, root), likes)
    counts = cut_lineage(lift.item_like_counts(likes))
    support = lift.co_like_support(fans, likes, counts, PARAMS.threshold, PARAMS.pairs_per_cell)
    return support.select("seed_id", "movie_id", "co", "fans", "support")


CO_LIKE_SUPPORT_SQL = f"WITH {SEEDS_CTES} SELECT seed_id, movie_id, co, fans, support FROM cand"


def candidate_audience(spark: SparkSession, root: str) -> DataFrame:
    """U per requested seed: distinct users liking any of its candidates."""
    likes = likes_of(spark, root)
    fans = lift.seed_fans(_seeds(spark, root), likes)
    counts = cut_lineage(lift.item_like_counts(likes))
    support = stored(
        lift.co_like_support(fans, likes, counts, PARAMS.threshold, PARAMS.pairs_per_cell), "co_likes"
    )
    return lift.candidate_audience(
        support, likes, counts, PARAMS.common_movies, PARAMS.pairs_per_cell
    )


CANDIDATE_AUDIENCE_SQL = (
    f"WITH {SEEDS_CTES} SELECT seed_id, n_candidates, audience FROM aud"
)


def lift_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate of every requested seed with its lift score."""
    return lift.lift_scores(likes_of(spark, root), _seeds(spark, root), PARAMS)


LIFT_SCORES_SQL = (
    f"WITH {SEEDS_CTES} SELECT seed_id, movie_id, co, n, fans, audience, score FROM scores"
)


def seed_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Answer every recommendation call with up to ten movies, or a status."""
    checked = seed_id_check(spark, root)
    recs = lift.recommend(
        likes_of(spark, root), tables.movies(spark, root), requested_seeds(checked), PARAMS
    )
    return answer_seed_requests(checked, recs)


RANKED_CTES = f"""{SEEDS_CTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY co / n DESC, movie_id) AS rank
  FROM scores
),
recs AS (
  SELECT r.seed_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, m.genres, r.score
  FROM ranked r JOIN movies m ON m.movie_id = r.movie_id
  WHERE r.rank <= 10
)"""

SEED_RECOMMEND_SQL = f"""WITH {RANKED_CTES}
SELECT c.request_id, c.status, c.seed_id, r.rank, r.movie_id, r.title, r.genres, r.score
FROM checked c LEFT JOIN recs r ON r.seed_id = c.seed_id"""


def all_item_recommendations(
    spark: SparkSession, root: str, exclude_seed: bool = False
) -> DataFrame:
    movies = tables.movies(spark, root)
    seeds = movies.select(F.col("movie_id").alias("seed_id"))
    return lift.recommend(likes_of(spark, root), movies, seeds, PARAMS, exclude_seed)


def recommend_all_items(spark: SparkSession, root: str) -> DataFrame:
    """Top ten recommendations for every catalogue movie as the seed, written as a table and
    returned as written."""
    folder = new_output_dir(spark, "recommend_all_items")
    return write_table(all_item_recommendations(spark, root), folder)


def all_items_ctes(exclude_seed: bool) -> str:
    """RANKED_CTES with every catalogue movie as a seed (and optionally the seed left out)."""
    seeds_cte = "seeds AS (SELECT DISTINCT seed_id FROM checked WHERE status = 'ok')"
    body = RANKED_CTES.replace(
        seeds_cte, "seeds AS (SELECT movie_id AS seed_id FROM movies)"
    )
    if exclude_seed:
        body = body.replace("FROM scores\n)", "FROM scores WHERE movie_id <> seed_id\n)")
    return body


def _all_items_sql(exclude_seed: bool) -> str:
    return f"""WITH {all_items_ctes(exclude_seed)}
SELECT seed_id, rank, movie_id, title, genres, score FROM recs"""


RECOMMEND_ALL_ITEMS_SQL = _all_items_sql(False)


def recommend_exclude_seed(spark: SparkSession, root: str) -> DataFrame:
    """Ten related movies for every catalogue movie, the seed itself left out."""
    return all_item_recommendations(spark, root, exclude_seed=True)


RECOMMEND_EXCLUDE_SEED_SQL = _all_items_sql(True)


def match_percent_job(spark: SparkSession, root: str) -> DataFrame:
    """Match percentage shown on each precomputed recommendation card."""
    return recommend_all_items(spark, root).select(
        "seed_id", "rank", "movie_id", match_percent("score").alias("match_percent")
    )


MATCH_PERCENT_SQL = f"""WITH {all_items_ctes(False)}
SELECT seed_id, rank, movie_id, CAST(least(100, round(score * 5)) AS INTEGER) AS match_percent
FROM recs"""


def orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their rows, raters and likes."""
    r = tables.ratings(spark, root).where(F.col("movie_id").isNotNull())
    known = tables.movies(spark, root).select("movie_id")
    like = (F.col("rating") > PARAMS.min_rating) & ~F.isnan("rating")
    return (
        r.join(known, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(like, 1)).alias("likes"),
        )
    )


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE rating > 4 AND NOT isnan(rating)) AS likes
FROM ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id"""


def movie_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Single-movie lookups for a table of raw ids: the catalogue row or a status."""
    checked = seed_id_check(spark, root)
    m = tables.movies(spark, root).select(
        F.col("movie_id").alias("seed_id"),
        "movie_id",
        "title",
        "genres",
        clean_title("title").alias("clean_title"),
    )
    status = F.when(
        (F.col("status") == "ok") & F.col("movie_id").isNull(), F.lit("not_found")
    ).otherwise(F.col("status"))
    return lookup(checked, m, "seed_id", by="request_id", answers_per_key=1).select(
        "request_id", status.alias("status"), "movie_id", "title", "genres", "clean_title"
    )


MOVIE_LOOKUP_SQL = f"""WITH {CHECKED_SQL}
SELECT c.request_id,
       CASE WHEN c.status = 'ok' AND m.movie_id IS NULL THEN 'not_found' ELSE c.status END
         AS status,
       m.movie_id, m.title, m.genres,
       CASE WHEN m.movie_id IS NOT NULL
            THEN regexp_replace(coalesce(m.title, ''), '[^a-zA-Z0-9 ]', '', 'g') END
         AS clean_title
FROM checked c LEFT JOIN movies m ON m.movie_id = c.seed_id"""
