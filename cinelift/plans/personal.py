"""Recommendations for users and for movies without fans, and a test of the recommender on the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelift.functions.text import genre_tags, strip_ws
from cinelift.operators import lift
from cinelift.operators.skew import lookup
from cinelift.plans.recommend import PARAMS, all_items_ctes, likes_of
from cinelift.plans.sqltext import strip
from cinelift.plans.validation import rating_problem
from cinelift.session import cut_lineage, new_output_dir
from cinelift.sources import tables
from cinelift.sources.store import write_table


def _all_related(likes: DataFrame, movies: DataFrame) -> DataFrame:
    return cut_lineage(lift.related_movies(likes, movies, movies.select(F.col("movie_id").alias("seed_id")), PARAMS))


# ---------------------------------------------------------------- fans and genres combined


def genre_set(genres: str = "genres") -> Column:
    """A movie's genres as one text: lower case, sorted, joined by a pipe; empty without genres."""
    tags = F.array_distinct(F.transform(genre_tags(genres), lambda g: F.lower(strip_ws(g))))
    return F.array_join(F.sort_array(F.filter(tags, lambda g: ~g.isin("", "uncategorized"))), "|")


def alike_by_genre(movies: DataFrame, depth: int) -> DataFrame:
    """(genre_set, place, movie_id, overlap): for each set of genres the `depth` movies that share
    most of it, then have most likers, then the lowest id. movies: movie_id, genre_set, likers.

    Sets are compared instead of movies, each distinct pair once. Of a set's movies only the best
    `depth` can matter, and only sets that are not behind `depth` movies of closer ones.
    """
    movies = movies.where("genre_set <> ''")
    sets = cut_lineage(movies.groupBy("genre_set").agg(F.count("*").alias("movies")))
    genres = sets.select("genre_set", "movies", F.explode(F.split("genre_set", r"\|")).alias("genre"))
    size = lambda s: F.size(F.split(s, r"\|"))
    pairs = (
        genres.select("genre_set", "genre").join(genres.select(F.col("genre_set").alias("other"), "movies", "genre"), "genre")
        .groupBy("genre_set", "other", "movies").agg(F.count("*").alias("shared"))
        .withColumn("overlap", F.col("shared") / (size("genre_set") + size("other") - F.col("shared")))
    )
    closer = F.sum("movies").over(Window.partitionBy("genre_set").orderBy(F.desc("overlap")))
    equal = F.sum("movies").over(Window.partitionBy("genre_set", "overlap"))
    near = pairs.withColumn("ahead", closer - equal).where(F.col("ahead") < depth).select("genre_set", "other", "overlap")
    liked = Window.partitionBy("other").orderBy(F.desc("likers"), "movie_id")
    best = movies.withColumnRenamed("genre_set", "other").withColumn("n", F.row_number().over(liked)).where(F.col("n") <= depth)
    order = Window.partitionBy("genre_set").orderBy(F.desc("overlap"), F.desc("likers"), "movie_id")
    return near.join(best, "other").withColumn("place", F.row_number().over(order)).where(F.col("place") <= depth).select(
        "genre_set", "place", "movie_id", "overlap"
    )


def hybrid_lists(likes: DataFrame, movies: DataFrame, k: int = PARAMS.k) -> DataFrame:
    """(seed_id, rank, movie_id, source, overlap): k movies for every catalogue movie, first those
    that its fans like, then movies of its genres."""
    related = _all_related(likes, movies)
    place = F.row_number().over(Window.partitionBy("seed_id").orderBy("rank"))
    fans = related.select(
        "seed_id", place.alias("rank"), "movie_id", F.lit("fans").alias("source"), F.lit(None).cast("double").alias("overlap")
    )
    likers = lift.item_like_counts(likes).select("movie_id", "likers")
    described = cut_lineage(
        movies.select("movie_id", genre_set().alias("genre_set")).join(likers, "movie_id", "left").na.fill(0, ["likers"])
    )
    listed = related.groupBy(F.col("seed_id").alias("movie_id")).agg(F.count("*").alias("listed"))
    short = described.join(listed, "movie_id", "left").select(
        F.col("movie_id").alias("seed_id"), "genre_set", F.coalesce("listed", F.lit(0)).alias("listed")
    ).where(F.col("listed") < k)
    # A seed skips itself and fewer than k listed movies.
    offers = lookup(short, alike_by_genre(described, 2 * k), "genre_set", by="seed_id", answers_per_key=2 * k)
    new = offers.where("movie_id <> seed_id").join(related.select("seed_id", "movie_id"), ["seed_id", "movie_id"], "left_anti")
    after = F.row_number().over(Window.partitionBy("seed_id").orderBy("place")) + F.col("listed")
    genres = new.select("seed_id", after.cast("int").alias("rank"), "movie_id", F.lit("genres").alias("source"), "overlap")
    return fans.unionByName(genres.where(F.col("rank") <= k))


def hybrid_recommend(spark: SparkSession, root: str) -> DataFrame:
    """Ten related movies for every catalogue movie, by fans and then by genres, written as a table
    and returned as written."""
    lists = hybrid_lists(likes_of(spark, root), tables.movies(spark, root))
    return write_table(lists, new_output_dir(spark, "hybrid_recommend"))


GENRE_SETS_CTE = f"""tagged AS (
  SELECT movie_id, list_distinct(list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
           lambda g: lower({strip('g')})), lambda g: g NOT IN ('', 'uncategorized'))) AS tags
  FROM movies WHERE genres <> '(no genres listed)'
)"""

HYBRID_RECOMMEND_SQL = f"""WITH {all_items_ctes(True)},
fans_part AS (
  SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY rank) AS rank, movie_id FROM recs
),
{GENRE_SETS_CTE},
pairs AS (
  SELECT a.movie_id AS seed_id, b.movie_id, len(list_intersect(a.tags, b.tags)) AS shared,
         len(a.tags) + len(b.tags) - len(list_intersect(a.tags, b.tags)) AS either
  FROM tagged a JOIN tagged b ON a.movie_id <> b.movie_id AND list_has_any(a.tags, b.tags)
),
fill AS (
  SELECT p.seed_id, p.movie_id, shared / either AS overlap,
         (SELECT count(*) FROM fans_part f WHERE f.seed_id = p.seed_id)
         + row_number() OVER (PARTITION BY p.seed_id ORDER BY shared / either DESC, coalesce(i.likers, 0) DESC, p.movie_id) AS rank
  FROM pairs p LEFT JOIN item i ON i.movie_id = p.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM fans_part f WHERE f.seed_id = p.seed_id AND f.movie_id = p.movie_id)
)
SELECT seed_id, CAST(rank AS INTEGER) AS rank, movie_id, 'fans' AS source, NULL::DOUBLE AS overlap FROM fans_part
UNION ALL
SELECT seed_id, CAST(rank AS INTEGER), movie_id, 'genres', overlap FROM fill WHERE rank <= 10"""


# ---------------------------------------------------------------- for users


def recommendations_for_users(likes: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, title, genres, votes, best_rank): the movies that most of a user's
    liked movies lead to and that the user has not rated.

    Likes of one movie are spread over tasks when they meet its list, and so are the votes of one
    user, as they are counted by user and movie.
    """
    related = _all_related(likes, movies).select("seed_id", "rank", "movie_id")
    seeds = likes.select("user_id", F.col("movie_id").alias("seed_id"))
    votes = (
        lookup(seeds, related, "seed_id", by="user_id").where("movie_id IS NOT NULL")
        .groupBy("user_id", "movie_id").agg(F.count("*").alias("votes"), F.min("rank").alias("best_rank"))
    )
    unseen = votes.join(ratings.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("votes"), "best_rank", "movie_id")
    best = unseen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres", "votes", "best_rank"
    )


def recommend_for_users(spark: SparkSession, root: str) -> DataFrame:
    """Ten new movies for every user, written as a table and returned as written."""
    lists = recommendations_for_users(likes_of(spark, root), tables.ratings(spark, root), tables.movies(spark, root))
    return write_table(lists, new_output_dir(spark, "recommend_for_users"))


RECOMMEND_FOR_USERS_SQL = f"""WITH {all_items_ctes(True)},
votes AS (
  SELECT l.user_id, r.movie_id, count(*) AS votes, min(r.rank) AS best_rank
  FROM likes l JOIN recs r ON r.seed_id = l.movie_id
  WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.user_id = l.user_id AND x.movie_id = r.movie_id)
  GROUP BY l.user_id, r.movie_id
),
best AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, best_rank, movie_id) AS INTEGER) AS place FROM votes
)
SELECT b.user_id, b.place AS rank, b.movie_id, m.title, m.genres, b.votes, b.best_rank
FROM best b JOIN movies m USING (movie_id) WHERE b.place <= 10"""


# ---------------------------------------------------------------- a test on the past


def backtest(ratings: DataFrame, movies: DataFrame, k: int = PARAMS.k) -> DataFrame:
    """(user_id, seed_id, target_id, hit_rank, popular_rank) for users with two liked movies or more.

    The user's latest like is the target, the one before it the seed. The recommender learns from
    all ratings but those that tested users gave their own targets. hit_rank is the target's place
    in the seed's list, popular_rank its place among the k most liked movies; null if it is in neither.
    """
    usable = ratings.where(rating_problem().isNull())
    liked = usable.where(F.col("rating") > PARAMS.min_rating).groupBy("user_id", "movie_id").agg(F.min("ts").alias("at"))
    latest = Window.partitionBy("user_id").orderBy(F.desc("at"), F.desc("movie_id"))
    tested = cut_lineage(
        liked.withColumn("back", F.row_number().over(latest)).where("back <= 2").groupBy("user_id")
        .agg(F.max(F.when(F.col("back") == 2, F.col("movie_id"))).alias("seed_id"), F.max(F.when(F.col("back") == 1, F.col("movie_id"))).alias("target_id"))
        .where("seed_id IS NOT NULL")
    )
    own_target = tested.select("user_id", F.col("target_id").alias("movie_id"))
    likes = cut_lineage(lift.movie_likes(usable.join(own_target, ["user_id", "movie_id"], "left_anti"), PARAMS.min_rating))

    seeds = tested.select("seed_id").distinct().join(movies.select(F.col("movie_id").alias("seed_id")), "seed_id", "left_semi")
    lists = lift.related_movies(likes, movies, seeds, PARAMS).groupBy("seed_id").agg(
        F.map_from_entries(F.collect_list(F.struct("movie_id", "rank"))).alias("list")
    )
    likers = lift.item_like_counts(likes).select("movie_id", "likers")
    favourites = (
        movies.select("movie_id").join(likers, "movie_id", "left").select((-F.coalesce("likers", F.lit(0))).alias("less"), "movie_id")
        .orderBy("less", "movie_id").limit(k + 1)  # the seed itself may be one of them
        .agg(F.sort_array(F.collect_list(F.struct("less", "movie_id"))).alias("best")).select("best.movie_id").scalar()
    )
    place = lambda c: F.coalesce(F.array_position(F.col("favourites"), F.col(c)), F.lit(0))
    popular = place("target_id") - F.when((place("seed_id") > 0) & (place("seed_id") < place("target_id")), 1).otherwise(0)
    return lookup(tested, lists, "seed_id", by="user_id", answers_per_key=1).withColumn("favourites", favourites).select(
        "user_id", "seed_id", "target_id", F.try_element_at("list", "target_id").alias("hit_rank"),
        F.when(popular.between(1, k), popular.cast("int")).alias("popular_rank"),
    )


def recommendation_backtest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The tested users, written to folder/users; folder/shares has the share of hits of each method."""
    folder = folder or new_output_dir(spark, "recommendation_backtest")
    users = write_table(backtest(tables.ratings(spark, root), tables.movies(spark, root)), f"{folder}/users")
    users.agg(
        F.count("*").alias("tested"), *((F.count(f"{m}_rank") / F.count("*")).alias(f"{m}_share") for m in ("hit", "popular"))
    ).write.mode("overwrite").parquet(f"{folder}/shares")
    return users


def _backtest_sql() -> str:
    usable = """SELECT user_id, movie_id, rating, ts FROM ratings WHERE movie_id IS NOT NULL
  AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts BETWEEN 1 AND 9999999999"""
    return f"""WITH usable AS ({usable}),
ordered AS (
  SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY min(ts) DESC, movie_id DESC) AS back
  FROM usable WHERE rating > 4 GROUP BY user_id, movie_id
),
tested AS (
  SELECT t.user_id, s.movie_id AS seed_id, t.movie_id AS target_id
  FROM ordered t JOIN ordered s ON s.user_id = t.user_id AND t.back = 1 AND s.back = 2
),
training AS (
  SELECT u.* FROM usable u LEFT JOIN tested t ON t.user_id = u.user_id AND t.target_id = u.movie_id WHERE t.user_id IS NULL
),
{all_items_ctes(True).replace('FROM ratings', 'FROM training')},
popular AS (
  SELECT t.user_id, t.target_id, m.movie_id,
         row_number() OVER (PARTITION BY t.user_id ORDER BY coalesce(i.likers, 0) DESC, m.movie_id) AS rank
  FROM tested t JOIN movies m ON m.movie_id <> t.seed_id LEFT JOIN item i ON i.movie_id = m.movie_id
)
SELECT t.user_id, t.seed_id, t.target_id, r.rank AS hit_rank, CAST(p.rank AS INTEGER) AS popular_rank
FROM tested t LEFT JOIN recs r ON r.seed_id = t.seed_id AND r.movie_id = t.target_id
LEFT JOIN popular p ON p.user_id = t.user_id AND p.movie_id = t.target_id AND p.rank <= 10"""


RECOMMENDATION_BACKTEST_SQL = _backtest_sql()
