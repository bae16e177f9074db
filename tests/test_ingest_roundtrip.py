"""The CSV readers return the tables they were written from (written here with Spark)."""

from pyspark.sql import functions as F

from cinelift.plans.ingest import ingest_catalog, ingest_ratings
from tests.oracle import spark_rows


def _write(df, folder):
    (df.coalesce(1).write.option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(folder))


def test_catalog_round_trip(spark, odd, tmp_path):
    movies = spark.read.parquet(f"{odd}/movies.parquet")
    _write(movies.select("genres", "title", F.col("movie_id").alias("movieId")), str(tmp_path / "c"))
    got = ingest_catalog(spark, str(tmp_path / "c"), str(tmp_path / "t"))
    want = movies.select("movie_id", F.when(F.col("title") != "", F.col("title")).alias("title"),
                         F.when(F.col("genres") != "", F.col("genres")).alias("genres"))
    assert spark_rows(got) == spark_rows(want)


def test_ratings_round_trip(spark, odd, tmp_path):
    r = spark.read.parquet(f"{odd}/ratings.parquet")
    _write(r.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"),
                    F.when(~F.isnan("rating"), F.col("rating")).alias("rating"),
                    F.col("ts").alias("timestamp")), str(tmp_path / "c"))
    got = ingest_ratings(spark, str(tmp_path / "c"), str(tmp_path / "t")).select(
        "user_id", "movie_id", "rating", F.unix_seconds("rated_at").alias("s"))
    want = r.select("user_id", "movie_id", F.when(~F.isnan("rating"), F.col("rating")).alias("rating"),
                    F.col("ts").alias("s"))
    assert spark_rows(got) == spark_rows(want)
