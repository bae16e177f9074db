"""Learned models: a latent-factor rating model and a mood classifier for typed text.

Both are Spark ML estimators fitted on whole tables; fitted models are saved so serving jobs
can load them instead of refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelift.session import cut_lineage

MIN_STARS, MAX_STARS = 0.5, 5.0


@dataclass(frozen=True)
class FactorParams:
    rank: int = 16
    max_iter: int = 12
    reg: float = 0.08
    bias_reg: float = 10.0  # pseudo-count shrinking user and movie biases toward zero
    seed: int = 7


@dataclass
class RatingModel:
    """Global mean, per-user and per-movie biases, and factors fitted to the residuals."""

    mean: float
    user_bias: DataFrame  # user_id, bu, user_no
    movie_bias: DataFrame  # movie_id, bi, movie_no
    factors: ALSModel

    def save(self, folder: str) -> None:
        spark = self.user_bias.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").write.mode("overwrite").parquet(
            f"{folder}/mean"
        )
        self.user_bias.write.mode("overwrite").parquet(f"{folder}/user_bias")
        self.movie_bias.write.mode("overwrite").parquet(f"{folder}/movie_bias")
        self.factors.write().overwrite().save(f"{folder}/factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """pairs with a `prediction` column in [0.5, 5]; unseen users or movies fall back to
        the mean plus whatever biases are known."""
        known = pairs.join(self.user_bias, "user_id", "left").join(self.movie_bias, "movie_id", "left")
        scored = self.factors.transform(known.fillna(-1, ["user_no", "movie_no"]))
        residual = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
        full = (
            F.lit(self.mean)
            + F.coalesce(F.col("bu"), F.lit(0.0))
            + F.coalesce(F.col("bi"), F.lit(0.0))
            + residual
        )
        return (
            scored.withColumn("prediction", F.least(F.lit(MAX_STARS), F.greatest(F.lit(MIN_STARS), full)))
            .drop("bu", "bi", "user_no", "movie_no")
        )


def numbered(ids: DataFrame, key: str, name: str, groups: int = 1024) -> DataFrame:
    """ids with a compact int `name` per row, as the factor model takes no larger ids.

    Rows are counted within groups by hash, so no task sees all of them.
    """
    group = F.pmod(F.xxhash64(key), F.lit(groups))
    place = F.row_number().over(Window.partitionBy(group).orderBy(key))
    return ids.withColumn(name, ((place - 1) * groups + group).cast("int"))


def fit_rating_model(train: DataFrame, params: FactorParams = FactorParams()) -> RatingModel:
    """Fit biases with shrunken means, then ALS on what the biases leave unexplained.

    train: user_id, movie_id, rating. ALS partitions users and movies into blocks, so a user
    with very many ratings is one row of a block, not one task.
    """
    mean = train.agg(F.avg("rating")).first()[0]
    centred = train.withColumn("r0", F.col("rating") - F.lit(mean))
    movie_bias = centred.groupBy("movie_id").agg(
        (F.sum("r0") / (F.count(F.lit(1)) + params.bias_reg)).alias("bi")
    )
    after_movie = centred.join(movie_bias, "movie_id").withColumn("r1", F.col("r0") - F.col("bi"))
    user_bias = after_movie.groupBy("user_id").agg(
        (F.sum("r1") / (F.count(F.lit(1)) + params.bias_reg)).alias("bu")
    )
    # Stored, so that prediction reads the biases and numbers that the factors were fitted with.
    user_bias = cut_lineage(numbered(user_bias, "user_id", "user_no"))
    movie_bias = cut_lineage(numbered(movie_bias, "movie_id", "movie_no"))
    residuals = (
        after_movie.join(user_bias, "user_id")
        .join(movie_bias.select("movie_id", "movie_no"), "movie_id")
        .select("user_no", "movie_no", (F.col("r1") - F.col("bu")).alias("residual"))
    )
    als = ALS(
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg,
        userCol="user_no",
        itemCol="movie_no",
        ratingCol="residual",
        coldStartStrategy="nan",
        seed=params.seed,
    )
    return RatingModel(mean, user_bias, movie_bias, als.fit(residuals))


def mood_classifier() -> Pipeline:
    """Text to mood: lower-cased word and word-pair features, TF-IDF, multinomial logistic
    regression. Lower-casing makes the prediction case-blind."""
    tok = RegexTokenizer(inputCol="feature", outputCol="words", pattern=r"[^\p{L}\p{N}']+",
                         toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 16)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 16)
    idf_words = IDF(inputCol="tf_words", outputCol="f_words")
    idf_pairs = IDF(inputCol="tf_pairs", outputCol="f_pairs")
    assemble = VectorAssembler(inputCols=["f_words", "f_pairs"], outputCol="features")
    indexer = StringIndexer(inputCol="label", outputCol="label_ix", stringOrderType="alphabetAsc")
    lr = LogisticRegression(featuresCol="features", labelCol="label_ix", family="multinomial",
                            regParam=0.02, elasticNetParam=0.0, maxIter=60)
    return Pipeline(stages=[tok, pairs, tf_words, tf_pairs, idf_words, idf_pairs, assemble,
                            indexer, lr])


def predict_moods(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """rows (feature) with `predicted`, the label name of the most likely mood."""
    indexer = model.stages[-2]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_name.transform(model.transform(rows))
