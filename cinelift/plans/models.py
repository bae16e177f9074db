"""Model jobs: predict held-out ratings, and infer moods from typed text.

The first two hold out a deterministic slice of the data (by id), fit on the rest, store the fitted
model under the shared folder, and return one prediction per held-out row. The last applies the mood
model to chats.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws
from cinelift.operators import models as MD
from cinelift.operators.skew import lookup
from cinelift.plans.mood import mood_request_parse
from cinelift.plans.validation import rating_problem
from cinelift.session import cut_lineage, new_output_dir
from cinelift.sources import tables
from cinelift.sources.store import write_table

RATING_HOLDOUT_MOD = 10
MOOD_HOLDOUT_MOD = 5


def usable_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows that pass every data check and name a catalogue movie; repeats kept."""
    known = tables.movies(spark, root).select("movie_id")
    return (
        tables.ratings(spark, root)
        .where(rating_problem().isNull())
        .join(known, "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
    )


def rating_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the rating model on 9 in 10 usable rows and predict the held-out tenth."""
    rows = usable_ratings(spark, root)
    holdout = (F.col("user_id") + F.col("movie_id")) % RATING_HOLDOUT_MOD == 0
    train, test = rows.where(~holdout), rows.where(holdout)
    model = MD.fit_rating_model(train)
    model.save(new_output_dir(spark, "rating_model"))
    return model.predict(test).select("user_id", "movie_id", "rating", "prediction")


def labelled_moods(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, label, feature): ok mood requests whose mood, lower-cased, is a preset."""
    moods = tables.mood_presets(spark, root).select(F.col("mood").alias("label"))
    return (
        mood_request_parse(spark, root)
        .where(F.col("status") == "ok")
        .select("request_id", F.lower("mood").alias("label"), F.col("emotion").alias("feature"))
        .join(F.broadcast(moods), "label", "left_semi")
    )


def mood_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Learn mood from emotion text on 4 in 5 labelled requests; predict the held-out fifth."""
    rows = labelled_moods(spark, root)
    holdout = F.col("request_id") % MOOD_HOLDOUT_MOD == 0
    model: PipelineModel = MD.mood_classifier().fit(rows.where(~holdout))
    model.write().overwrite().save(new_output_dir(spark, "mood_classifier"))
    return MD.predict_moods(model, rows.where(holdout)).select("request_id", "label", "predicted")


def moods_of_messages(turns: DataFrame, labelled: DataFrame) -> DataFrame:
    """(conv_id, turn, mood, previous) for every user message of turns.

    Texts are compared without case and outer white space, and each distinct one is judged once.
    Null and blank messages have no mood; previous skips them. Rows equal in conv_id and turn count
    once. labelled: feature (typed text) and label (its mood).
    """
    typed = turns.where("role = 'user'").dropDuplicates(["conv_id", "turn"]).select(
        "conv_id", "turn", F.nullif(F.lower(strip_ws("text")), F.lit("")).alias("feature")
    )
    model = MD.mood_classifier().fit(labelled)
    texts = typed.select("feature").where("feature IS NOT NULL").distinct()
    judged = cut_lineage(MD.predict_moods(model, texts).select("feature", F.col("predicted").alias("mood")))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return lookup(typed, judged, "feature", by="conv_id", answers_per_key=1).select(
        "conv_id", "turn", "mood", F.last("mood", ignorenulls=True).over(earlier).alias("previous")
    )


def mood_journeys(spark: SparkSession, root: str) -> DataFrame:
    """The mood of every chat message and of the one before it in its conversation, by a model learned
    from all mood requests that name a mood; written as a table and returned as written."""
    journeys = moods_of_messages(tables.chat_turns(spark, root), labelled_moods(spark, root))
    return write_table(journeys, new_output_dir(spark, "mood_journeys"))
