from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws
from cinelift.operators import models as MD
from cinelift.plans import models
from cinelift.sources import tables


def test_rating_model_beats_mean(spark, sf001):
    out = models.rating_factor_model(spark, sf001).cache()
    train = models.usable_ratings(spark, sf001).where(
        (F.col("user_id") + F.col("movie_id")) % 10 != 0
    )
    mean = train.agg(F.avg("rating")).first()[0]
    r = out.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("base"),
        F.min("prediction").alias("lo"),
        F.max("prediction").alias("hi"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    holdout = models.usable_ratings(spark, sf001).where(
        (F.col("user_id") + F.col("movie_id")) % 10 == 0
    ).count()
    assert r.n == holdout
    assert 0.5 <= r.lo and r.hi <= 5.0
    assert r.rmse <= 0.95 * r.base


def test_rating_model_takes_ids_of_any_size(spark):
    rows = [(u * 10**15, m * 10**12, float(1 + (u + m) % 5)) for u in range(12) for m in range(9)]
    train = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    model = MD.fit_rating_model(train, MD.FactorParams(rank=2, max_iter=2))
    asked = train.select("user_id", "movie_id").union(spark.createDataFrame([(-5, 0), (0, -5)], train.schema[:2]))
    got = model.predict(asked).collect()
    assert len(got) == 12 * 9 + 2 and all(0.5 <= r.prediction <= 5.0 for r in got)


def test_mood_classifier_accuracy(spark, sf001):
    out = models.mood_text_classifier(spark, sf001)
    moods = {r.mood for r in spark.read.parquet(f"{sf001}/mood_presets.parquet").collect()}
    rows = out.collect()
    assert rows and all(r.predicted in moods for r in rows)
    assert sum(r.predicted == r.label for r in rows) >= 0.6 * len(rows)


def test_moods_of_messages(spark):
    # Made-up messages and labels.
    labelled = spark.createDataFrame(
        [("so happy today", "happy"), ("what a happy day", "happy"), ("I feel sad", "sad"), ("sad and blue", "sad")] * 5, "feature string, label string"
    )
    turns = spark.createDataFrame(
        [(1, 1, "user", "I feel SAD "), (1, 1, "user", "I feel SAD "), (1, 2, "assistant", "happy"), (1, 3, "user", None),
         (1, 4, "user", " \n"), (1, 9, "user", "so happy today"), (2, 3, "user", "i feel sad")],
        "conv_id long, turn long, role string, text string",
    )
    got = sorted(tuple(r) for r in models.moods_of_messages(turns, labelled).collect())
    assert got == [(1, 1, "sad", None), (1, 3, None, "sad"), (1, 4, None, "sad"), (1, 9, "happy", "sad"), (2, 3, "sad", None)]


def test_messages_with_a_known_text_get_its_usual_mood(spark, sf001):
    text = F.lower(strip_ws(F.col("text")))
    labels = models.labelled_moods(spark, sf001).select(F.lower(strip_ws("feature")).alias("text"), "label")
    usual = labels.groupBy("text").agg(F.count("*").alias("n"), F.mode("label").alias("usual"))
    share = labels.join(usual, "text").groupBy("text", "usual", "n").agg(F.avg((F.col("label") == F.col("usual")).cast("int")).alias("share"))
    clear = share.where("n >= 5 AND share > 0.5")
    turns = tables.chat_turns(spark, sf001).dropDuplicates(["conv_id", "turn"]).select("conv_id", "turn", text.alias("text"))
    n, right = (
        models.mood_journeys(spark, sf001).join(turns, ["conv_id", "turn"]).join(clear, "text")
        .agg(F.count("*"), F.sum((F.col("mood") == F.col("usual")).cast("int"))).first()
    )
    assert n < 50 or right >= 0.8 * n, (n, right)
