"""Structured Streaming versions of the request and event jobs.

Each function takes a streaming DataFrame (any source: files, Kafka, ...), a folder for the
output and one for checkpoints, and starts the query; the caller decides how long it runs.
Outputs are exactly-once under restarts:

- stateless and windowed outputs use the file sink, whose commit log publishes each batch
  once;
- jobs that answer a micro-batch with a batch plan (search, recommendation, model calls) use
  ``foreachBatch`` and overwrite ``batch_id=<n>`` of the output, so replaying batch n after a
  stop replaces what it wrote before instead of adding to it;
- model calls note each request before it is sent, so a request reaches the backend once at most,
  wherever a stop falls (see ``operators.completion``).

Settled queries take two streams. The first judges each event against all that arrived before it
and stores those that are not late. The second keeps typing events by user and minute until no
event that is still on time could follow them, then emits what settled, never to be retracted.
What is still open when a finite replay ends closes once an event far enough ahead moves the
watermark past it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelift.functions.text import strip_ws
from cinelift.operators import search as S
from cinelift.operators import typing as T
from cinelift.plans import events as E
from cinelift.plans import mood as M
from cinelift.plans import recommend as R
from cinelift.plans.search import answer_searches, gate_queries
from cinelift.plans.validation import split_ratings
from cinelift.session import cut_lineage
from cinelift.sources.requests import parse_chat_requests, parse_mood_requests
from cinelift.sources.store import read_or_empty

Trigger = dict[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


def _start(stream: DataFrame, out: str, checkpoint: str, trigger: Trigger, mode: str = "append"):
    return (
        stream.writeStream.outputMode(mode)
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def _per_batch(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    answer: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
) -> StreamingQuery:
    """Answer each micro-batch with a batch plan and overwrite that batch's output folder."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # an answer uses its requests more than once
        try:
            answer(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (
        stream.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Everything a per-batch query has written (without the batch_id folder column)."""
    df = read_or_empty(spark, out, schema)
    return df.select(*[c for c in df.columns if c != "batch_id"])


# ---------------------------------------------------------------- settled queries


EVENT_SCHEMA = "event_id long, user_id long, ts timestamp, text string, is_submit boolean, received_at timestamp"


def on_time_events_stream(
    events: DataFrame, out: str, checkpoint: str, trigger: Trigger = AVAILABLE_NOW,
    lateness_seconds: int = T.LATENESS_SECONDS,
) -> StreamingQuery:
    """Store the keystrokes that are not late, judged one by one against all earlier arrivals.

    A Spark watermark moves once per micro-batch, so it cannot tell that an event is late against
    another one of its own batch. Each batch therefore stores its newest time, after its events;
    the next one starts from there. A batch replayed after a stop is skipped if it was finished.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = read_or_empty(spark, f"{out}/newest", "newest_us long, batch_id long")
        done, latest = newest.agg(
            F.max(F.when(F.col("batch_id") == batch_id, True)), F.max(F.when(F.col("batch_id") < batch_id, F.col("newest_us")))
        ).first()
        if done:
            return
        batch.persist()
        try:
            T.on_time(batch, latest, lateness_seconds).write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
            batch.agg(F.max(F.unix_micros("ts")).alias("newest_us")).write.mode("overwrite").parquet(
                f"{out}/newest/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return (
        events.select(*(f.split()[0] for f in EVENT_SCHEMA.split(", "))).writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def on_time_events(spark: SparkSession, out: str) -> DataFrame:
    """The events that on_time_events_stream stores, as a stream. One that is stored twice, because
    a stop fell between its batch and the note that the batch is done, is dropped downstream."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", True)
    return reader.option("ignoreMissingFiles", True).parquet(f"{out}/events")


def settled_queries_stream(
    events: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    gap_ms: int = T.DEBOUNCE_MS,
    lateness_seconds: int = T.LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Settled and submitted queries from a stream of keystrokes that are on time; two queries, one
    per kind. Repeated deliveries of an event are dropped.

    Typing events are kept by user and minute, so an account that types without pause is spread over
    tasks. What decides whether the last event of a minute settled may lie in the next minute, so
    events within the gap after a full minute are kept with the minute before as well.
    """
    ev = events.select("event_id", "user_id", "ts", F.coalesce("text", F.lit("")).alias("text"), "is_submit")
    # Minutes start up to 60 seconds and a gap before their events; nothing on time may be dropped.
    delay = f"{lateness_seconds + 120 + gap_ms // 1000} seconds"
    keep = F.length(strip_ws("text")) >= T.MIN_CHARS

    us = F.unix_micros("ts")
    minute = lambda t: F.timestamp_seconds(F.floor(t / F.lit(60_000_000)) * 60)
    by_minute = (
        ev.where(~F.col("is_submit"))
        .withColumn("minute", F.explode(F.array_distinct(F.array(minute(us), minute(us - gap_ms * 1000)))))
        .withWatermark("minute", delay)
        .dropDuplicates(["event_id", "minute"])
        .groupBy("user_id", F.window("minute", "1 minute"))
        .agg(F.sort_array(F.collect_list(F.struct(us.alias("us"), "event_id", "text"))).alias("typed"))
    )
    own = F.col("typed.us")
    last_of_group = lambda e, i: (e.us < F.unix_micros("window.end")) & (e.us >= F.unix_micros("window.start")) & (
        F.get(own, i + 1).isNull() | (F.get(own, i + 1) - e.us > gap_ms * 1000)
    )
    settled = by_minute.select("user_id", F.explode(F.filter("typed", last_of_group)).alias("e")).select(
        "e.event_id", F.lit("settled").alias("kind"), "user_id", F.timestamp_micros("e.us").alias("at"), "e.text"
    )
    submitted = ev.where("is_submit").withWatermark("ts", delay).dropDuplicates(["event_id", "ts"]).select(
        "event_id", F.lit("submitted").alias("kind"), "user_id", F.col("ts").alias("at"), "text"
    )
    return [
        _start(q.where(keep).withColumn("text", strip_ws("text")), f"{out}/{name}",
               f"{checkpoint}/{name}", trigger)
        for name, q in (("settled", settled), ("submitted", submitted))
    ]


SETTLED_SCHEMA = "event_id long, kind string, user_id long, at timestamp, text string"


def read_settled(spark: SparkSession, out: str) -> DataFrame:
    """Both kinds of emitted rows, read through each file sink's commit log."""
    return read_or_empty(spark, f"{out}/settled", SETTLED_SCHEMA).unionByName(
        read_or_empty(spark, f"{out}/submitted", SETTLED_SCHEMA)
    )


def live_recommend_stream(
    settled: DataFrame,
    index: S.TitleIndex,
    movies: DataFrame,
    likes: DataFrame,
    out: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Recommend for each settled or submitted query as it is emitted.

    settled: a stream of settled_queries_stream rows (e.g. its output folders read as a file
    stream). likes should be a stored table so each batch reads it instead of recomputing.
    """
    return _per_batch(
        settled, out, checkpoint,
        lambda b: E.recommendations_for_queries(b, index, movies, likes), trigger,
    )


LIVE_SCHEMA = "event_id long, kind string, match_id long, rank int, movie_id long, score double"


# ---------------------------------------------------------------- requests


def search_request_stream(
    requests: DataFrame, index: S.TitleIndex, movies: DataFrame, out: str, checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Answer logged searches as they arrive, each query_id once.

    Request logs are not in time order, so repeats are recognised by id alone: the state
    store keeps every answered id (one small key each, spread over the shuffle partitions;
    use the RocksDB state store for large logs).
    """
    unique = requests.dropDuplicates(["query_id"])
    return _per_batch(
        unique, out, checkpoint,
        lambda b: answer_searches(gate_queries(b), index, movies, k=5, pad=True), trigger,
    )


SEARCH_SCHEMA = (
    "query_id long, status string, rank int, movie_id long, title string, genres string, "
    "similarity double"
)


SEED_SCHEMA = (
    "request_id long, status string, seed_id long, rank int, movie_id long, title string, "
    "genres string, score double"
)


ANSWER_SCHEMA_CHAT = "request_id long, status string, message string, reply string, error string"
ANSWER_SCHEMA_MOOD = (
    "request_id long, status string, message string, "
    "candidates array<struct<rank:int,movie_id:bigint,title:string,genres:string>>, "
    "reply string, error string"
)


# ---------------------------------------------------------------- ratings


def ratings_stream_ingest(
    ratings: DataFrame, clean_out: str, quarantine_out: str, checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Split rating events into the clean table and the quarantine as they arrive."""
    clean, bad = split_ratings(ratings)
    return [
        _start(clean, clean_out, f"{checkpoint}/clean", trigger),
        _start(bad, quarantine_out, f"{checkpoint}/quarantine", trigger),
    ]


COUNTS_SCHEMA = "movie_id long, like_rows long, likers long"
PAIRS_SCHEMA = "user_id long, movie_id long"
#: The tables of like_counts_stream lie in as many parts by movie; a batch touches those of its movies.
BUCKETS = 32


def _replace_parts(df: DataFrame, folder: str, *parts: str) -> None:
    """Write df over the parts of folder that it has rows for; other parts stay."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(folder)


def read_like_counts(spark: SparkSession, state: str) -> DataFrame:
    """The maintained counts as of the last batch, one row a movie."""
    return read_or_empty(spark, f"{state}/counts", COUNTS_SCHEMA).select("movie_id", "like_rows", "likers")
