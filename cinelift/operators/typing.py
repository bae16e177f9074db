"""Settled queries: what a debounced search box actually sends, from a keystroke log.

The page sends the box's text once typing pauses for longer than the debounce gap, and at
once on Enter. Over a log: per user, order typing events by (ts, event_id); a typing event
ends its group when the next typing event of that user comes more than `gap` later, or never.
Each group's last event yields a "settled" row and each submit a "submitted" row; rows whose
stripped text has fewer than 3 characters are dropped (the page ignores them too).

Finding "the next event of this user" needs the user's events in order. A window over each
user's whole history would put a prolific user (or a bot) in one task, so timelines are cut
into time buckets: the next event is looked up inside the bucket, and for the last event of a
bucket it is the first event of the user's next non-empty bucket, found from a small
per-bucket table. The result is exact whatever the bucket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws

DEBOUNCE_MS = 800
BUCKET_SECONDS = 3600
MIN_CHARS = 3
LATENESS_SECONDS = 24 * 3600

SETTLED_COLUMNS = ["event_id", "kind", "user_id", "at", "text"]


def _next_typing_micros(typing: DataFrame, bucket_seconds: int) -> DataFrame:
    """typing events with `next_us`: the time of the user's next typing event, or null."""
    us = F.unix_micros("ts")
    t = typing.withColumn("us", us).withColumn(
        "bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000))
    )
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("us", "event_id")
    t = t.withColumn("next_in_bucket", F.lead("us").over(in_bucket))
    firsts = t.groupBy("user_id", "bucket").agg(F.min("us").alias("first_us"))
    by_bucket = Window.partitionBy("user_id").orderBy("bucket")
    following = firsts.select(
        "user_id", "bucket", F.lead("first_us").over(by_bucket).alias("next_bucket_us")
    )
    return t.join(following, ["user_id", "bucket"]).withColumn(
        "next_us", F.coalesce("next_in_bucket", "next_bucket_us")
    )


def settled_queries(
    events: DataFrame,
    gap_ms: int = DEBOUNCE_MS,
    bucket_seconds: int = BUCKET_SECONDS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """(event_id, kind, user_id, at, text) from a (deduplicated) keystroke log.

    events: event_id, user_id, ts, text, is_submit; null text counts as empty.
    """
    ev = events.select(
        "event_id", "user_id", "ts", F.coalesce("text", F.lit("")).alias("text"), "is_submit"
    )
    typing = _next_typing_micros(ev.where(~F.col("is_submit")), bucket_seconds)
    settled = typing.where(
        F.col("next_us").isNull() | (F.col("next_us") - F.col("us") > gap_ms * 1000)
    ).select("event_id", F.lit("settled").alias("kind"), "user_id", "ts", "text")
    submitted = ev.where(F.col("is_submit")).select(
        "event_id", F.lit("submitted").alias("kind"), "user_id", "ts", "text"
    )
    both = settled.unionByName(submitted)
    stripped = strip_ws("text")
    return both.where(F.length(stripped) >= min_chars).select(
        "event_id", "kind", "user_id", F.col("ts").alias("at"), stripped.alias("text")
    )


def on_time(events: DataFrame, latest_us: int | None, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """The events that are not late: at most lateness_seconds behind every event that arrived before.

    latest_us: the largest ts, in epoch microseconds, of what arrived before these events, if any.
    Events arrive by (received_at, event_id). The largest ts so far is found within each minute of
    arrivals, and over the minutes from one row each, so no task sees all events.
    """
    us = F.unix_micros("ts")
    minute = F.floor(F.unix_micros("received_at") / F.lit(60_000_000))
    arrived = events.withColumns({"_us": us, "_minute": minute})
    so_far = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    before = arrived.groupBy("_minute").agg(F.max("_us").alias("_newest")).select(
        "_minute", F.max("_newest").over(so_far(Window.orderBy("_minute"))).alias("_before")
    )
    within = F.max("_us").over(so_far(Window.partitionBy("_minute").orderBy("received_at", "event_id")))
    newest = F.greatest(F.lit(latest_us).cast("long"), "_before", within)
    return (
        arrived.join(before, "_minute").withColumn("_late", F.col("_us") < newest - lateness_seconds * 1_000_000)
        .where("_late IS NOT TRUE").select(*events.columns)
    )


def transcripts(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, has_gaps, transcript) per conversation.

    Repeated rows count once. The transcript lists turns in order with role and text as
    stored; has_gaps is set unless the turns are exactly 1..n_turns.
    """
    t = turns.dropDuplicates(["conv_id", "turn"])
    return t.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        ((F.min("turn") != 1) | (F.max("turn") != F.count(F.lit(1)))).alias("has_gaps"),
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("transcript"),
    )
