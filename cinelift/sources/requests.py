"""JSON request bodies posted to the mood and chat endpoints, parsed as table columns.

A body is usable only when it is a JSON object; anything else (malformed or truncated text,
arrays, strings, JSON null, empty or null bodies) is bad_json. Parsing is native
(json_object_keys, from_json): no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws, too_short

MOOD_FIELDS = "emotion string, mood string, movie string"
CHAT_FIELDS = "message string, mood string"


def _parsed(requests: DataFrame, fields: str) -> DataFrame:
    """request_id, is_object and the requested fields (null when absent, null or bad JSON).

    The JSON readers stop after the first value, so text behind it would pass. Within a list and
    within an object, such text makes the whole malformed.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"x":'), "body", F.lit("}")))
    is_object = F.json_object_keys("body").isNotNull() & in_list.isNotNull() & in_object.isNotNull()
    parsed = F.from_json("body", fields)
    names = [f.split()[0] for f in fields.split(",")]
    return requests.select(
        "request_id",
        is_object.alias("is_object"),
        *[F.when(is_object, parsed[n]).alias(n) for n in names],
    )


def parse_mood_requests(requests: DataFrame, presets: DataFrame) -> DataFrame:
    """(request_id, status, emotion, mood, movie, text) for each mood request.

    status: bad_json, then missing_field (emotion absent or null; checked before presets),
    then too_short (text under 3 characters after stripping), else ok. text is the emotion as
    sent, or the preset sentence of the mood when the emotion is blank and the mood names a
    preset exactly (case matters). The preset table is a fixed handful of rows, so it is
    broadcast.
    """
    p = _parsed(requests, MOOD_FIELDS).join(
        F.broadcast(presets.select("mood", F.col("text").alias("preset"))), "mood", "left"
    )
    filled = F.when(
        (strip_ws("emotion") == "") & F.col("preset").isNotNull(), F.col("preset")
    ).otherwise(F.col("emotion"))
    status = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("emotion").isNull(), F.lit("missing_field"))
        .when(too_short(filled), F.lit("too_short"))
        .otherwise(F.lit("ok"))
    )
    return p.select(
        "request_id",
        status.alias("status"),
        "emotion",
        "mood",
        "movie",
        F.when(F.col("emotion").isNotNull(), filled).alias("text"),
    )


def parse_chat_requests(requests: DataFrame) -> DataFrame:
    """(request_id, status, message, mood), once per request id (double submits are copies).

    status: bad_json, then missing_field (message absent or null), then too_short (message
    blank after stripping), else ok. No preset applies to chat.
    """
    p = _parsed(requests.dropDuplicates(["request_id"]), CHAT_FIELDS)
    status = (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("message").isNull(), F.lit("missing_field"))
        .when(strip_ws("message") == "", F.lit("too_short"))
        .otherwise(F.lit("ok"))
    )
    return p.select("request_id", status.alias("status"), "message", "mood")
