"""Checks for raw ids and scores shown to users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws

# A raw id is an optional sign followed by ASCII digits, nothing else.
SIGNED_INTEGER = r"^[+-]?[0-9]+$"


def checked_id(raw: Column | str) -> tuple[Column, Column]:
    """(status, id) for a raw id parameter.

    status is missing_id for null or blank text, invalid_id for anything that is not a signed
    64-bit integer (decimals, words, hex, overflow), else ok; id is null unless ok.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    s = strip_ws(raw)
    as_long = F.when(s.rlike(SIGNED_INTEGER), s.try_cast("long"))
    status = (
        F.when(raw.isNull() | (s == ""), F.lit("missing_id"))
        .when(as_long.isNull(), F.lit("invalid_id"))
        .otherwise(F.lit("ok"))
    )
    return status, F.when(status == "ok", as_long)


def match_percent(score: Column | str) -> Column:
    """Card percentage: five times the score, halves rounded up, at most 100; null stays null."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score.isNotNull(), F.least(F.lit(100.0), F.round(score * 5)).cast("int"))
