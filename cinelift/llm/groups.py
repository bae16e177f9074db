"""Values of a document's group, such as its source, without moving whole texts to their groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelift.operators.skew import lookup

#: A table that holds more numbers than this (8 MB) is not sent to all tasks.
MAX_SENT = 1_000_000


def with_group_value(
    rows: DataFrame, groups: DataFrame, keys: list[str], value: str, numbers: Column, by: str, max_sent: int = MAX_SENT
) -> DataFrame:
    """rows with the column `value` that groups, one row per combination of keys, has for them. A null
    key equals a null key; rows of other groups get null.

    numbers: how many numbers a value holds. Their sum decides whether groups is sent to the rows, which
    then stay where they are. A larger table is joined by key instead, with large groups spread by
    column `by`.
    """
    group = F.to_json(F.struct(*keys)).alias("_group")
    values = groups.select(group, value)
    keyed = rows.select("*", group)
    if (groups.agg(F.sum(numbers)).first()[0] or 0) <= max_sent:
        return keyed.join(F.broadcast(values), "_group", "left").drop("_group")
    return lookup(keyed, values, "_group", by=by, answers_per_key=1).drop("_group")
