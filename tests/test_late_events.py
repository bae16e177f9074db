"""Settled queries from a stream with late and repeated events and a stop. All keystrokes are made up."""

import datetime as dt
import random

import pytest

from cinelift.operators import typing as T
from cinelift.streaming import queries as Q
from tests.oracle import spark_rows

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
at = lambda seconds: START + dt.timedelta(seconds=seconds)
DAY = 24 * 3600


def keystrokes(seed: int, n: int = 400) -> list[tuple]:
    """Arrivals in order; about one in ten is hours to days behind the newest before it."""
    r = random.Random(seed)
    rows, now = [], 0.0
    for i in range(n):
        now += r.choice([0.1, 0.5, 0.8, 0.801, 3, 50, 4000])
        behind = r.choice([0, 0, 0, 0, 0, 0, 0, 0, DAY / 2, DAY - 1, DAY, DAY + 1, 3 * DAY])
        rows.append((i, r.randint(1, 3), at(round(now - behind, 3)), r.choice(["ab", "night", " owl x ", None]), r.random() < 0.1, at(now)))
        if r.random() < 0.05:
            rows.append(rows[-1])
    return rows


def not_late(rows: list[tuple]) -> list[tuple]:
    """One by one: not more than a day behind the largest time before."""
    kept, newest = [], None
    for row in rows:
        if newest is None or row[2] >= newest - dt.timedelta(days=1):
            kept.append(row)
        newest = row[2] if newest is None else max(newest, row[2])
    return kept


def end_marker(rows):
    last = max(r[5] for r in rows) + dt.timedelta(days=3)
    return [(-1, -1, last, "", False, last)]


@pytest.mark.parametrize("stop", [None, "events", "newest"])
def test_late_events_are_judged_against_all_earlier_arrivals(spark, tmp_path, monkeypatch, stop):
    rows = keystrokes(7)
    frame = lambda some: spark.createDataFrame(some, Q.EVENT_SCHEMA)
    source, stored, out, checkpoint = (str(tmp_path / n) for n in ("in", "stored", "out", "checkpoint"))

    def run():
        events = spark.readStream.schema(Q.EVENT_SCHEMA).parquet(source)
        Q.on_time_events_stream(events, stored, f"{checkpoint}/on_time").awaitTermination()
        for q in Q.settled_queries_stream(Q.on_time_events(spark, stored), out, checkpoint):
            q.awaitTermination()

    frame(rows[:250]).coalesce(1).write.mode("append").parquet(source)
    run()
    frame(rows[250:]).coalesce(1).write.mode("append").parquet(source)
    if stop:
        judge = T.on_time

        def fails(batch, *args):
            if stop == "newest":  # the batch's events are stored, but not that it is done
                judge(batch, *args).write.parquet(f"{stored}/events/batch_id=1")
            raise RuntimeError("made-up failure for the test")

        monkeypatch.setattr(T, "on_time", fails)
        with pytest.raises(Exception, match="made-up failure"):
            run()
        monkeypatch.setattr(T, "on_time", judge)
    run()
    frame(end_marker(rows)).write.mode("append").parquet(source)
    run()

    kept = not_late(rows)
    assert 0 < len(kept) < len(rows)
    want = T.settled_queries(frame(kept).dropDuplicates(["event_id"]))
    assert spark_rows(Q.read_settled(spark, out)) == spark_rows(want)
