import datetime as dt

import pytest

from cinelift.operators import typing as T
from cinelift.plans import events as E
from tests.oracle import assert_same, duck

JOBS = [
    (E.settled_queries, E.SETTLED_QUERIES_SQL),
    (E.chat_transcripts, E.CHAT_TRANSCRIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql)


T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _events(spark, rows):
    data = [(i, u, T0 + dt.timedelta(milliseconds=ms), text, sub) for i, u, ms, text, sub in rows]
    return spark.createDataFrame(data, "event_id long, user_id long, ts timestamp, text string, is_submit boolean")


def test_debounce_and_submit(spark):
    rows = [
        (1, 1, 0, "r", False),
        (2, 1, 800, "red", False),  # exactly one gap later: same group
        (3, 1, 1601, "re", False),  # more than a gap later: "red" settled, "re" too short
        (4, 1, 5000, "red h", False),
        (5, 1, 5100, "red h", True),
    ]
    got = sorted((r.event_id, r.kind, r.text) for r in T.settled_queries(_events(spark, rows)).collect())
    assert got == [(2, "settled", "red"), (4, "settled", "red h"), (5, "submitted", "red h")]


@pytest.mark.parametrize("bucket_seconds", [1, 60, 3600])
def test_bucket_size_changes_nothing(spark, sf001, bucket_seconds):
    ev = spark.read.parquet(f"{sf001}/key_events.parquet").dropDuplicates(["event_id"])
    a = sorted(T.settled_queries(ev).collect())
    b = sorted(T.settled_queries(ev, bucket_seconds=bucket_seconds).collect())
    assert a == b and len(a) > 0


def test_recommend_for_settled_queries_rows(spark, odd):
    out = E.recommend_for_settled_queries(spark, odd)
    settled = E.settled_queries(spark, odd)
    keys = {(r.event_id, r.kind) for r in settled.collect()}
    got = out.collect()
    assert {(r.event_id, r.kind) for r in got} == keys
    assert all(r.match_id is not None for r in got)
    assert all(r.rank is None or 1 <= r.rank <= 10 for r in got)
