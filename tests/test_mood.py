import tempfile

import pytest
from cinelift.plans import mood as M
from tests.oracle import assert_same, duck

JOBS = [
    (M.mood_request_parse, M.MOOD_REQUEST_PARSE_SQL),
    (M.mood_message_text, M.MOOD_MESSAGE_TEXT_SQL),
    (M.mood_candidates, M.MOOD_CANDIDATES_SQL),
    (M.mood_context_block, M.MOOD_CONTEXT_BLOCK_SQL),
    (M.chat_request_parse, M.CHAT_REQUEST_PARSE_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql)


class Echo:
    """A test backend: replies with the last message, fails when asked to."""

    calls = 0

    def __init__(self, fail_keys=()):
        self.fail_keys = set(fail_keys)

    def complete(self, messages, *, max_tokens, temperature, key):
        if key in self.fail_keys:
            raise TimeoutError("made-up failure for the test")
        return f"{max_tokens}/{temperature}: {messages[-1]['content']}"


def _prompts(spark, n=6):
    rows = [(i, [("system", "persona"), ("user", f"hello {i}")]) for i in range(n)]
    return spark.createDataFrame(
        rows, "request_id long, prompt array<struct<role:string,content:string>>"
    )


def test_mood_prompts_shape(spark, odd):
    p = M.mood_prompts(spark, odd)
    rows = p.collect()
    assert rows and all(r.roles == "system,system,user" for r in rows)
    for r in rows[:50]:
        assert r.context in r.prompt[1].content and r.user_text in r.prompt[-1].content


def test_chat_prompts_shape(spark, odd):
    rows = M.chat_prompts(spark, odd).collect()
    assert rows and all(r.roles == "system,user" for r in rows)
    assert all(r.prompt[-1].content == r.user_content for r in rows)


def test_mood_recommend_calls_only_ok(spark, odd):
    folder = tempfile.mkdtemp(prefix="mood-")
    out = M.mood_recommend(spark, odd, lambda: Echo(), folder)
    rows = out.collect()
    parsed = {r.request_id: r.status for r in M.mood_request_parse(spark, odd).collect()}
    assert {r.request_id for r in rows} == set(parsed)
    for r in rows:
        if r.status == "ok":
            assert r.message in r.reply
            assert 1 <= len(r.candidates) <= 10
        else:
            assert r.reply is None and r.candidates is None and r.message is None
