"""Documents and request bodies as the endpoints see them. All texts are made up for the tests."""

import json

import pytest
from cinelift.plans.recommend import movie_lookup
from cinelift.sources.requests import parse_mood_requests


class Echo:
    def complete(self, messages, *, max_tokens, temperature, key):
        if int(key) % 5 == 0:
            raise ConnectionError("made-up outage")
        return f"reply {key}"


@pytest.mark.parametrize("body", [
    '{"emotion":"very sad"} junk', '{"emotion":"very sad"}}', '{"emotion":"very sad"}{"a":1}',
    "{'emotion':'very sad'}", '{"emotion":"very\tsad"}', '{"emotion":"very sad"}, {"a":1}', '{"emotion":"very sad"},"y":1',
])
def test_malformed_bodies_are_rejected(spark, odd, body):
    presets = spark.createDataFrame([], "mood string, text string")
    table = spark.createDataFrame([(1, body), (2, '{"emotion":"very sad"}')], "request_id bigint, body string")
    got = {r.request_id: r.status for r in parse_mood_requests(table, presets).collect()}
    assert got == {1: "bad_json", 2: "ok"}
