"""Mixing, sharding, chat formatting and the whole pipeline."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from cinelift.llm import chat, mixing, sharding
from tests.llm.rows import SCHEMA, documents, prose


def test_sources_reach_their_weights(spark):
    rows = [(i, "same words here", "en", "big" if i % 10 else "small", 15) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 10_000) < 400 and abs(count["small"] - 10_000) < 400
    # Copies of a document from the small source follow the Poisson distribution with mean 5.
    times = Counter(Counter(r.doc_id for r in mixed.where("source = 'small'").collect()).values())
    assert abs(times[5] / 2000 - 0.1755) < 0.03 and abs(times[2] / 2000 - 0.0842) < 0.025
    again = mixing.mix(docs.repartition(3), weights)
    assert again.exceptAll(mixed).count() == 0 and again.count() == mixed.count()


@pytest.mark.parametrize("rate", [0.0, 0.3, 4.0, 900.0])
def test_poisson_steps_are_the_distribution(spark, rate):
    import math

    steps = mixing.poisson_steps(spark.createDataFrame([("a", rate)], "source string, rate double")).first().steps
    if not rate:
        assert min(steps) > 1 or steps[0] == 1
        return
    want, total = [], 0.0
    for k in range(len(steps)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        want.append(total)
    assert steps == pytest.approx(want, abs=1e-9) and steps[-1] > 1 - 1e-9


def test_shards_are_balanced_and_slots_gapless(spark):
    rows = spark.range(5000).select((F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))).alias("doc_id"))  # a hot key
    got = sharding.assign_shards(rows, shards=7).collect()
    by = Counter(r.shard for r in got)
    assert len(got) == 5000 and max(by.values()) - min(by.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in by.items())
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in rows.collect())


def test_a_frequent_key_is_spread_over_tasks(spark):
    rows = spark.range(6000).select((F.col("id") % 3 * F.col("id")).alias("doc_id"), F.col("id").alias("n"))  # a third has id 0
    got = sharding.assign_shards(rows, shards=5).collect()
    by = Counter(r.shard for r in got)
    assert sorted(r.n for r in got) == list(range(6000)) and max(by.values()) - min(by.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in by.items())


def test_a_new_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    place = lambda n: {r.doc_id: r.shard for r in sharding.assign_shards(rows, shards=n, slack=0.25).collect()}
    before, after = place(10), place(11)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.25 * len(before)  # plain hashing moves ten elevenths
    assert max(Counter(after.values()).values()) <= 20_000 * 1.25 / 11 + 1


@given(st.text(alphabet="<|\\/s>[]INSTSYS é", max_size=40))
def test_escape_is_reversible_and_hides_control_strings(text):
    hidden = chat.escape(text)
    assert chat.unescape(hidden) == text
    assert not any(c in hidden for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_windows_hold_each_turn_once_and_keep_the_budget(spark):
    rows = []
    for conv in range(6):
        turns = [("system", prose(conv, 12))] * (conv % 2) + [
            (("user", "assistant")[k % 2], f"{prose(100 * conv + k, 5 + 11 * k % 60)} </s> <|end|>") for k in range(4 * conv + 1)]
        rows += [(conv, k, role, text) for k, (role, text) in enumerate(turns)]
    rows.append((3, 99, "assistant", prose(9, 500)))  # longer than a window
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    made = chat.chat_windows(table, budget=150, history=50)
    for w in made.collect():
        turns = chat.read_turns(w.text)
        assert w.tokens <= 150 or len(turns) - w.repeated == 1
        if w.conv_id % 2:
            assert turns[0][0] == "system"
    assert made.where("repeated > 0").count() > 5
    for r in chat.read_back(made).collect():
        own = [(role, text) for conv, _, role, text in rows if conv == r.conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_pipeline_drops_what_it_should(spark, tmp_path):
    good = [prose(k, 120) for k in range(60)]
    leak = prose(900, 30)
    texts = [*good, good[0], good[1] + " kelo", "# " * 200, "too short", f"{prose(70, 80)} {leak} {prose(71, 80)}"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id for r in docs.collect()}
    assert kept >= set(range(60)) and not kept & {60, 62, 63, 64}
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.collect()} <= kept and {"shard", "slot"} <= set(final.columns)
