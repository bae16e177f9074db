"""Every operator gives a defined result for odd rows and for empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelift.llm import (
    chat, decontamination, licenses, mixing, pii, quality, secrets, sharding, simhash, toxicity,
)
from tests.llm.rows import SCHEMA, odd_documents, prose

ITEMS = "item_id bigint, text string"
LABELS = "doc_id bigint, quality int, toxic int"


def items(spark):
    return spark.createDataFrame([(1, "Where is the keldor bami? In the stalo."), (None, "x"), (2, None)], ITEMS)


def toxic(docs):
    spark = docs.sparkSession
    return toxicity.score_toxicity(docs, toxicity.train(docs, spark.createDataFrame([(4, 1, 0), (5, 1, 1)], LABELS)))


PER_ROW = {
    "licenses": licenses.find_notices,
    "near duplicates": simhash.near_duplicates,
    "personal data": pii.find_personal_data,
    "quality": lambda d: quality.judge(d, F.col("doc_id")).withColumnRenamed("row", "doc_id"),
    "secrets": lambda d: secrets.find_secrets(d, secrets.train(d)),
    "toxicity": toxic,
    "shards": sharding.assign_shards,
}
FILTERS = {
    "quality": quality.keep_good,
    "near duplicates": simhash.keep_one_of_each,
    "leaks": lambda d: decontamination.drop_leaked(d, items(d.sparkSession)),
    "mix": lambda d: mixing.mix(d).drop("copy"),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_per_row(spark, name):
    docs = odd_documents(spark)
    ids = Counter(r.doc_id for r in docs.select("doc_id").collect())
    assert Counter(r.doc_id for r in PER_ROW[name](docs).collect()) == ids
    assert PER_ROW[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_the_columns_of_documents(spark, name):
    docs = odd_documents(spark)
    kept = FILTERS[name](docs)
    assert set(kept.columns) == set(docs.columns) - ({"copy"} if name == "mix" else set())
    assert {r.shard for r in kept.collect()} <= {"x"}
    assert FILTERS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_leaks_of_odd_rows(spark):
    assert decontamination.find_leaks(odd_documents(spark), items(spark)).count() == 0
    assert decontamination.find_leaks(odd_documents(spark), spark.createDataFrame([], ITEMS)).count() == 0


def test_items_without_id_are_found(spark):
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {prose(2, 20)} {prose(3, 50)}"), (2, prose(4, 90))], "doc_id bigint, text string")
    unnamed = spark.createDataFrame([(None, prose(2, 20)), (None, prose(5, 20)), (None, None)], ITEMS)
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, unnamed).collect()] == [(1, None)]
    assert [r.doc_id for r in decontamination.drop_leaked(docs, unnamed).collect()] == [2]


def test_chat_of_odd_rows(spark):
    kind = "conv_id bigint, turn bigint, role string, text string, window string"
    rows = [(1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (1, None, None, "hi", "x"), (None, 1, "user", "hi", "x")]
    got = {r.conv_id: r.n_turns for r in chat.read_back(chat.chat_windows(spark.createDataFrame(rows, kind))).collect()}
    assert got == {1: 3, None: 1}
    assert chat.read_back(chat.chat_windows(spark.createDataFrame([], kind))).count() == 0
