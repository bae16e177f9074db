"""Suggestions and corrections compared with reference SQL, and on small tables built here."""

import pytest

from cinelift.plans import search_box as B
from tests.oracle import assert_same, duck

JOBS = [(B.search_suggestions, B.SEARCH_SUGGESTIONS_SQL), (B.search_corrections, B.SEARCH_CORRECTIONS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf0001, odd):
    root = sf0001 if folder == "sf0.001" else odd
    assert assert_same(job(spark, root), duck(root), sql) > 0


def test_titles_contain_texts_literally(spark):
    movies = spark.createDataFrame([(1, "50% Off"), (2, "5000 Off"), (3, None), (4, "ab"), (5, "Été 50% OFF")], "movie_id long, title string")
    texts = spark.createDataFrame([(0, "50% off"), (1, "0% o"), (2, "off"), (3, "été"), (4, "x" * 5000), (5, "500_")], "qid long, text string")
    got = {(r.qid, r.movie_id) for r in B.titles_containing(texts, movies).collect()}
    assert got == {(0, 1), (0, 5), (1, 1), (1, 5), (2, 1), (2, 2), (2, 5), (3, 5)}


def test_every_kind_of_edit_is_found(spark):
    known = spark.createDataFrame([("heat", 1), ("meat", 5), ("beat", 5), ("alien", 2)], "word string, df long")
    words = ["hea", "heatt", "haet", "alein", "xeat", "aline", "laeinn", "z" * 3000]
    got = B.closest_words(spark.createDataFrame([(w,) for w in words], "word string"), known).collect()
    assert {r.word: r.fix for r in got} == {"hea": "heat", "heatt": "heat", "haet": "heat", "alein": "alien", "xeat": "beat", "aline": "alien"}


def test_repeated_misspellings_count_each_time(spark):
    known = spark.createDataFrame([("heat", 1), ("heat2", 9), ("the", 3)], "word string, df long")
    keys = spark.createDataFrame([("haet the haet",), ("heat the",), ("heat3 haat",), ("",)], "key string")
    got = {(r.key, r.corrected, r.n_fixed) for r in B.corrected_keys(keys, known).collect()}
    assert got == {("haet the haet", "heat the heat", 2), ("heat3 haat", "heat3 heat", 1)}
