import math
import time

import pytest
from pyspark.sql import functions as F

from cinelift.functions.text import terms_of
from cinelift.operators import search as S
from cinelift.operators.best_titles import best_titles
from cinelift.plans import search as P
from tests.oracle import assert_same, duck

JOBS = [
    (P.query_gate, P.QUERY_GATE_SQL),
    (P.title_terms, P.TITLE_TERMS_SQL),
    (P.title_vocabulary, P.TITLE_VOCABULARY_SQL),
    (P.title_vectors, P.TITLE_VECTORS_SQL),
    (P.title_search, P.TITLE_SEARCH_SQL),
    (P.title_search_matches_only, P.TITLE_SEARCH_MATCHES_ONLY_SQL),
    (P.query_title_similarity, P.QUERY_TITLE_SIMILARITY_SQL),
    (P.best_title_match, P.BEST_TITLE_MATCH_SQL),
    (P.title_self_search, P.TITLE_SELF_SEARCH_SQL),
    (P.movie_display_fields, P.MOVIE_DISPLAY_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder, sf001, odd):
    root = sf001 if folder == "sf0.01" else odd
    assert_same(job(spark, root), duck(root), sql)


# Fixture C: a seven-title catalogue with a trailing space, a token-less title and quotes.
CATALOGUE_C = [
    (1, "Red Harbor (1999)", "Crime|Drama"),
    (2, "Red Harbor 2 (2003)", "Crime"),
    (3, "Harbor, The (1999)", "Drama"),
    (4, "Night-Owl (2010)", "Comedy|Romance"),
    (5, "Café of the Night (1987) ", "(no genres listed)"),
    (6, "Q", None),
    (7, 'The "Red", Red Line (2003)', "War"),
]

EXPECTED_C = {
    "red harbor": [(1, 0.707823), (2, 0.707823), (7, 0.269898)],
    "Red Harbor 2": [(1, 0.707823), (2, 0.707823), (7, 0.269898)],
    "Red Harbor (1999)": [(1, 1.0), (2, 0.501014), (3, 0.337142)],
    "red zzz harbor": [(1, 0.545393), (2, 0.545393), (7, 0.350279)],
    "night-owl": [(4, 0.577350)],
    "night owl": [(5, 0.342928)],
    "the": [(3, 0.369071), (7, 0.247685), (5, 0.243318)],
    "harb": [],
}


@pytest.fixture(scope="module")
def catalogue_c(spark):
    return spark.createDataFrame(CATALOGUE_C, "movie_id long, title string, genres string")


def _search(spark, movies, texts, k, pad):
    index = S.build_index(movies)
    q = spark.createDataFrame([(t,) for t in texts], "text string")
    out = {}
    for r in S.search(q, index, movies, k, pad).collect():
        out.setdefault(r.text, []).append((r.rank, r.movie_id, r.similarity))
    return {t: [(m, s) for _, m, s in sorted(v)] for t, v in out.items()}


def test_fixture_c_matches_only(spark, catalogue_c):
    got = _search(spark, catalogue_c, list(EXPECTED_C), 3, pad=False)
    for text, want in EXPECTED_C.items():
        have = got.get(text, [])
        assert [m for m, _ in have] == [m for m, _ in want], text
        for (_, s), (_, w) in zip(have, want):
            assert s == pytest.approx(w, abs=1e-6), text


def test_fixture_c_padding(spark, catalogue_c):
    got = _search(spark, catalogue_c, ["night-owl", "harb", "!!!"], 3, pad=True)
    assert [m for m, _ in got["night-owl"]] == [4, 1, 2]
    assert got["harb"] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert got["!!!"] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_vectors_have_unit_length(spark, sf001):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    p = S.build_index(movies).postings
    norms = p.groupBy("movie_id").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    bad = norms.where(F.abs(F.col("n2") - 1) > 1e-9).count()
    assert bad == 0


def test_term_slicing_changes_nothing(spark, sf001):
    movies = spark.read.parquet(f"{sf001}/movies.parquet")
    index = S.build_index(movies)
    texts = spark.read.parquet(f"{sf001}/search_requests.parquet").select(
        F.col("query").alias("text")
    )
    _, queries = S.distinct_queries(texts.where(F.col("text").isNotNull()))
    a = S.similarities(queries, index).select("qid", "movie_id", F.round("similarity", 12))
    b = S.similarities(queries, index, pairs_per_cell=20).select(
        "qid", "movie_id", F.round("similarity", 12)
    )
    assert sorted(a.collect()) == sorted(b.collect())


def test_all_similarities_keep_columns_of_searches(spark):
    # 2,000 titles have the word: 4,000 matches of two searches.
    movies = spark.range(2000).selectExpr("id AS movie_id", "concat('River ', id + 10000) AS title")
    texts = spark.createDataFrame([("river",), ("river 10007",), ("zzzz",)], "text string")
    _, queries = S.distinct_queries(texts)
    got = S.similarities(queries.withColumn("asked", F.col("key")), S.build_index(movies))
    assert got.columns == ["qid", "asked", "movie_id", "similarity"]
    assert {r.asked: r["count"] for r in got.groupBy("asked").count().collect()} == {"river": 2000, "river 10007": 2000}


def test_title_terms_edge_cases(spark):
    rows = [(1, "Café of the Night (1987) "), (2, None), (3, "Night-Owl"), (4, "a b cd e fg")]
    df = spark.createDataFrame(rows, "movie_id long, title string")
    got = {r.movie_id: r for r in S.title_terms(df).collect()}
    assert got[1].clean_title == "Caf of the Night 1987 "
    assert got[1].terms == ["caf", "of", "the", "night", "1987", "caf of", "of the",
                            "the night", "night 1987"]
    assert got[2].clean_title == "" and got[2].terms == []
    assert got[3].tokens == ["nightowl"]
    assert got[4].terms == ["cd", "fg", "cd fg"]


def test_idf_formula(spark, catalogue_c):
    v = {r.term: r for r in S.vocabulary(catalogue_c).collect()}
    assert v["red"].df == 3
    assert v["red"].idf == pytest.approx(math.log(8 / 4) + 1)


@pytest.mark.parametrize("k", [1, 5])
def test_bounded_search_equals_scoring_every_pair(spark, sf0001, k):
    movies = P.tables.movies(spark, sf0001)
    index = S.build_index(movies)
    asked = ["the", "the of", "of the night", "zzzz", "the unknownword", "", "a b c"]
    texts = spark.createDataFrame([(t,) for t in asked], "text string").union(
        movies.select(F.coalesce("title", F.lit(""))))
    _, queries = S.distinct_queries(texts)
    best = lambda sims: {(r.qid, r.rank): (r.movie_id, round(r.similarity, 9))
                         for r in S.top_k(sims, queries, movies, k).collect()}
    assert best(S.best_similarities(queries, index, k)) == best(S.similarities(queries, index))


@pytest.mark.parametrize("k", [1, 5])
@pytest.mark.parametrize("long_list", [2, 20])
def test_titles_reached_by_common_words_alone_are_found(spark, sf0001, k, long_list):
    movies = P.tables.movies(spark, sf0001)
    index = S.build_index(movies)
    titles = [r.title for r in movies.where("title IS NOT NULL").orderBy("movie_id").limit(120).collect()]
    # Made up for the test: words in another order, so that no pair of words matches, and texts of many titles.
    asked = [" ".join(reversed(t.split())) for t in titles] + [" ".join(titles[i : i + 40]) for i in range(0, 120, 10)]
    _, queries = S.distinct_queries(spark.createDataFrame([(t,) for t in ["the", "of the", *asked]], "text string"))
    got = best_titles(S.query_vectors(queries, index), index.postings, k, long_list=long_list)
    rows = lambda sims: sorted(S.top_k(sims, queries, movies, k, pad=False).select("qid", "rank", "movie_id").collect())
    assert rows(got) == rows(S.similarities(queries, index))


def test_words_of_a_very_long_search_are_paired_in_one_pass(spark):
    # Made up for the test. Splitting the text anew for each of its words would take minutes.
    text = " ".join(f"w{i}" for i in range(60_000))
    df = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    n, last = df.select(terms_of(F.split("text", " ")).alias("t")).select(F.size("t"), F.element_at("t", -1)).first()
    assert (n, last) == (119_999, "w59998 w59999")
    assert time.monotonic() - start < 30


def test_common_word_returns_only_the_best_titles(spark):
    # Every title has the word, and equal weights: all of them tie for the first places.
    movies = spark.range(2000).selectExpr("id AS movie_id", "concat('River ', id + 10000) AS title")
    _, queries = S.distinct_queries(spark.createDataFrame([("river",), ("river 10007",)], "text string"))
    index = S.build_index(movies)
    got = S.best_similarities(queries, index, 5).join(queries, "qid").collect()
    assert sorted(r.movie_id for r in got if r.key == "river") == [0, 1, 2, 3, 4]
    assert sorted(r.movie_id for r in got if r.key != "river") == [0, 1, 2, 3, 7]
    # Blocks of titles have their own best ones; the best of all are among them.
    blocks = best_titles(S.query_vectors(queries, index), index.postings, 5, words_per_block=1500)
    assert 10 < blocks.count() <= 50
    rows = lambda sims: sorted(S.top_k(sims, queries, movies, 5).select("qid", "rank", "movie_id").collect())
    assert rows(blocks) == rows(S.similarities(queries, index))
