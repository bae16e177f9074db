"""Title search jobs over the raw tables: the index, logged searches and their answers.

The ``*_SQL`` constants state each result in DuckDB's dialect for tests. The search SQL ranks
every movie for every query (a full product, fine for a test at small scale); the Spark jobs
never do that, see ``cinelift.operators.search``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.functions.text import display_title, genre_tags, strip_ws, too_short
from cinelift.operators import search as S
from cinelift.operators.skew import lookup
from cinelift.plans.sqltext import strip
from cinelift.session import shared_dir
from cinelift.sources import tables

K = 5


def gate_queries(requests: DataFrame) -> DataFrame:
    """(query_id, status, stripped): one row per query_id; short queries are not run."""
    return requests.dropDuplicates(["query_id"]).select(
        "query_id",
        F.when(too_short("query"), F.lit("too_short")).otherwise(F.lit("ok")).alias("status"),
        strip_ws("query").alias("stripped"),
    )


def answer_searches(
    gated: DataFrame, index: S.TitleIndex, movies: DataFrame, k: int = K, pad: bool = True,
    trust: float = 1.0,
) -> DataFrame:
    """(query_id, status, rank, movie_id, title, genres, similarity) for gated requests.

    One left join from the requests to the ranked results: an ok request without a result
    becomes not_found, a too_short one keeps its status, each with one null row.
    """
    texts = gated.where(F.col("status") == "ok").select(F.col("stripped").alias("text"))
    found = S.search(texts, index, movies, k, pad, trust)
    asked = gated.withColumn("text", F.when(F.col("status") == "ok", F.col("stripped")))
    status = F.when(
        (F.col("status") == "ok") & F.col("rank").isNull(), F.lit("not_found")
    ).otherwise(F.col("status"))
    # Titles are attached while each text has its answers once; popular texts share a few movies.
    titled = found.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
    return (
        lookup(asked, titled, "text", by="query_id")
        .select("query_id", status.alias("status"), "rank", "movie_id", "title", "genres",
                "similarity")
    )


def title_index_folder(spark: SparkSession, root: str) -> str:
    """Where the index of this catalogue is published; every build of it uses the same folder."""
    name = hashlib.sha256(tables.table_path(root, "movies").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cinelift/title_index-{name}"


def published_index(spark: SparkSession, root: str) -> S.TitleIndex:
    """The stored title index of this catalogue, which all search jobs read.

    If none was published since the catalogue last changed, it is built and published first.
    """
    movies = tables.movies(spark, root)
    folder, content = title_index_folder(spark, root), S.catalogue_mark(movies)
    try:
        return S.load_index(spark, folder, content)
    except FileNotFoundError:
        S.store_index(S.build_index(movies), folder, content)
        return S.load_index(spark, folder, content)


def _index(spark: SparkSession, root: str) -> tuple[S.TitleIndex, DataFrame]:
    return published_index(spark, root), tables.movies(spark, root)


# ---------------------------------------------------------------- jobs


def query_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which logged searches are long enough to run, and the text searched."""
    return gate_queries(tables.search_requests(spark, root))


GATE_CTE = f"""gate AS (
  SELECT query_id,
         CASE WHEN query IS NULL OR length({strip('query')}) < 3 THEN 'too_short' ELSE 'ok' END
           AS status,
         {strip('query')} AS stripped
  FROM (SELECT DISTINCT query_id, query FROM search_requests)
)"""

QUERY_GATE_SQL = f"WITH {GATE_CTE} SELECT query_id, status, stripped FROM gate"


def title_terms(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned title, tokens and index terms of every catalogue row."""
    return S.title_terms(tables.movies(spark, root))


# Terms of a text column x keyed by an id column: tokens, then adjacent pairs.
def _terms_sql(source: str, key: str, text: str) -> str:
    return f"""(
  SELECT {key}, toks,
         list_concat(toks, list_transform(range(1, len(toks)),
                     lambda i: toks[i] || ' ' || toks[i + 1])) AS terms
  FROM (SELECT {key},
               regexp_extract_all(lower(regexp_replace(coalesce({text}, ''),
                                  '[^a-zA-Z0-9 ]', '', 'g')), '[a-z0-9]{{2,}}') AS toks
        FROM {source})
)"""


TITLE_TERMS_SQL = f"""
SELECT m.movie_id, regexp_replace(coalesce(m.title, ''), '[^a-zA-Z0-9 ]', '', 'g') AS clean_title,
       t.toks AS tokens, t.terms
FROM movies m JOIN {_terms_sql('movies', 'movie_id', 'title')} t USING (movie_id)"""


INDEX_CTES = f"""mterms AS (
  SELECT movie_id, unnest(terms) AS term FROM {_terms_sql('movies', 'movie_id', 'title')}
),
vocab AS (
  SELECT term, count(DISTINCT movie_id) AS df,
         ln((1 + (SELECT count(*) FROM movies)) / (1 + count(DISTINCT movie_id))) + 1 AS idf
  FROM mterms GROUP BY term
),
post AS (
  SELECT movie_id, term, tf,
         tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY movie_id)) AS weight
  FROM (SELECT movie_id, term, count(*) AS tf FROM mterms GROUP BY movie_id, term)
  JOIN vocab USING (term)
)"""


def title_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Index vocabulary: every term with its document frequency and smoothed idf."""
    return S.vocabulary(tables.movies(spark, root))


TITLE_VOCABULARY_SQL = f"WITH {INDEX_CTES} SELECT term, df, idf FROM vocab"


def title_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length weighted term vectors of all titles, as postings."""
    movies = tables.movies(spark, root)
    return S.postings(movies, S.vocabulary(movies)).select("movie_id", "term", "tf", "weight")


TITLE_VECTORS_SQL = f"WITH {INDEX_CTES} SELECT movie_id, term, tf, weight FROM post"


def search_sql_ctes(queries_cte: str, k: int, pad: bool) -> str:
    """CTEs ending in `found` (qid, rank, movie_id, similarity) for queries (qid, text)."""
    scored = (
        """all_scored AS (
  SELECT q.qid, m.movie_id, coalesce(s.similarity, 0.0) AS similarity
  FROM queries q CROSS JOIN movies m
  LEFT JOIN sims s ON s.qid = q.qid AND s.movie_id = m.movie_id
)"""
        if pad
        else "all_scored AS (SELECT qid, movie_id, similarity FROM sims)"
    )
    return f"""{INDEX_CTES},
{queries_cte},
qtf AS (
  SELECT qid, term, count(*) AS tf
  FROM (SELECT qid, unnest(terms) AS term FROM {_terms_sql('queries', 'qid', 'text')})
  GROUP BY qid, term
),
qvec AS (
  SELECT qid, term, tf * idf / sqrt(sum((tf * idf) * (tf * idf)) OVER (PARTITION BY qid)) AS w
  FROM qtf JOIN vocab USING (term)
),
sims AS (
  SELECT qid, movie_id, sum(w * weight) AS similarity
  FROM qvec JOIN post USING (term) GROUP BY qid, movie_id
),
{scored},
found AS (
  SELECT * FROM (
    SELECT qid, movie_id, similarity,
           CAST(row_number() OVER (PARTITION BY qid
                ORDER BY round(similarity, 9) DESC, movie_id) AS INTEGER) AS rank
    FROM all_scored)
  WHERE rank <= {k}
)"""


def _title_search_sql(pad: bool) -> str:
    queries = "queries AS (SELECT query_id AS qid, stripped AS text FROM gate WHERE status = 'ok')"
    return f"""WITH {GATE_CTE},
{search_sql_ctes(queries, K, pad)}
SELECT g.query_id,
       CASE WHEN g.status = 'ok' AND r.rank IS NULL THEN 'not_found' ELSE g.status END
         AS status,
       r.rank, r.movie_id, m.title, m.genres, r.similarity
FROM gate g
LEFT JOIN found r ON r.qid = g.query_id
LEFT JOIN movies m ON m.movie_id = r.movie_id"""


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar titles for every logged search, zero-score rows filling."""
    index, movies = _index(spark, root)
    return answer_searches(query_gate(spark, root), index, movies, K, pad=True)


TITLE_SEARCH_SQL = _title_search_sql(True)


def title_search_matches_only(spark: SparkSession, root: str) -> DataFrame:
    """Up to five titles sharing a term with each logged search; no zero-score filler."""
    index, movies = _index(spark, root)
    return answer_searches(query_gate(spark, root), index, movies, K, pad=False)


TITLE_SEARCH_MATCHES_ONLY_SQL = _title_search_sql(False)


def query_title_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct searched text scored against every title it shares a term with."""
    index, _ = _index(spark, root)
    texts = (
        query_gate(spark, root)
        .where(F.col("status") == "ok")
        .select(F.col("stripped").alias("query"))
        .distinct()
    )
    keyed, queries = S.distinct_queries(texts.select(F.col("query").alias("text")))
    # The texts of a search go along with it, since there are far fewer searches than similarities.
    spelled = queries.join(keyed.groupBy("qid").agg(F.collect_list("text").alias("texts")), "qid")
    return S.similarities(spelled, index).select(F.explode("texts").alias("query"), "movie_id", "similarity")


QUERY_TITLE_SIMILARITY_SQL = f"""WITH {GATE_CTE},
{search_sql_ctes("queries AS (SELECT DISTINCT stripped AS qid, stripped AS text FROM gate WHERE status = 'ok')", K, False)}
SELECT qid AS query, movie_id, similarity FROM sims"""


def best_title_match(spark: SparkSession, root: str) -> DataFrame:
    """The single best title for every ok search: the seed of free-text recommendation."""
    index, movies = _index(spark, root)
    return (
        answer_searches(query_gate(spark, root), index, movies, k=1, pad=True)
        .where(F.col("status") == "ok")
        .select("query_id", "movie_id", "similarity")
    )


BEST_TITLE_MATCH_SQL = f"""WITH {GATE_CTE},
{search_sql_ctes("queries AS (SELECT query_id AS qid, stripped AS text FROM gate WHERE status = 'ok')", 1, True)}
SELECT qid AS query_id, movie_id, similarity FROM found"""


def title_self_search(spark: SparkSession, root: str) -> DataFrame:
    """Search the catalogue with every catalogue title (throughput and near duplicates)."""
    index, movies = _index(spark, root)
    queries = movies.where(~too_short("title")).select(
        F.col("movie_id").alias("query_movie_id"), strip_ws("title").alias("text")
    )
    found = S.search(queries.select("text"), index, movies, K, pad=True)
    return queries.join(found, "text").select("query_movie_id", "rank", "movie_id", "similarity")


TITLE_SELF_SEARCH_SQL = f"""WITH {search_sql_ctes(
    "queries AS (SELECT movie_id AS qid, " + strip("title") + " AS text FROM movies "
    "WHERE title IS NOT NULL AND length(" + strip("title") + ") >= 3)", K, True)}
SELECT qid AS query_movie_id, rank, movie_id, similarity FROM found"""


def movie_display_fields(spark: SparkSession, root: str) -> DataFrame:
    """Display title without its year, and the genre tags of each movie card."""
    return tables.movies(spark, root).select(
        "movie_id",
        display_title("title").alias("display_title"),
        genre_tags("genres").alias("genre_tags"),
    )


MOVIE_DISPLAY_FIELDS_SQL = f"""
SELECT movie_id,
       regexp_replace(title, '[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]*\\([0-9]{{4}}\\)$', '') AS display_title,
       CASE WHEN genres IS NULL OR genres = '' OR genres = '(no genres listed)'
            THEN ['Uncategorized'] ELSE string_split(genres, '|') END AS genre_tags
FROM movies"""
