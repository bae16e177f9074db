"""Title search: a TF-IDF index over word unigrams and bigrams, ranked by cosine.

For N catalogue rows (a null title counts as empty):

    terms(x)   = tokens of lower(clean(x)) with 2+ characters, plus adjacent pairs
    df(t)      = movies whose terms include t
    idf(t)     = ln((1 + N) / (1 + df(t))) + 1
    w(x, t)    = count(t in x) * idf(t), scaled so each x has unit length
    similarity = sum over shared terms of w(query, t) * w(title, t)

The index is relational: a vocabulary (term, df, idf) and postings (movie_id, term, tf,
weight). A batch of queries is vectorised against the vocabulary, joined to the postings on
term and summed per (query, movie). Queries are deduplicated on their token sequence first,
since that alone fixes the query vector, so popular searches are scored once.

Common terms ("the", years) have long posting lists. Searches for the best few titles read only
the part of a list that can still matter (see best_similarities).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelift.functions.text import clean_title, terms_of, tokens
from cinelift.operators.best_titles import all_titles, best_titles
from cinelift.session import cut_lineage
from cinelift.sources.store import commit_version, latest_version, new_version


#: Similarities found by a task that scores every pair: about 700 MB.
MATCHES_PER_TASK = 40_000_000


@dataclass(frozen=True)
class TitleIndex:
    """The title index: vocabulary (term, df, idf) and postings (movie_id, term, tf, weight)."""

    vocabulary: DataFrame
    postings: DataFrame


def title_terms(movies: DataFrame) -> DataFrame:
    """(movie_id, clean_title, tokens, terms) for every catalogue row."""
    toks = tokens("title")
    return movies.select(
        "movie_id", clean_title("title").alias("clean_title"), toks.alias("tokens")
    ).withColumn("terms", terms_of(F.col("tokens")))


def catalogue_size(movies: DataFrame) -> Column:
    """N as a scalar subquery: no driver round trip and no cross join."""
    return movies.select(F.count(F.lit(1))).scalar()


def vocabulary(movies: DataFrame) -> DataFrame:
    """(term, df, idf) over the whole catalogue."""
    n = catalogue_size(movies)
    per_movie = title_terms(movies).select(
        "movie_id", F.explode(F.array_distinct("terms")).alias("term")
    )
    return (
        per_movie.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", F.log((1 + n) / (1 + F.col("df"))) + 1)
    )


def unit_weights(tf: DataFrame, vocab: DataFrame, key: str) -> DataFrame:
    """(key, term, tf, weight): tf * idf scaled to unit length per key; unknown terms drop."""
    w = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(w * w).over(Window.partitionBy(key)))
    return tf.join(vocab.select("term", "idf"), "term").select(
        key, "term", "tf", (w / norm).alias("weight")
    )


def term_counts(df: DataFrame, key: str, terms_col: Column) -> DataFrame:
    """(key, term, tf): how often each term occurs in each row's term list."""
    return (
        df.select(key, F.explode(terms_col).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def postings(movies: DataFrame, vocab: DataFrame) -> DataFrame:
    """(movie_id, term, tf, weight): unit-length title vectors; term-less titles have none."""
    tf = term_counts(title_terms(movies), "movie_id", F.col("terms"))
    return unit_weights(tf, vocab, "movie_id")


def build_index(movies: DataFrame) -> TitleIndex:
    vocab = vocabulary(movies)
    return TitleIndex(vocab, postings(movies, vocab))


def search_key(text: Column | str) -> Column:
    """The token sequence of a text, which alone fixes its query vector."""
    return F.array_join(tokens(text), " ")


def query_vectors(queries: DataFrame, index: TitleIndex) -> DataFrame:
    """(qid, term, wq): unit-length query vectors over the index's known terms.

    queries: (qid, key), one row per distinct key (a token sequence, see search_key).
    """
    qtf = term_counts(
        queries.select("qid", "key"), "qid", terms_of(F.split(F.col("key"), " "))
    ).where(F.col("term") != "")
    return unit_weights(qtf, index.vocabulary, "qid").select(
        "qid", "term", F.col("weight").alias("wq")
    )


def similarities(
    queries: DataFrame, index: TitleIndex, pairs_per_cell: int = MATCHES_PER_TASK
) -> DataFrame:
    """queries with movie_id and similarity, a row for every query and movie sharing a term.

    queries: (qid, key) with a compact numeric qid per distinct key, and any columns to keep. The key, a
    text that can run to thousands of characters, is left out. A task finds pairs_per_cell rows or so,
    which are not shuffled (see ``best_titles``).
    """
    return all_titles(queries.drop("key"), query_vectors(queries, index), index.postings, pairs_per_cell)


def best_similarities(queries: DataFrame, index: TitleIndex, k: int, trust: float = 1.0) -> DataFrame:
    """(qid, movie_id, similarity) for all titles that can be among a query's k best, and few more.

    Exact, yet no row is written for a query and a title that is not among the best (see
    ``best_titles``). trust below 1 counts on only that share of what a title's other terms could add
    at most, which may lose titles near the k-th place.
    """
    return best_titles(query_vectors(queries, index), index.postings, k, trust)


def _rank_order() -> Window:
    return Window.partitionBy("qid").orderBy(
        F.round("similarity", 9).desc(), F.col("movie_id").asc()
    )


def lowest_ids(movies: DataFrame, k: int) -> Column:
    """The k lowest movie ids as an array-valued scalar subquery (k values, however big N)."""
    return (
        movies.select("movie_id")
        .orderBy("movie_id")
        .limit(k)
        .agg(F.sort_array(F.collect_list("movie_id")))
        .scalar()
    )


def top_k(
    sims: DataFrame,
    queries: DataFrame,
    movies: DataFrame,
    k: int = 5,
    pad: bool = True,
) -> DataFrame:
    """(qid, rank, movie_id, similarity): the k best movies per query.

    Order is similarity rounded to 9 decimals descending, then movie_id. With pad, queries
    with fewer than k matches are filled with the lowest-id movies at similarity 0, which is
    what ranking every movie would give: the k lowest ids always hold enough non-matches.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = (
        sims.withColumn("rank", F.row_number().over(_rank_order()))
        .where(F.col("rank") <= k)
        .drop("rank")
    )
    if pad:
        fill = queries.select(
            "qid",
            F.explode(lowest_ids(movies, k)).alias("movie_id"),
            F.lit(0.0).alias("similarity"),
        )
        best = best.unionByName(fill).groupBy("qid", "movie_id").agg(
            F.max("similarity").alias("similarity")
        )
    return (
        best.withColumn("rank", F.row_number().over(_rank_order()))
        .where(F.col("rank") <= k)
        .select("qid", "rank", "movie_id", "similarity")
    )


def distinct_queries(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(texts_keyed (text, qid), queries (qid, key)) for a table with a ``text`` column.

    Each distinct token sequence gets one numeric qid. The id table is checkpointed to the
    shared folder, so every later use reads the same ids (and the lineage is cut).
    """
    keyed = texts.select("text", search_key("text").alias("key")).distinct()
    queries = cut_lineage(
        keyed.select("key").distinct().withColumn("qid", F.monotonically_increasing_id())
    )
    return keyed.join(queries, "key").select("text", "qid"), queries


def search(
    texts: DataFrame,
    index: TitleIndex,
    movies: DataFrame,
    k: int = 5,
    pad: bool = True,
    trust: float = 1.0,
) -> DataFrame:
    """(text, rank, movie_id, similarity) for a table with a ``text`` column.

    Each distinct token sequence is scored once; results are joined back to the texts. trust: see
    best_similarities.
    """
    keyed, queries = distinct_queries(texts)
    ranked = top_k(best_similarities(queries, index, k, trust), queries, movies, k, pad)
    return keyed.join(ranked, "qid").select("text", "rank", "movie_id", "similarity")


def catalogue_mark(movies: DataFrame) -> str:
    """A short text that changes with the ids or titles of the catalogue (one row is read back)."""
    each = F.xxhash64("movie_id", "title").cast("decimal(38,0)")
    n, total = movies.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{n}:{total}"


def store_index(index: TitleIndex, folder: str, content: str | None = None) -> str:
    """Write vocabulary and postings as a new version and publish it when both are written."""
    spark = index.vocabulary.sparkSession
    version = new_version()
    index.vocabulary.write.parquet(f"{folder}/{version}/vocabulary")
    index.postings.write.parquet(f"{folder}/{version}/postings")
    commit_version(spark, folder, version, content)
    return version


def load_index(spark, folder: str, content: str | None = None) -> TitleIndex:
    """The newest published title index under folder (of that catalogue content, if given)."""
    version = latest_version(spark, folder, content)
    return TitleIndex(
        spark.read.parquet(f"{folder}/{version}/vocabulary"),
        spark.read.parquet(f"{folder}/{version}/postings"),
    )
