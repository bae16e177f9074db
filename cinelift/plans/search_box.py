"""Help while typing a title: suggestions for what visitors typed, and corrections of misspelled searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelift.functions.text import strip_ws
from cinelift.operators import lift
from cinelift.operators import search as S
from cinelift.operators.skew import balanced_join, lookup
from cinelift.plans.recommend import likes_of
from cinelift.plans.search import GATE_CTE, published_index, query_gate, search_sql_ctes
from cinelift.plans.sqltext import LIKES_CTE, strip
from cinelift.session import cut_lineage, new_output_dir
from cinelift.sources import tables
from cinelift.sources.store import write_table

#: Texts are suggested for from this many characters on; titles are found by pieces of this length.
PIECE = 3
SUGGESTIONS = 5


def _pieces(text: str) -> Column:
    """The distinct runs of PIECE characters in a text of at least PIECE characters."""
    starts = F.sequence(F.lit(1), F.length(text) - (PIECE - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(PIECE))))


def titles_containing(texts: DataFrame, movies: DataFrame) -> DataFrame:
    """(qid, movie_id) for every text (qid, text) and movie whose title contains it, ignoring the
    title's case.

    A title that contains a text has all of its pieces, so a text is compared only with the titles
    that have its rarest piece. Texts with a piece that no title has are done at once.
    """
    titles = cut_lineage(movies.select("movie_id", F.lower("title").alias("lower_title")).where(F.length("lower_title") >= PIECE))
    longest = titles.select(F.max(F.length("lower_title"))).scalar()
    listed = titles.select("movie_id", "lower_title", F.explode(_pieces("lower_title")).alias("piece"))
    used = listed.groupBy("piece").agg(F.count("*").alias("titles"))
    own = texts.where(F.length("text").between(PIECE, longest)).select("qid", "text", F.explode(_pieces("text")).alias("piece"))
    rarest = (
        lookup(own, used, "piece", by="qid", answers_per_key=1)
        .groupBy("qid", "text").agg(F.min(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "piece")).alias("rarest"))
        .where("rarest.titles > 0").select("qid", "text", "rarest.piece")
    )
    pairs = balanced_join(listed, cut_lineage(rarest), "piece", "movie_id", "qid")
    return pairs.where(F.contains("lower_title", "text")).select("qid", "movie_id")


def search_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For every text typed into the search box, the five most liked movies whose title contains it, and
    how many titles do; written as a table and returned as written."""
    movies = tables.movies(spark, root).select("movie_id", "title")
    typed = tables.key_events(spark, root).select(F.lower(strip_ws("text")).alias("text")).distinct()
    texts = cut_lineage(typed.where(F.length("text") >= PIECE).withColumn("qid", F.monotonically_increasing_id()))
    likers = lift.item_like_counts(likes_of(spark, root)).select("movie_id", "likers")
    liked = movies.join(likers, "movie_id", "left").fillna(0, ["likers"])

    found = cut_lineage(lookup(titles_containing(texts, movies), liked.select("movie_id", "likers"), "movie_id", by="qid", answers_per_key=1))
    best = Window.partitionBy("qid").orderBy(F.desc("likers"), "movie_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS)
    matches = found.groupBy("qid").agg(F.count("*").alias("matches"))
    shown = lookup(ranked.join(matches, "qid").join(texts, "qid"), movies, "movie_id", by="qid", answers_per_key=1)
    return write_table(shown.select("text", "rank", "movie_id", "title", "likers", "matches"), new_output_dir(spark, "search_suggestions"))


SEARCH_SUGGESTIONS_SQL = f"""WITH {LIKES_CTE},
typed AS (SELECT DISTINCT lower({strip('text')}) AS text FROM key_events WHERE length(lower({strip('text')})) >= 3),
likers AS (SELECT movie_id, count(*) AS likers FROM likes GROUP BY movie_id),
hits AS (
  SELECT t.text, m.movie_id, m.title, coalesce(l.likers, 0) AS likers, count(*) OVER (PARTITION BY t.text) AS matches,
         row_number() OVER (PARTITION BY t.text ORDER BY coalesce(l.likers, 0) DESC, m.movie_id) AS rank
  FROM typed t JOIN movies m ON contains(lower(m.title), t.text) LEFT JOIN likers l USING (movie_id)
)
SELECT text, CAST(rank AS INTEGER) AS rank, movie_id, title, likers, matches FROM hits WHERE rank <= 5"""


def _shortened(word: str) -> Column:
    """A word and all words that come from it by dropping one character."""
    places = F.sequence(F.lit(1), F.length(word))
    without = lambda i: F.concat(F.substring(F.col(word), F.lit(1), i - 1), F.substring(F.col(word), i + 1, F.length(word)))
    return F.array_distinct(F.concat(F.array(word), F.transform(places, without)))


def _one_edit_apart(a: str, b: str) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turns a into b."""
    at = lambda i: F.substring(F.col(a), i, F.lit(1))
    swapped = lambda i: F.concat(F.substring(F.col(a), F.lit(1), i - 1), at(i + 1), at(i), F.substring(F.col(a), i + 2, F.length(a)))
    swap = (F.length(a) == F.length(b)) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == F.col(b))
    return (F.levenshtein(a, b) == 1) | ((F.col(a) != F.col(b)) & swap)


def closest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, fix): for each word (distinct), the known word one edit away with the highest df, then
    the alphabetically first. Words without one are left out.

    known: word, df. Two words one edit apart share a word that comes from each by dropping at most
    one character, so these are joined, and only words that share one are compared.
    """
    longest = known.select(F.max(F.length("word"))).scalar()
    asked = words.where(F.length("word") <= longest + 1).select("word", F.explode(_shortened("word")).alias("short"))
    titles = known.select(F.col("word").alias("fix"), "df", F.explode(_shortened("word")).alias("short"))
    return (
        asked.join(titles, "short").where(_one_edit_apart("word", "fix"))
        .groupBy("word").agg(F.min(F.struct((-F.col("df")).alias("df"), "fix"))["fix"].alias("fix"))
    )


def corrected_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """(key, corrected, n_fixed) for the searches (key: tokens joined by a space, distinct) that have a
    misspelled token with a correction. known: word, df of all title words, those with digits too."""
    numbered = cut_lineage(keys.withColumn("qid", F.monotonically_increasing_id()))
    used = numbered.select("qid", F.explode(F.array_distinct(F.split("key", " "))).alias("word"))
    odd = used.select("word").distinct().where(r"length(word) >= 3 AND word NOT RLIKE '[0-9]'").join(known, "word", "left_anti")
    fixes = cut_lineage(closest_words(odd, known.where("word NOT RLIKE '[0-9]'")))
    own = lookup(used, fixes, "word", by="qid", answers_per_key=1).where("fix IS NOT NULL").groupBy("qid").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "fix"))).alias("fixes")
    )
    tokens = F.split("key", " ")
    fixed = F.transform(tokens, lambda t: F.coalesce(F.try_element_at("fixes", t), t))
    n = F.size(F.filter(tokens, lambda t: F.map_contains_key("fixes", t)))
    return numbered.join(own, "qid").select("key", F.array_join(fixed, " ").alias("corrected"), n.alias("n_fixed"))


def search_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Logged searches with misspelled words, the words corrected, and the best match before and after."""
    movies, index = tables.movies(spark, root), published_index(spark, root)
    asked = query_gate(spark, root).where("status = 'ok'").select("query_id", S.search_key("stripped").alias("key"))
    known = index.vocabulary.where("term NOT LIKE '% %'").select(F.col("term").alias("word"), "df")
    fixed = cut_lineage(corrected_keys(asked.select("key").distinct(), known))

    texts = fixed.select(F.col("key").alias("text")).union(fixed.select("corrected"))
    best = cut_lineage(S.search(texts.distinct(), index, movies, k=1, pad=False).where("similarity > 0").select("text", "movie_id"))
    before = best.select(F.col("text").alias("key"), F.col("movie_id").alias("old_match_id"))
    after = best.select(F.col("text").alias("corrected"), F.col("movie_id").alias("match_id"))
    answers = fixed.join(before, "key", "left").join(after, "corrected", "left")
    return balanced_join(asked, answers, "key", "query_id", "corrected").select("query_id", "corrected", "n_fixed", "old_match_id", "match_id")


SEARCH_CORRECTIONS_SQL = f"""WITH {GATE_CTE},
asked AS (
  SELECT query_id, regexp_extract_all(lower(regexp_replace(stripped, '[^a-zA-Z0-9 ]', '', 'g')), '[a-z0-9]{{2,}}') AS toks
  FROM gate WHERE status = 'ok'
),
known AS (
  SELECT word, count(*) AS df FROM (
    SELECT DISTINCT movie_id, unnest(regexp_extract_all(lower(regexp_replace(title, '[^a-zA-Z0-9 ]', '', 'g')), '[a-z0-9]{{2,}}')) AS word
    FROM movies)
  GROUP BY word
),
odd AS (
  SELECT DISTINCT word FROM (SELECT unnest(toks) AS word FROM asked)
  WHERE length(word) BETWEEN 3 AND 100 AND NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM known)
),
fixes AS (
  SELECT o.word, k.word AS fix, row_number() OVER (PARTITION BY o.word ORDER BY k.df DESC, k.word) AS place
  FROM odd o JOIN known k ON damerau_levenshtein(o.word, k.word) = 1 AND NOT regexp_matches(k.word, '[0-9]')
),
placed AS (SELECT query_id, unnest(toks) AS word, generate_subscripts(toks, 1) AS at FROM asked),
fixed AS (
  SELECT p.query_id, string_agg(coalesce(f.fix, p.word), ' ' ORDER BY p.at) AS corrected, count(f.fix) AS n_fixed
  FROM placed p LEFT JOIN fixes f ON f.word = p.word AND f.place = 1 GROUP BY p.query_id HAVING count(f.fix) > 0
),
{search_sql_ctes('''queries AS (
  SELECT 'old' || query_id AS qid, stripped AS text FROM gate WHERE query_id IN (SELECT query_id FROM fixed)
  UNION ALL SELECT 'new' || query_id, corrected FROM fixed)''', 1, False)}
SELECT x.query_id, x.corrected, CAST(x.n_fixed AS INTEGER) AS n_fixed, o.movie_id AS old_match_id, n.movie_id AS match_id
FROM fixed x LEFT JOIN found o ON o.qid = 'old' || x.query_id AND o.similarity > 0
LEFT JOIN found n ON n.qid = 'new' || x.query_id"""
