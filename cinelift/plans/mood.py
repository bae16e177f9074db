"""Mood and chat jobs: parse request bodies, pick candidates, build prompts, get replies.

The mood endpoint turns "how I feel" (plus an optional mood and movie) into a prompt with a
short list of candidate movies; the chat endpoint sends one mood-prefixed message. Jobs that
call the language model take a backend factory from the caller and a folder where replies are
stored, so a rerun never pays for a reply twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.functions.text import too_short
from cinelift.operators import completion as C
from cinelift.operators import prompts as PR
from cinelift.operators import search as S
from cinelift.operators.skew import lookup
from cinelift.plans.search import published_index, search_sql_ctes
from cinelift.plans.sqltext import strip
from cinelift.session import cut_lineage, new_output_dir
from cinelift.sources import tables
from cinelift.sources.requests import parse_chat_requests, parse_mood_requests

WORDING = PR.PromptWording()
DEFAULT_QUERY = "the"  # searched when a mood request names no usable movie
NAMED_K = 5
DEFAULT_K = 10


def mood_request_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields and a status for every mood request body."""
    return parse_mood_requests(tables.mood_requests(spark, root), tables.mood_presets(spark, root))


def _ok_mood(spark: SparkSession, root: str) -> DataFrame:
    return mood_request_parse(spark, root).where(F.col("status") == "ok")


def mood_messages(parsed_ok: DataFrame) -> DataFrame:
    """(request_id, message): the preset-filled text with the chosen mood in front."""
    return parsed_ok.select(
        "request_id", PR.mood_prefixed(F.col("text"), F.col("mood")).alias("message")
    )


def mood_message_text(spark: SparkSession, root: str) -> DataFrame:
    """Final user text of every valid mood request."""
    return mood_messages(_ok_mood(spark, root))


def candidates_for(parsed_ok: DataFrame, index: S.TitleIndex, movies: DataFrame) -> DataFrame:
    """(request_id, rank, movie_id, title, genres): the movies placed in each prompt.

    A usable movie name (3+ characters after stripping) is searched with k = 5; otherwise the
    default query with k = 10. Every distinct text is searched once with k = 10 and trimmed
    per request afterwards, so the default query's list is computed a single time.
    """
    named = F.col("movie").isNotNull() & ~too_short("movie")
    asks = parsed_ok.select(
        "request_id",
        F.when(named, F.col("movie")).otherwise(F.lit(DEFAULT_QUERY)).alias("text"),
        F.when(named, F.lit(NAMED_K)).otherwise(F.lit(DEFAULT_K)).alias("k"),
    )
    found = S.search(asks.select("text"), index, movies, DEFAULT_K, pad=True)
    titled = found.join(movies.select("movie_id", "title", "genres"), "movie_id")
    return (
        lookup(asks, titled, "text", by="request_id")
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", "rank", "movie_id", "title", "genres")
    )


def _candidates(spark: SparkSession, root: str, parsed_ok: DataFrame) -> DataFrame:
    movies = tables.movies(spark, root)
    return candidates_for(parsed_ok, published_index(spark, root), movies)


def mood_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate movies of every valid mood request."""
    return _candidates(spark, root, _ok_mood(spark, root))


def mood_context_block(spark: SparkSession, root: str) -> DataFrame:
    """The title-and-genres text block of every valid mood request."""
    return PR.context_blocks(mood_candidates(spark, root))


def mood_prompt_table(
    parsed_ok: DataFrame, candidates: DataFrame, wording: PR.PromptWording = WORDING
) -> DataFrame:
    """(request_id, roles, context, user_text, prompt) for valid mood requests."""
    ctx = PR.context_blocks(candidates)
    prompt = PR.mood_prompt(F.col("context"), F.col("user_text"), wording)
    return (
        mood_messages(parsed_ok)
        .withColumnRenamed("message", "user_text")
        .join(ctx.select("request_id", "context"), "request_id", "left")
        .select("request_id", "context", "user_text", prompt.alias("prompt"))
        .select("request_id", PR.roles_of(F.col("prompt")).alias("roles"), "context",
                "user_text", "prompt")
    )


def mood_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The ordered messages for the model for every valid mood request."""
    ok = _ok_mood(spark, root)
    return mood_prompt_table(ok, _candidates(spark, root, ok))


def prompt_completion(
    spark: SparkSession,
    root: str,
    make_backend: C.BackendFactory,
    folder: str | None = None,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    """Replies for every mood prompt, stored in folder (a fresh one when not given)."""
    folder = folder or new_output_dir(spark, "mood_replies")
    return C.complete_once(mood_prompts(spark, root), make_backend, folder, settings)


def completion_retry(
    spark: SparkSession,
    root: str,
    make_backend: C.BackendFactory,
    folder: str,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    """Send the failed prompts of the replies stored in folder once more; the new replies replace
    the failed ones there."""
    return C.retry_failed(mood_prompts(spark, root), make_backend, folder, settings)


def mood_answers(
    parsed: DataFrame,
    candidates: DataFrame,
    make_backend: C.BackendFactory,
    folder: str,
    wording: PR.PromptWording = WORDING,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    """(request_id, status, message, candidates, reply, error) for parsed mood requests."""
    ok = parsed.where(F.col("status") == "ok")
    candidates = cut_lineage(candidates)  # used in the prompts and in the answers
    prompts = mood_prompt_table(ok, candidates, wording)
    replies = C.complete_once(prompts, make_backend, folder, settings)
    listed = candidates.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id", "title", "genres"))).alias(
            "candidates"
        )
    )
    return (
        parsed.select("request_id", "status")
        .join(mood_messages(ok), "request_id", "left")
        .join(listed, "request_id", "left")
        .join(replies, "request_id", "left")
        .select("request_id", "status", "message", "candidates", "reply", "error")
    )


def mood_recommend(
    spark: SparkSession,
    root: str,
    make_backend: C.BackendFactory,
    folder: str | None = None,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    """Every mood request end to end; only ok requests reach the backend."""
    parsed = mood_request_parse(spark, root)
    cands = _candidates(spark, root, parsed.where(F.col("status") == "ok"))
    folder = folder or new_output_dir(spark, "mood_recommend")
    return mood_answers(parsed, cands, make_backend, folder, WORDING, settings)


# ---------------------------------------------------------------- chat


def chat_request_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields and a status for every chat request id."""
    return parse_chat_requests(tables.chat_requests(spark, root))


def chat_prompt_table(parsed: DataFrame, wording: PR.PromptWording = WORDING) -> DataFrame:
    """(request_id, roles, user_content, prompt) for valid chat requests."""
    content = PR.mood_prefixed(F.col("message"), F.col("mood"))
    return (
        parsed.where(F.col("status") == "ok")
        .select("request_id", content.alias("user_content"))
        .withColumn("prompt", PR.chat_prompt(F.col("user_content"), wording))
        .select("request_id", PR.roles_of(F.col("prompt")).alias("roles"), "user_content",
                "prompt")
    )


def chat_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Messages for the model for every valid chat request (no history, no movie list)."""
    return chat_prompt_table(chat_request_parse(spark, root))


def chat_answers(
    parsed: DataFrame,
    make_backend: C.BackendFactory,
    folder: str,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    prompts = chat_prompt_table(parsed)
    replies = C.complete_once(prompts, make_backend, folder, settings)
    return (
        parsed.select("request_id", "status")
        .join(prompts.select("request_id", F.col("user_content").alias("message")),
              "request_id", "left")
        .join(replies, "request_id", "left")
        .select("request_id", "status", "message", "reply", "error")
    )


def chat_reply(
    spark: SparkSession,
    root: str,
    make_backend: C.BackendFactory,
    folder: str | None = None,
    settings: C.CompletionSettings = C.CompletionSettings(),
) -> DataFrame:
    """One stateless reply per distinct chat request id."""
    folder = folder or new_output_dir(spark, "chat_reply")
    return chat_answers(chat_request_parse(spark, root), make_backend, folder, settings)


# ---------------------------------------------------------------- reference SQL

_MOOD_FIELDS_CTE = """mood_body AS (
  SELECT request_id, is_object,
         CASE WHEN is_object THEN json_extract_string(body, '$.emotion') END AS emotion,
         CASE WHEN is_object THEN json_extract_string(body, '$.mood') END AS mood,
         CASE WHEN is_object THEN json_extract_string(body, '$.movie') END AS movie
  FROM (SELECT request_id, body,
               coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                 AS is_object
        FROM mood_requests)
)"""

MOOD_PARSE_CTES = f"""{_MOOD_FIELDS_CTE},
filled AS (
  SELECT b.*, CASE WHEN {strip('b.emotion')} = '' AND p.text IS NOT NULL THEN p.text
                   ELSE b.emotion END AS text
  FROM mood_body b LEFT JOIN mood_presets p ON p.mood = b.mood
),
parsed AS (
  SELECT request_id,
         CASE WHEN NOT is_object THEN 'bad_json'
              WHEN emotion IS NULL THEN 'missing_field'
              WHEN length({strip('text')}) < 3 THEN 'too_short'
              ELSE 'ok' END AS status,
         emotion, mood, movie, CASE WHEN emotion IS NOT NULL THEN text END AS text
  FROM filled
),
messages AS (
  SELECT request_id,
         CASE WHEN mood IS NOT NULL AND mood <> '' THEN 'Mood: ' || mood || '. ' || text
              ELSE text END AS message
  FROM parsed WHERE status = 'ok'
)"""

MOOD_REQUEST_PARSE_SQL = (
    f"WITH {MOOD_PARSE_CTES} SELECT request_id, status, emotion, mood, movie, text FROM parsed"
)

MOOD_MESSAGE_TEXT_SQL = f"WITH {MOOD_PARSE_CTES} SELECT request_id, message FROM messages"

MOOD_CANDIDATES_CTES = f"""{MOOD_PARSE_CTES},
asks AS (
  SELECT request_id,
         CASE WHEN movie IS NOT NULL AND length({strip('movie')}) >= 3 THEN movie ELSE 'the' END
           AS text,
         CASE WHEN movie IS NOT NULL AND length({strip('movie')}) >= 3 THEN 5 ELSE 10 END AS k
  FROM parsed WHERE status = 'ok'
),
{search_sql_ctes("queries AS (SELECT DISTINCT text AS qid, text FROM asks)", 10, True)},
cands AS (
  SELECT a.request_id, f.rank, f.movie_id, m.title, m.genres
  FROM asks a JOIN found f ON f.qid = a.text AND f.rank <= a.k
  JOIN movies m ON m.movie_id = f.movie_id
)"""

MOOD_CANDIDATES_SQL = (
    f"WITH {MOOD_CANDIDATES_CTES} SELECT request_id, rank, movie_id, title, genres FROM cands"
)

MOOD_CONTEXT_BLOCK_SQL = f"""WITH {MOOD_CANDIDATES_CTES}
SELECT request_id, CAST(count(*) AS INTEGER) AS n_lines,
       string_agg('Title: ' || coalesce(title, 'nan') || ', Genres: ' || coalesce(genres, 'nan'),
                  chr(10) ORDER BY rank) AS context
FROM cands GROUP BY request_id"""

CHAT_REQUEST_PARSE_SQL = f"""
SELECT request_id,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN message IS NULL THEN 'missing_field'
            WHEN {strip('message')} = '' THEN 'too_short'
            ELSE 'ok' END AS status,
       message, mood
FROM (
  SELECT request_id, is_object,
         CASE WHEN is_object THEN json_extract_string(body, '$.message') END AS message,
         CASE WHEN is_object THEN json_extract_string(body, '$.mood') END AS mood
  FROM (SELECT DISTINCT request_id, body,
               coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                 AS is_object
        FROM chat_requests)
)"""
