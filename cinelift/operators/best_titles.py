"""The k best titles, or all matching ones, of many searches at once.

A join on shared words would write a row for nearly every search and title, since most share a common
word or a year. Here searches and titles are cut into blocks, and each pair of blocks is one task's
work. A task returns k titles per search, so what is sent grows with both tables and the number of
blocks, not with their product.

Within a task the titles of a word lie by falling weight. Short lists are read whole. With the first few
titles of the long ones they give a score that the k-th best title has at least. Long lists matter only
for titles that reach it by common words alone. As titles and searches are unit vectors, these words
rarely suffice: lists that cannot reach it together are not read. Of the rest either the titles whose
common words weigh enough are looked at, or the lists down to the weight with which it is still in reach,
whichever are fewer. So the work of a search hardly grows with the number of titles that share its words.

Where every match is wanted, a task returns one row per search with all its titles, which are
complete then: they need not be shuffled, neither to add up scores nor to find the search's text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from cinelift.session import cut_lineage

#: Words of titles, or of searches, in a block: about 300 MB in a task.
WORDS_PER_BLOCK = 1 << 22
#: Searches that are worth a task of their own, with a copy of the titles.
SEARCHES_PER_TASK = 1000
#: Searches that share a copy of the titles at least, however many matches they have.
LEAST_SEARCHES = 10
#: Matches of searches returned at a time.
MATCHES_AT_ONCE = 1 << 21
#: Titles of a word from which its list is long.
LONG_LIST = 1000
#: Common words from which a search is compared with the longest titles first.
MANY_WORDS = 8
#: Scores closer than this may tie after rounding.
MARGIN = 1e-8
BEST = pa.schema([("qid", pa.int64()), ("movie_id", pa.int64()), ("similarity", pa.float64())])


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for length[0] numbers, then the same for the next."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(length.sum())


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words per row, and all rows' words and weights in one array each."""
    terms = table["terms"].combine_chunks()
    flat = pc.list_flatten(terms)
    return pc.list_value_length(terms).to_numpy(), *(pc.struct_field(flat, f).to_numpy() for f in ("word", "weight"))


def _best_titles(asked: pa.Table, titles: pa.Table, k: int, trust: float, long_list: int) -> pa.Table:
    """The k best titles of each search within one pair of blocks."""
    if not asked.num_rows or not titles.num_rows:
        return BEST.empty_table()
    ids = titles["movie_id"].to_numpy()
    size, word, weight = _vectors(titles)
    first = np.cumsum(size) - size
    words, word = np.unique(word, return_inverse=True)
    falling = np.lexsort((-weight, word))
    listed, minus = np.repeat(np.arange(len(ids)), size)[falling], -weight[falling]
    start = np.searchsorted(word[falling], np.arange(len(words) + 1))
    del falling
    common = np.diff(start) >= long_list
    common_weight = np.add.reduceat(weight * common[word], first)
    common_norm = np.sqrt(np.add.reduceat(weight * weight * common[word], first))
    by_common = np.argsort(-common_weight)
    minus_common = -common_weight[by_common]
    norm = common_norm.max()

    n_asked, asked_word, asked_weight = _vectors(asked)
    place = np.minimum(np.searchsorted(words, asked_word), len(words) - 1)
    known = words[place] == asked_word
    search = np.repeat(np.arange(len(n_asked)), n_asked)[known]
    place, asked_weight = place[known], asked_weight[known]
    edges = np.searchsorted(search, np.arange(len(n_asked) + 1))

    of_word, part, seen = np.zeros(len(words)), np.zeros(len(ids)), np.zeros(len(ids), np.int64)

    def scores(found: np.ndarray) -> np.ndarray:
        n = size[found]
        at = _ranges(first[found], n)
        return np.add.reduceat(weight[at] * of_word[word[at]], np.cumsum(n) - n)

    def once(found: np.ndarray) -> np.ndarray:
        order = np.arange(len(found))
        seen[found] = order
        return found[seen[found] == order]

    answers = []
    for i in np.flatnonzero(np.diff(edges)):
        own = slice(edges[i], edges[i + 1])
        t, wq = place[own], asked_weight[own]
        begin, length = start[t], start[t + 1] - start[t]
        of_word[t] = wq
        reach = -wq * minus[begin]
        far = np.flatnonzero(common[t])
        far = far[np.argsort(-length[far], kind="stable")]
        near = np.flatnonzero(~common[t])

        at = _ranges(begin[near], length[near])
        np.add.at(part, listed[at], -np.repeat(wq[near], length[near]) * minus[at])
        held = once(listed[at])
        sums = part[held]
        part[held] = 0
        first_held = held[np.argpartition(-sums, 2 * k)[: 2 * k]] if len(held) > 2 * k else held
        # The best titles of a long search may be long ones, with many common words.
        long_titles = by_common[: 2 * k * (len(far) // MANY_WORDS)]
        found = once(np.concatenate([first_held, long_titles, listed[_ranges(begin[far], np.minimum(length[far], 2 * k))]]))
        score = scores(found)
        need = (np.partition(score, -k)[-k] if len(found) >= k else 0.0) - MARGIN

        # Bounds of what the longest lists add to a title, by their heaviest titles and by unit length.
        w, top = wq[far], reach[far]
        upto = np.minimum(np.cumsum(top), norm * np.sqrt(np.cumsum(w * w)))
        if len(far):
            length_far = np.sqrt((w * w).sum())
            sums += trust * np.minimum(upto[-1], np.minimum(w.max() * common_weight[held], length_far * common_norm[held]))
        more = [found, held[sums >= need]]
        skipped = np.searchsorted(upto, need)
        if skipped < len(far):
            others = np.minimum(top.sum() - top, norm * np.sqrt(np.maximum(length_far**2 - w * w, 0)))
            least = (need - trust * others) / w
            lists = [(j, begin[far[j]]) for j in range(skipped, len(far))]
            lists = [(j, a, a + np.searchsorted(minus[a : a + length[far[j]]], -least[j], "right")) for j, a in lists]
            heavy = np.searchsorted(minus_common, -need / w.max(), "right")
            if heavy <= sum(b - a for _, a, b in lists):
                more.append(by_common[:heavy][length_far * common_norm[by_common[:heavy]] >= need])
            else:
                for j, a, b in lists:
                    part[listed[a:b]] -= w[j] * minus[a:b]
                read = np.concatenate([listed[a:b] for _, a, b in lists])
                sums = part[read]
                part[read] = 0
                more.append(read[sums + (trust * upto[skipped - 1] if skipped else 0.0) >= need])
        found = once(np.concatenate(more))
        score = scores(found)
        found, score = found[score > 0], score[score > 0]
        of_word[t] = 0
        if len(found) > k:
            high = score >= np.partition(score, -k)[-k] - MARGIN
            found, score = found[high], score[high]
        best = np.lexsort((ids[found], -np.round(score, 9)))[:k]
        answers.append((np.full(len(best), i), ids[found[best]], score[best]))
    if not answers:
        return BEST.empty_table()
    i, movie, score = (np.concatenate(c) for c in zip(*answers))
    return pa.table([asked["qid"].to_numpy()[i], movie, score], schema=BEST)


def _all_titles(asked: pa.Table, titles: pa.Table, kept: list[str]) -> pa.Table:
    """One row per search within one pair of blocks: its kept columns, its matching titles and their scores."""
    columns = [*kept, "movies", "similarities"]
    none = pa.table([*asked.select(kept).slice(0, 0).columns, pa.array([], pa.list_(pa.int64())), pa.array([], pa.list_(pa.float64()))], columns)
    if not asked.num_rows or not titles.num_rows:
        return none
    ids = titles["movie_id"].to_numpy()
    size, word, weight = _vectors(titles)
    words, word = np.unique(word, return_inverse=True)
    by_word = np.argsort(word, kind="stable")
    listed, weight = np.repeat(np.arange(len(ids)), size)[by_word], weight[by_word]
    start = np.searchsorted(word[by_word], np.arange(len(words) + 1))

    n_asked, asked_word, asked_weight = _vectors(asked)
    place = np.minimum(np.searchsorted(words, asked_word), len(words) - 1)
    known = words[place] == asked_word
    edges = np.r_[0, np.cumsum(n_asked)]
    score = np.zeros(len(ids))
    parts, rows, movies, scores, waiting = [none], [], [], [], 0

    def flush() -> None:
        ends = pa.array(np.r_[0, np.cumsum([len(m) for m in movies])], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in (movies, scores)]
        parts.append(pa.table([*asked.select(kept).take(pa.array(rows)).columns, *lists], columns))
        for column in (rows, movies, scores):
            column.clear()

    for i in range(asked.num_rows):
        for j in range(edges[i], edges[i + 1]):
            if known[j]:
                a, b = start[place[j]], start[place[j] + 1]
                score[listed[a:b]] += asked_weight[j] * weight[a:b]
        found = np.flatnonzero(score)
        if len(found):
            rows.append(i)
            movies.append(ids[found])
            scores.append(score[found])
            score[found] = 0
            waiting += len(found)
            if waiting >= MATCHES_AT_ONCE:
                flush()
                waiting = 0
    if rows:
        flush()
    return pa.concat_tables(parts)


def _vectors_by_word(asked: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(qid, terms) and (movie_id, terms), with numbers for the words of searches."""
    words = cut_lineage(asked.select("term").distinct().withColumn("word", F.monotonically_increasing_id()))

    def vectors(df: DataFrame, key: str, weight: str) -> DataFrame:
        terms = F.collect_list(F.struct("word", F.col(weight).alias("weight"))).alias("terms")
        return df.where(F.col(key).isNotNull()).join(words, "term").groupBy(F.col(key).cast("bigint").alias(key)).agg(terms)

    return cut_lineage(vectors(asked, "qid", "wq")), vectors(postings, "movie_id", "weight")


def _in_blocks(searches: DataFrame, search_blocks: int, titles: DataFrame, title_blocks: int) -> PandasCogroupedOps:
    """Each pair of a block of searches and a block of titles as one group."""

    def placed(df: DataFrame, key: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64(F.lit(own), key), F.lit(n_own)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<int>")))

    blocks = ["search_block", "title_block"]
    left = placed(searches, "qid", "search_block", search_blocks, "title_block", title_blocks)
    right = placed(titles, "movie_id", "title_block", title_blocks, "search_block", search_blocks)
    return left.groupBy(blocks).cogroup(right.groupBy(blocks))


def best_titles(
    asked: DataFrame, postings: DataFrame, k: int, trust: float = 1.0, words_per_block: int = WORDS_PER_BLOCK,
    long_list: int = LONG_LIST,
) -> DataFrame:
    """(qid, movie_id, similarity): the k best titles of each search in each block of titles.

    asked: (qid, term, wq); postings: (movie_id, term, weight), each pair once. trust below 1 counts on
    only that share of what a title's other words could add at most.
    """
    searches, titles = _vectors_by_word(cut_lineage(asked), postings)
    title_blocks = postings.count() // words_per_block + 1
    n, n_words = searches.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()
    # A task for each core: every further block of searches stores another copy of the titles.
    spread = min(asked.sparkSession.sparkContext.defaultParallelism // title_blocks, n // SEARCHES_PER_TASK)
    search_blocks = max(n_words // words_per_block, spread) + 1
    return _in_blocks(searches, search_blocks, titles, title_blocks).applyInArrow(
        lambda a, b: _best_titles(a, b, k, trust, long_list), "qid bigint, movie_id bigint, similarity double"
    )


def all_titles(
    queries: DataFrame, asked: DataFrame, postings: DataFrame, matches_per_task: int, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """queries with movie_id and similarity: a row for every search and title that share a word.

    queries: one row per qid, with any columns to keep; asked and postings as for best_titles.
    """
    asked = cut_lineage(asked)
    searches, titles = _vectors_by_word(asked, postings)
    lists = postings.groupBy("term").agg(F.count(F.lit(1)).alias("titles"))
    matches = asked.join(lists, "term").agg(F.coalesce(F.sum("titles"), F.lit(0))).first()[0]
    title_blocks = postings.count() // words_per_block + 1
    n = searches.count()
    spread = min(3 * asked.sparkSession.sparkContext.defaultParallelism // title_blocks, n // SEARCHES_PER_TASK)
    search_blocks = min(max(matches // (matches_per_task * title_blocks), spread), n // LEAST_SEARCHES) + 1

    kept = queries.columns
    found = StructType(queries.schema.fields).add("movies", ArrayType(LongType())).add("similarities", ArrayType(DoubleType()))
    return (
        _in_blocks(queries.join(searches, "qid"), search_blocks, titles, title_blocks)
        .applyInArrow(lambda a, b: _all_titles(a, b, kept), found)
        .select(*kept, F.inline(F.arrays_zip("movies", "similarities")).alias("movie_id", "similarity"))
    )
