"""Benchmark decontamination: find training documents that contain test items.

The test items form a BM25 inverted index. Every passage of every document is a query against it,
scored as a share of the item's own score, so 1.0 means that the passage has all of the item's
words. Block-max pruning keeps this cheap: an item is scored only if the largest weights in its
block can reach the threshold for that passage. All items above the threshold are then verified
word by word: both the question and the answer must be in the text, either as word runs in any
order or one after the other with a few words changed.

The index covers the test items, never the documents, and is built in blocks of bounded size, so
that each block fits a task's memory however many items there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.sources.tables import read_table

#: Passages are two strides long and start at each stride; longer items are indexed in pieces.
STRIDE = 64
ITEMS_PER_INDEX = 20_000
ENTRIES_PER_BLOCK = 4
MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
GRAM = 3
#: Words scored at a time.
CHUNK_WORDS = 50_000
#: Index rows, one per word and block, that are read at a time.
PART_ROWS = 1_000_000
K1, B = 1.2, 0.75
FOUND = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"

#: Every ASCII character but letters and digits ends a word.
_CLEAN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def words(text: str | None) -> list[bytes]:
    """Lower-case words of text in UTF-8."""
    return (text or "").lower().encode().translate(_CLEAN).split()


def question_and_answer(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """Words of an item's question and answer: the answer is its last sentence. An item of one
    sentence is all question."""
    parts = _SENTENCE_END.split((text or "").strip())
    return words(" ".join(parts[:-1] or parts)), words(parts[-1]) if len(parts) > 1 else []


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of part's words that lie in word runs (of GRAM words) found in passage; 1 if part is
    empty."""
    if not part:
        return 1.0
    n = min(GRAM, len(part))
    runs = set(zip(*(passage[i:] for i in range(n))))
    covered = set()
    for i, run in enumerate(zip(*(part[i:] for i in range(n)))):
        if run in runs:
            covered.update(range(i, i + n))
    return len(covered) / len(part)


def _edits(part: np.ndarray, passage: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Fewest words to change, add or drop so that part ends at each place of passage. before is
    what it costs to start at each place; both have one entry more than passage."""
    steps, cost = np.arange(len(before)), before
    for word in part:
        here = cost + 1
        here[1:] = np.minimum(here[1:], cost[:-1] + (passage != word))
        cost = np.minimum.accumulate(here - steps) + steps
    return cost


def aligned(
    question: list[bytes], answer: list[bytes], passage: list[bytes], min_overlap: float
) -> tuple[float, float] | None:
    """Shares of question and answer left unchanged where passage has them one after the other, or
    None if it doesn't.

    The item as a whole must reach min_overlap, and so must each part, except that one word of a
    short part may differ. A part of a single word must stand as it is: with another word in its
    place, it isn't there.
    """
    sizes = len(question), len(answer)
    spare = [int(n * (1 - min_overlap) + 1e-9) for n in (*sizes, sum(sizes))]
    most = [max(k, int(n > 1)) for k, n in zip(spare, sizes)]
    code = {w: i for i, w in enumerate({*question, *answer})}
    q, a, text = (np.array([code.get(w, -1) for w in part], np.int64) for part in (question, answer, passage))
    ends = _edits(q, text, np.zeros(len(text) + 1, np.int64))
    for changed in range(int(ends.min()), min(most[0], spare[2]) + 1):
        start = np.where(ends <= changed, 0, len(text) + sum(sizes))
        more = int(_edits(a, text, start).min())
        if more <= min(most[1], spare[2] - changed):
            return 1 - changed / max(1, sizes[0]), 1 - more / max(1, sizes[1])
    return None


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) over the runs first[row] .. first[row] + count[row] - 1."""
    row = np.repeat(np.arange(len(count)), count)
    return row, first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


class ItemIndex:
    """BM25 inverted index of test items with the largest weight per term and block."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(k, *question_and_answer(t)) for k, t in items]
        entries = []
        for at, (_, question, answer) in enumerate(self.items):
            own = question + answer
            entries += [(own[i : i + STRIDE], at) for i in range(0, len(own), STRIDE)]
        entries.sort(key=lambda e: len(e[0]))  # like lengths share a block: closer bounds
        self.item_of = np.array([at for _, at in entries], np.int64)
        used = Counter(t for own, _ in entries for t in set(own))
        self.terms = {t: i for i, t in enumerate(used)}
        mean = sum(len(own) for own, _ in entries) / max(1, len(entries))
        postings = []
        for e, (own, _) in enumerate(entries):
            weights = {}
            for t, tf in Counter(own).items():
                idf = np.log1p((len(entries) - used[t] + 0.5) / (used[t] + 0.5))
                weights[t] = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(own) / mean))
            whole = sum(weights.values())
            postings += [(self.terms[t], e // ENTRIES_PER_BLOCK, e, w / whole) for t, w in weights.items()]
        postings.sort()
        term, block, self.entry, self.weight = (
            np.array(x, d) for x, d in zip(zip(*postings) if postings else [()] * 4, (int, int, int, float))
        )
        self.blocks = int(block.max()) + 1 if len(block) else 0
        # One row per term and block, in order of term: where its postings start and their maximum.
        starts = np.flatnonzero(np.r_[True, (np.diff(term) != 0) | (np.diff(block) != 0)][: len(term)])
        self.row_block, self.row_first = block[starts], starts
        self.row_count = np.diff(np.r_[starts, len(term)])
        self.row_max = np.maximum.reduceat(self.weight, starts) if len(starts) else self.weight
        self.term_first = np.searchsorted(term[starts], np.arange(len(self.terms)))
        self.term_rows = np.diff(np.r_[self.term_first, len(starts)])
        self.term_max = np.maximum.reduceat(self.row_max, self.term_first) if len(starts) else self.row_max

    def matches(self, texts: list[list[bytes]], min_score: float) -> Iterator[tuple[int, int, int, float]]:
        """(text, passage, item, score) for every passage and item that reach min_score.

        A passage is dropped if its words' largest weights can't add up to min_score, then a block
        if the largest weights within the block can't. Words in both strides count twice in these
        bounds, which only loosens them. What is left is scored exactly.
        """
        terms, known, stride_of, stride_text = self.terms, [], [], []
        for n, own in enumerate(texts):
            for i in range(0, max(1, len(own)), STRIDE):
                here = [terms[w] for w in set(own[i : i + STRIDE]) if w in terms]
                known += here
                stride_of += [len(stride_text)] * len(here)
                stride_text.append((n, i // STRIDE))
        term, stride = np.array(known, np.int64), np.array(stride_of, np.int64)
        text_of = np.array([n for n, _ in stride_text], np.int64)
        follows = np.r_[text_of[1:] == text_of[:-1], False]  # the next stride is in the same text

        def passages(of_strides: np.ndarray) -> np.ndarray:
            """Sums per passage, a stride and the next one, from sums per stride."""
            after = np.zeros_like(of_strides)
            after[:-1][follows[:-1]] = of_strides[1:][follows[:-1]]
            return of_strides + after

        limit = min_score - 1e-9
        reach = passages(np.bincount(stride, self.term_max[term], len(stride_text))) >= limit
        used = reach | np.r_[False, reach[:-1] & follows[:-1]]
        term, stride = term[used[stride]], stride[used[stride]]
        # Common words are in most blocks, so passages are taken in parts of bounded work. A part reads
        # the stride after its last passage as well.
        work = np.cumsum(np.bincount(stride, self.term_rows[term], len(stride_text)) + self.blocks)
        first = 0
        while first < len(stride_text):
            done = work[first - 1] if first else 0
            end = max(first + 1, int(np.searchsorted(work, done + PART_ROWS, "right")))
            last = min(end + 1, len(stride_text))
            lo, hi = np.searchsorted(stride, [first, last])
            for passage, item, score in self._score(
                term[lo:hi], stride[lo:hi] - first, follows[first:last], end - first, limit
            ):
                text, own = stride_text[first + passage]
                yield text, own, item, score
            first = end

    def _score(
        self, term: np.ndarray, stride: np.ndarray, follows: np.ndarray, wanted: int, limit: float
    ) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of the first `wanted` passages of consecutive strides, from limit on.
        term, stride: the words of each stride; follows: whether the next stride is in the same text."""
        n = len(follows)
        pair, row = _ranges(self.term_first[term], self.term_rows[term])
        bound = np.bincount(stride[pair] * self.blocks + self.row_block[row], self.row_max[row], n * self.blocks)
        bound = bound.reshape(n, self.blocks)
        open_ = bound.copy()
        also = np.flatnonzero(follows[:-1])
        open_[also] += bound[also + 1]
        open_ = open_ >= limit
        open_[wanted:] = False
        # The words of passages with an open block, once per passage.
        live = open_.any(axis=1)
        second = np.r_[False, (live & follows)[:-1]]
        terms = len(self.terms)
        key = np.r_[stride[live[stride]] * terms + term[live[stride]],
                    (stride[second[stride]] - 1) * terms + term[second[stride]]]
        if not len(key):
            return
        passage, term = np.divmod(np.unique(key), terms)
        pair, row = _ranges(self.term_first[term], self.term_rows[term])
        cell = passage[pair] * self.blocks + self.row_block[row]
        row, cell = row[open_.ravel()[cell]], cell[open_.ravel()[cell]]
        origin, posting = _ranges(self.row_first[row], self.row_count[row])
        target = (cell[origin] // self.blocks) * len(self.item_of) + self.entry[posting]
        hit, where = np.unique(target, return_inverse=True)
        score = np.bincount(where, self.weight[posting])
        for k in np.flatnonzero(score >= limit):
            yield int(hit[k] // len(self.item_of)), int(self.item_of[hit[k] % len(self.item_of)]), float(score[k])

    def leaks(
        self, texts: list[str | None], min_score: float, min_overlap: float
    ) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) of each verified item."""
        chunk, size, first = [], 0, 0
        for n, text in enumerate([*texts, None]):
            if n == len(texts) or size > CHUNK_WORDS:
                best: dict[tuple[int, int], tuple[float, int, int]] = {}
                for t, p, item, score in self.matches(chunk, min_score):
                    s, lo, hi = best.get((t, item), (0.0, p, p))
                    best[t, item] = max(s, score), min(lo, p), max(hi, p)
                for (t, item), (score, lo, hi) in best.items():
                    item_id, question, answer = self.items[item]
                    more = len(question) + len(answer)
                    near = chunk[t][max(0, lo * STRIDE - more) : (hi + 2) * STRIDE + more]
                    q, a = overlap(question, near), overlap(answer, near)
                    if min(q, a) < min_overlap:
                        found = aligned(question, answer, near, min_overlap)
                        if not found:
                            continue
                        q, a = found
                    yield first + t, item_id, min(score, 1.0), q, a
                chunk, size, first = [], 0, n
            chunk.append(words(text))
            size += len(chunk[-1])


def item_indexes(items: DataFrame, per_index: int = ITEMS_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes over all items (item_id, text), each of about per_index items at most. Items
    without text are left out: they can't be found."""
    usable = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    parts = -(-usable.count() // per_index)
    for part in range(parts):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        yield ItemIndex([(r.item_id, r.text) for r in own.collect()])


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, the best passage's score,
    and the overlap of question and answer. One changed word can bring the overlap of a short part
    below min_overlap; `aligned` says when the item still counts.

    Null and empty texts contain nothing. Repeated rows of docs repeat their result; documents and
    items without id are reported with a null id. Without items or documents the result is empty. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], FOUND)
    for index in item_indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                ids, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
                rows = [(ids[n], *more) for n, *more in shared.value.leaks(texts, min_score, min_overlap)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 2 + [pa.float64()] * 3)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, FOUND))
    return found


def drop_leaked(
    docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP
) -> DataFrame:
    """docs without the rows whose text contains a test item. Every row is judged by its own text
    where it lies, so nothing is shuffled, and null or repeated ids do no harm."""
    for index in item_indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        at = docs.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch], shared=shared, at=at) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                for n, *_ in shared.value.leaks(b.column(at).to_pylist(), min_score, min_overlap):
                    keep[n] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that contain items of the benchmark table, with the items."""
    return find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
