"""Toxic passages as maximum-scoring segments of word log-odds.

Every word has a log-odds weight, toxic against clean, estimated from labelled documents under a
Dirichlet prior: a word leans on words with the same beginning, and those on shorter beginnings,
so rare and unseen word forms get a sensible weight. Ordinary words have negative weights. One
linear scan finds all passages whose weights add up to a maximum. Whether a passage is more than
chance is judged by extreme-value statistics: among clean documents, the best segment's weight
follows a Gumbel law that grows with the log of the length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.llm.decontamination import words
from cinelift.llm.sampling import chosen
from cinelift.sources.tables import read_table

#: Labelled documents used at most. They bound the words that have a weight of their own.
MAX_LABELLED = 20_000
#: Lengths of word beginnings, from general to special, and the documents that a prior counts for.
STEMS = (4, 6)
PRIOR = 8.0
#: Taken off each weight, so that ordinary text adds up to less than nothing.
COST = 0.7


class Model(NamedTuple):
    weights: dict[bytes, float]  # of words and, with b"*" behind, of word beginnings
    decay: float  # Gumbel parameters of clean text
    size: float
    cut: float  # surprise from which a document counts as toxic


def _weights(counts: list[tuple[str, float, float]], clean: float, toxic: float) -> dict[bytes, float]:
    """Weights from (word, clean documents, toxic documents) and the documents of each label."""
    level = [defaultdict(lambda: np.zeros(2)) for _ in STEMS]
    for word, *n in counts:
        for own, k in zip(level, STEMS):
            own[word[:k]] += np.array(n)
    scale = np.array([0.5 / max(clean, 1), 0.5 / max(toxic, 1)]) * (clean + toxic)  # labels weigh alike

    def share(n: np.ndarray, prior: float) -> float:
        n = n * scale
        return (n[1] + PRIOR * prior) / (n.sum() + PRIOR)

    out: dict[bytes, float] = {}
    shares: dict[tuple[int, str], float] = {}
    for depth, own in enumerate(level):
        for stem, n in own.items():
            prior = shares[depth - 1, stem[: STEMS[depth - 1]]] if depth else 0.5
            shares[depth, stem] = p = share(n, prior)
            out[stem.encode() + b"*"] = math.log(p / (1 - p)) - COST
    for word, *n in counts:
        p = share(np.array(n), shares[len(STEMS) - 1, word[: STEMS[-1]]])
        out[word.encode()] = math.log(p / (1 - p)) - COST
    return out


def word_weights(own: list[bytes], weights: dict[bytes, float]) -> np.ndarray:
    """Weight of each word: its own, else that of its longest known beginning, else the cost."""
    def of(word: bytes) -> float:
        text = word.decode()
        for k in reversed(STEMS):
            if (w := weights.get(text[:k].encode() + b"*")) is not None:
                return w
        return -COST

    return np.array([w if (w := weights.get(x)) is not None else of(x) for x in own])


def segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) in one pass over the weights.

    No segment can be extended or cut to a higher sum, and none overlap.
    """
    total = np.r_[0.0, np.cumsum(weights)]
    up = np.flatnonzero(np.diff(np.r_[False, weights > 0, False].astype(np.int8)))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sums there, last with a lower start
    for start, end in zip(up[::2].tolist(), up[1::2].tolist()):
        low, high = total[start], total[end]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, end, low, high, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [(s, e, float(hi - lo)) for s, e, lo, hi, _ in found]


def surprise(own: list[tuple[int, int, float]], n_words: int, decay: float, size: float) -> float:
    """-log of the chance that clean text of this length has a segment as heavy as the best one."""
    if not own or not n_words:
        return 0.0
    expected = size * n_words * math.exp(-decay * max(s for *_, s in own))
    return -math.log(max(-math.expm1(-expected), 1e-300))


def _gumbel(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """(decay, size) fitted to the best segments of clean texts by their mean and spread."""
    decay = 1.0
    for _ in range(50):
        rest = best - np.log(n_words) / decay
        decay = 0.5 * decay + 0.5 * math.pi / (max(rest.std(), 0.05) * math.sqrt(6))
    rest = best - np.log(n_words) / decay
    return decay, math.exp(decay * rest.mean() - 0.5772)


def _best_cut(score: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest wrong labels; midway between neighbours."""
    order = np.argsort(-score)
    score, toxic = score[order], toxic[order].astype(bool)
    wrong = np.r_[0, np.cumsum(~toxic)] + toxic.sum() - np.r_[0, np.cumsum(toxic)]
    edges = np.r_[True, score[1:] != score[:-1], True]
    k = int(np.flatnonzero(edges)[np.argmin(wrong[edges])])
    return max(float((np.r_[score[0] + 1, score][k] + np.r_[score, 0.0][k]) / 2), 1e-6)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from labels (doc_id, toxic), at most about max_labelled of them, chosen by hash.

    Three quarters of the documents give the word weights, the rest the extreme-value parameters
    and the cut. Without labels of both kinds every text scores 0.
    """
    share = min(1.0, max_labelled / max(1, labels.count()))
    picked = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").where(chosen(share, "doc_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # about max_labelled rows
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)) > 0

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: dict[tuple[int, bytes], int] = defaultdict(int)
        for b in batches:
            for text, toxic in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                for w in {b"", *words(text)}:  # the empty word counts the documents
                    count[int(toxic == 1), w] += 1
        keys = list(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for _, w in keys], pa.string()), pa.array([k for k, _ in keys], pa.int64()),
             pa.array(list(count.values()), pa.int64())], ["word", "toxic", "n"])

    sums = list(zip(*(
        texts.where(part).mapInArrow(tokens, "word string, toxic bigint, n bigint")
        .groupBy("word").agg(F.sum(F.expr("n * (1 - toxic)")).alias("clean"), F.sum(F.expr("n * toxic")).alias("toxic"))
        .orderBy(F.col("word") != "", "word").toArrow().to_pydict().values()
    )))
    if not sums or not min(sums[0][1:]):
        return Model({}, 1.0, 1.0, 1.0)
    weights = _weights(sums[1:], *sums[0][1:])
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def heaviest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = [words(t) for t in b.column(1).to_pylist()]
            best = [max((s for *_, s in segments(word_weights(w, shared.value))), default=0.0) for w in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(best, pa.float64()), pa.array([len(w) for w in own], pa.int64()), b.column(2).cast(pa.int64())],
                ["best", "n", "toxic"])

    rows = np.array(texts.where(~part).mapInArrow(heaviest, "best double, n bigint, toxic bigint").collect(), float)
    rows = rows[rows[:, 1] > 0] if len(rows) else rows.reshape(0, 3)
    clean = rows[rows[:, 2] != 1]
    if len(clean) < 2:
        return Model(weights, 1.0, 1.0, 10.0)
    decay, size = _gumbel(clean[:, 0], clean[:, 1])
    score = np.array([surprise([(0, 0, b)] if b else [], int(n), decay, size) for b, n, _ in rows])
    return Model(weights, decay, size, _best_cut(score, rows[:, 2] == 1))


def score_toxicity(docs: DataFrame, model: Model, chance: float = 0.01) -> DataFrame:
    """One row per row of docs: doc_id, score and toxic passages (start and end in words, weight).

    score is 0.5 at the model's cut and nears 1 as a passage gets less likely in clean text. A
    passage is listed if clean text of the same length would have one like it with a probability
    of `chance` at most. Null and empty texts score 0. Repeated rows stay repeated, an empty table
    gives an empty result, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())]))
        for b in batches:
            scores, passages = [], []
            for text in b.column(1).to_pylist():
                own = words(text)
                found = segments(word_weights(own, m.weights)) if m.weights else []
                s = surprise(found, len(own), m.decay, m.size)
                scores.append(s / (s + m.cut))
                least = -math.log(chance)
                passages.append([
                    {"start": i, "end": j, "weight": w}
                    for i, j, w in found if surprise([(i, j, w)], len(own), m.decay, m.size) >= least
                ])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, score double, passages array<struct<start:bigint,end:bigint,weight:double>>"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, which training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, tables, "documents")
    model = train(docs, read_table(spark, tables, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
