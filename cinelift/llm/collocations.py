"""Phrases whose words belong together, from a weighted de Bruijn graph of each language's texts.

Every word occurrence starts one gram: the next five words of its piece, or fewer where the piece
ends. Grams of five words are the edges of the graph, between nodes of four words that overlap in
three. A node's count is the flow out of it plus the pieces that end there, and the same holds for
shorter phrases, so one count of longest grams gives the counts of all phrases.

A node whose whole flow runs through one edge lies on a path without branches. Such paths are
compacted: the node gives way to the longer phrase.

A first pass counts neighbouring words in a table of fixed size. Neighbours that are rare even
there cannot be inside a frequent phrase, so pieces are cut between them. That changes no result
and keeps most grams short.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cinelift.llm.blocks import blocks
from cinelift.operators.skew import lookup
from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

LONGEST = 5
MIN_COUNT = 100
PER_LANG = 2000
#: Slots of the table of neighbours, as a power of two. It comes back as one bit a slot: 16 MB.
SLOT_BITS = 27
_MAP_BITS = 15  # of a slot's number lie within one of Spark's bitmaps
#: Different grams that a task counts before it hands them on.
HELD = 200_000
#: Lower case for A to Z, one sign for all that ends a piece, one for all that ends a word.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\x0d\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _words(text: str) -> tuple[list[bytes], np.ndarray]:
    """All words of a text, and for each whether the next one is in the same piece."""
    pieces = [p.split() for p in text.encode().translate(_PLAIN).split(b"\n")]
    words = [w for piece in pieces for w in piece]
    linked = np.ones(len(words), bool)
    linked[np.cumsum([len(p) for p in pieces if p], dtype=np.int64) - 1] = False
    return words, linked


def _slots(lang: str, words: list[bytes]) -> np.ndarray:
    """The slot of each word and its successor in that language; the last word has none."""
    h = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    mixed = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:]) + np.uint64(xxh64_intdigest(lang))
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _texts(block: pa.RecordBatch) -> Iterable[tuple[str, str]]:
    return zip(block.column(0).to_pylist(), block.column(1).to_pylist())


def frequent_neighbours(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each slot: whether its neighbours occur min_count times or more together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def counted() -> pa.RecordBatch:
            slot, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(slot), pa.array(times)], ["slot", "n"])

        for block in blocks(batches, 1):
            for lang, text in _texts(block):
                words, linked = _words(text)
                if len(words) > 1:
                    held.append(_slots(lang, words)[linked[:-1]])
                    n += len(held[-1])
            if n > 1 << 22:
                yield counted()
                held, n = [], 0
        if held:
            yield counted()

    width = 1 << _MAP_BITS
    maps = (
        texts.mapInArrow(count, "slot bigint, n bigint")
        .groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        .groupBy(F.expr(f"slot div {width}").alias("part"))
        .agg(F.expr(f"bitmap_construct_agg(slot % {width})").alias("bits"))
    )
    table = np.zeros((1 << SLOT_BITS - _MAP_BITS, width // 8), np.uint8)
    for part, bits in maps.collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def longest_grams(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, gram, n): how often each gram starts a word occurrence, as text with one space between words.
    texts: (lang, text) without nulls."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, grams in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.binary()).cast(pa.string()),
                     pa.array(list(grams.values()), pa.int64())], ["lang", "gram", "n"],
                )
            held.clear()

        for block in blocks(batches, 1):
            for lang, text in _texts(block):
                words, linked = _words(text)
                if not words:
                    continue
                slot = _slots(lang, words)
                linked[:-1] &= (table.value[slot >> 3] >> (slot & 7) & 1).astype(bool)
                ends = np.flatnonzero(~linked)
                place = np.arange(len(words))
                length = np.minimum(ends[np.searchsorted(ends, place)] - place + 1, LONGEST)
                grams = held.setdefault(lang, Counter())
                grams.update([words[i] for i in np.flatnonzero(length == 1)])
                long = np.flatnonzero(length > 1)
                grams.update([b" ".join(words[i : i + n]) for i, n in zip(long.tolist(), length[long].tolist())])
            if sum(map(len, held.values())) > HELD:
                yield from counted()
        yield from counted()

    grams = texts.mapInArrow(count, "lang string, gram string, n bigint")
    return grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def phrase_counts(grams: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, size, f) for phrases of up to five words with min_count occurrences or more.

    A phrase's count is the flow through all grams that begin with it: edges that leave its node,
    and grams cut short by the end of a piece.
    """
    words = F.split("gram", " ")
    begins = F.transform(F.sequence(F.lit(1), F.size(words)), lambda k: F.struct(F.array_join(F.slice(words, 1, k), " "), k))
    return (
        grams.select("lang", "n", F.explode(begins).alias("begin")).select("lang", "begin.*", "n").toDF("lang", "phrase", "size", "n")
        .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    )


def compacted(counts: DataFrame) -> DataFrame:
    """counts without the phrases of two or more words all of whose occurrences lie at one place in
    one phrase of a word more."""
    words = F.split("phrase", " ")
    shorter = F.array(F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))
    edges = counts.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "f")
    widest = edges.groupBy("lang", "phrase").agg(F.max("f").alias("widest"))
    kept = F.col("widest").isNull() | (F.col("widest") < F.col("f"))
    return counts.where("size > 1").join(widest, ["lang", "phrase"], "left").where(kept).drop("widest")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, per_lang: int = PER_LANG) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance: lang, rank,
    phrase, a, l, r, n, score.

    a: occurrences of the phrase, at least min_count; n: words of the language. The phrase is cut in
    two where that explains it best; l and r are the counts of the parts, and score is
    1000 * a * n / (l * r), rounded down. Ties go to the more frequent, then to the first by bytes.
    Texts in lower case (A to Z); a null language is `und`, a null text is empty. Repeated rows
    count each time. An empty table gives an empty result, other columns are ignored.
    """
    texts = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text"))
    grams = cut_lineage(longest_grams(texts, frequent_neighbours(texts, min_count)))
    counts = cut_lineage(phrase_counts(grams, min_count))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("n"))

    words = F.split("phrase", " ")
    cuts = compacted(counts).select(
        "lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    )
    # One key for language and phrase: words have no tabs.
    part = lambda first, length: F.concat_ws("\t", "lang", F.array_join(F.slice(words, first, length), " "))
    sides = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("size") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        known = counts.select(F.concat_ws("\t", "lang", "phrase").alias(side), F.col("f").alias(name))
        sides = lookup(sides, known, side, by="phrase", answers_per_key=1).drop(side)
    exact = "cast({} as decimal(20, 0))".format
    score = F.expr(f"(1000 * {exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    best = (
        sides.join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_lang).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, tables, "documents"))
