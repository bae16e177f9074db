"""How filters interact: what each removes in every order, and what only it removes.

A document passes or fails each of five filters, and so survives some of the 32 subsets of them.
Its survival word has one bit a subset. Adding up the words bit by bit gives the survivors of every
subset, and differences of these answer all questions about orders. Words are added with
carry-save adders: three words become a sum and a carry, in a few operations on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelift.operators.skew import lookup
from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

#: The filters by letter; a document fails one if its condition holds.
CONDITIONS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 3 * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": "doc_id > first_id",  # an earlier document has the same text
}
FILTERS = "".join(CONDITIONS)
SUBSETS = 1 << len(FILTERS)
GROUPS = ("all", "good", "toxic")


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) for each row of docs; fails has the bit of each filter that it fails.

    part is the language, null as an empty string. Null texts are empty. Only rows with a smaller
    doc_id count as earlier, so rows that share an id don't exclude each other, and a row without
    id never fails for that reason.
    """
    own = [f"IF({sql}, {1 << i}, 0)" for i, (name, sql) in enumerate(CONDITIONS.items()) if name != "E"]
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')"
    masks = f"get(transform(array({words}), words -> {' + '.join(own)}), 0)"
    # Equal texts have equal digests; the texts themselves are never shuffled.
    seen = cut_lineage(read.select("doc_id", "part", F.expr(masks).alias("fails"), F.sha2("text", 256).alias("digest")))
    first = seen.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    copied = F.expr(f"IF({CONDITIONS['E']}, {1 << FILTERS.index('E')}, 0)")
    return lookup(seen, first, "digest", by="doc_id", answers_per_key=1).select("doc_id", "part", (F.col("fails") + copied).alias("fails"))


def survival_word(fails: int) -> int:
    """One bit for each subset of filters: whether a document with these failures survives it."""
    return sum(1 << subset for subset in range(SUBSETS) if not subset & fails)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """For each bit of 32, the number of words that have it set."""
    counts, weight = np.zeros(32, np.int64), 1
    while words.size:
        carries = []
        while words.size > 2:
            a, b, c = (words[i * (words.size // 3) : (i + 1) * (words.size // 3)] for i in range(3))
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * a.size :]])
        bits = words[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def survivors(judged: DataFrame) -> DataFrame:
    """(part, group, survivors): how many documents of the part survive each subset of filters.
    judged: part, fails, good, toxic. Groups: all documents, good ones, toxic ones."""
    table = np.array([survival_word(fails) for fails in range(SUBSETS)], np.uint32)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            found = [
                (part, group, positional_counts(table[own["fails"][own[group]].to_numpy()]))
                for part, own in rows.assign(all=True).groupby("part")
                for group in GROUPS
            ]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["part", "group", "survivors"]), preserve_index=False)

    sums = judged.select("part", "fails", "good", "toxic").mapInArrow(add, "part string, group string, survivors array<bigint>")
    each = F.array(*(F.sum(F.get("survivors", F.lit(s))) for s in range(SUBSETS)))
    return sums.groupBy("part", "group").agg(each.alias("survivors"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes, for every part and order of filters: one row per part,
    filter_order and step.

    kept, removed: documents after and by this step. redundant: those that fail its filter but were
    removed before. unique_fails: those that fail no other filter. good_lost, toxic_lost: removed
    here and labelled so. shapley: what the filter removes, over all orders.

    See failures for nulls. Repeated documents count each time; of repeated labels any mark counts.
    Documents without label are neither good nor toxic. An empty table gives an empty result, other
    columns are ignored.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = failures(docs).join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])
    parts = survivors(judged).groupBy("part").pivot("group", list(GROUPS)).agg(F.first("survivors"))

    orders = F.explode(F.lit(["".join(p) for p in permutations(FILTERS)]))
    steps = parts.select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    subset = f"aggregate(split(left(filter_order, {{}}), ''), 0, (s, f) -> s + IF(f = '', 0, shiftleft(1, instr('{FILTERS}', f) - 1)))"
    sets = steps.withColumns({"before": F.expr(subset.format("step - 1")), "after": F.expr(subset.format("step"))}).withColumn(
        "own", F.expr("after - before")
    )
    everything = SUBSETS - 1
    lost = lambda group, before="before", after="after": F.expr(f"`{group}`[{before}] - `{group}`[{after}]")
    counted = sets.select(
        "part", "filter_order", "step", "own", F.expr("`all`[after]").alias("kept"), lost("all").alias("removed"),
        (lost("all", "0", "own") - lost("all")).alias("redundant"),
        lost("all", f"{everything} - own", str(everything)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return counted.withColumn("shapley", shapley).drop("own")


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of the five filters over all documents and their labels."""
    return audit(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
