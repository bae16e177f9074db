"""Mix sources to target weights by repeating documents.

Each source has a target repetition rate: its wanted share of the text over its present share. A
document is repeated k times with the Poisson probability of k at that rate, found by inverting the
distribution at a number between 0 and 1 that a hash of the document gives. The same seed always
gives the same copies, and every source comes out at its weight on average, whole or fractional.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.llm.groups import with_group_value
from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

SEED = 7
#: Default weights are the present shares to this power: below 1, small sources gain.
FLATTEN = 0.7


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = FLATTEN) -> DataFrame:
    """(source, rate) such that repeating by rate gives every source its share of the text.

    weights: (source, weight), any positive scale; a source that it lacks has weight 0 and goes.
    Without weights, present sizes are flattened. The total amount of text stays the same.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        wanted = weights.select(F.col("source").alias("_source"), "weight")
        sizes = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["weight"])
    sizes = cut_lineage(sizes)
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return sizes.crossJoin(totals).select(
        "source", F.expr("coalesce(try_divide(weight * all_size, all_weight * size), 0D)").alias("rate")
    )


def poisson_steps(rates: DataFrame) -> DataFrame:
    """rates with `steps`: the chance of k repetitions or fewer, for k = 0, 1, ... A document whose
    number is u has as many repetitions as there are steps at or below u.

    The list ends where the rest of the distribution is beyond the precision of a double. Logs keep
    large rates exact.
    """
    last = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    fold = """aggregate(sequence(1, last),
      named_struct('log', -rate, 'sum', exp(-rate), 'out', array(exp(-rate))),
      (a, k) -> named_struct(
        'log', a.log + ln(rate) - ln(k),
        'sum', a.sum + exp(a.log + ln(rate) - ln(k)),
        'out', a.out || array(a.sum + exp(a.log + ln(rate) - ln(k)))),
      a -> a.out)"""
    return rates.withColumn("last", last).withColumn(
        "steps", F.when(F.col("rate") > 0, F.expr(fold)).otherwise(F.array(F.lit(2.0)))
    ).drop("last")


def mix(docs: DataFrame, weights: DataFrame | None = None, flatten: float = FLATTEN, seed: int = SEED) -> DataFrame:
    """docs with every row repeated by its source's rate, in random order, with `copy` from 0.

    Null sources are a source of their own. Rows draw by doc_id and text, so rows that are equal
    get equal counts; null ids and texts are fine. An empty table gives an empty result. A column
    named copy is replaced.
    """
    docs = docs.drop("copy")
    steps = poisson_steps(repetition_rates(docs, weights, flatten)).select("source", "steps")
    # 52 bits of the hash as a number from 0 to 1, both excluded.
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.struct("*").alias("row"), "source", draw.alias("draw"))
    copies = with_group_value(rows, steps, ["source"], "steps", F.size("steps"), by="draw").select(
        "row", "draw", F.size(F.filter("steps", lambda p: p <= F.col("draw"))).alias("times")
    )
    each = copies.where("times > 0").select("row", "draw", F.expr("explode(sequence(0, times - 1))").alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "draw", "copy").alias("order")
    return each.select("row", "copy", order).repartition("order").sortWithinPartitions("order").select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents mixed so that small sources gain."""
    return mix(read_table(spark, tables, "documents"))
