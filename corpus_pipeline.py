"""The training corpus, stage by stage: from raw documents to mixed, sharded training data.

Each stage is a function of (spark, docs, tables) and returns a DataFrame. Its result is written
as Parquet and read again as the next one's docs, so a lost executor never costs more than one
stage. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelift.llm.decontamination import drop_leaked
from cinelift.llm.mixing import mix
from cinelift.llm.quality import keep_good
from cinelift.llm.sharding import assign_shards
from cinelift.llm.simhash import keep_one_of_each
from cinelift.session import new_output_dir
from cinelift.sources.store import write_table
from cinelift.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain items of the benchmark table."""
    return drop_leaked(docs, read_table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats documents so that each source has its target weight."""
    return mix(docs).drop("copy")


def shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds each document's shard and its place there."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = new_output_dir(spark, "corpus-" + name.replace(" ", "-"))
        docs = write_table(stage(spark, docs, tables), folder)
    return docs
