"""Stored tables: write a result once, read it back, and version tables that must swap whole.

Everything goes through Spark's writers, so a task that dies mid-write leaves no partial
output (the job commit publishes only finished tasks).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.session import new_output_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write df as Parquet and return a DataFrame reading what was written."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """df, written to a fresh shared folder and read back. For large tables that are read several times:
    columns take far less disk than the rows of a checkpoint."""
    return write_table(df, new_output_dir(df.sparkSession, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at path, or an empty table of that schema when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_json_documents(docs: DataFrame, key: str, doc_col: str, folder: str) -> None:
    """Write one JSON line per request: {key: ..., "response": <the document>}."""
    line = F.concat(
        F.lit('{"'),
        F.lit(key),
        F.lit('":'),
        F.col(key).cast("string"),
        F.lit(',"response":'),
        F.col(doc_col),
        F.lit("}"),
    )
    docs.select(line.alias("value")).write.mode("overwrite").text(folder)


def new_version() -> str:
    """A version name that sorts in time order."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


COMMIT_SCHEMA = "version string, content string, committed_at timestamp"


def commit_version(spark: SparkSession, folder: str, version: str, content: str | None = None) -> None:
    """Publish a version once all of its tables are written. content: a mark of what it was built from.

    The commit log is append-only; readers take the newest committed version, so a failed
    build never replaces the index in use.
    """
    spark.createDataFrame([(version, content)], "version string, content string").withColumn(
        "committed_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{folder}/commits")


def latest_version(spark: SparkSession, folder: str, content: str | None = None) -> str:
    """The newest committed version, of that content if given (one value read back to the driver)."""
    commits = read_or_empty(spark, f"{folder}/commits", COMMIT_SCHEMA)
    if content is not None:
        commits = commits.where(F.col("content") == content)
    row = commits.agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no committed version under {folder}")
    return row[0]
