"""Load the service's CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelift.sources.csv_files import read_catalog_csv, read_ratings_csv
from cinelift.sources.store import write_table


def ingest_catalog(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read the catalogue CSV by header name and write it as a typed table."""
    return write_table(read_catalog_csv(spark, csv_path), table_path)


def ingest_ratings(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read the ratings CSV by header name, keep every line, and write it as a typed table."""
    return write_table(read_ratings_csv(spark, csv_path), table_path)
