"""Where jobs keep what they write: a shared folder named by the cluster.

Jobs that store tables (the title index, recommendation tables, stream checkpoints and
sinks) write under ``spark.checkpoint.dir``, the shared folder every executor can reach.
A machine-local temporary folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: spark.checkpoint.dir, else the context's checkpoint folder,
    else a folder in the warehouse, which all executors reach as well."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cinelift/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df into the shared checkpoint folder and return a DataFrame reading it.

    A reliable checkpoint survives the loss of the executors that computed it, unlike a
    local checkpoint.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
