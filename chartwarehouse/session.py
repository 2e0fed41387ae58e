"""Shared working folders for jobs that write before they return.

Work that must survive the loss of an executor is written to the shared
folder the cluster names in ``spark.checkpoint.dir``; every run takes its own
new subfolder there, so runs never overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; it must be set."""
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty subfolder of the shared folder for one run."""
    return f"{shared_dir(spark)}/chartwarehouse/{purpose}-{uuid.uuid4().hex}"


#: Rows that a task decodes at once from Parquet files of whole documents.
DOCUMENT_ROWS = 256

#: Bytes of rows that a task hands to Python at once.
DOCUMENT_BYTES = "8m"


def expect_documents(spark: SparkSession) -> None:
    """Have tasks decode few rows of a Parquet file at once, and hand few to Python, as whole documents need.

    Spark decodes 4096 rows at once, which takes hundreds of MB a task for charts of some
    70 KB, and hands 64 MB to Python, which holds them several times over. It has no such options
    per table, so they are set for the session; a lower number of rows and a chosen number of bytes stay.
    """
    rows, size = "spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(rows, min(int(spark.conf.get(rows)), DOCUMENT_ROWS))
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, DOCUMENT_BYTES)


def dealt_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys`` over a fixed number of tasks, for rows that hold whole documents.

    Without a number, adaptive execution gathers partitions by their compressed size, and
    documents take many times that in memory.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet in the shared folder and read again, for results used more than once."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
