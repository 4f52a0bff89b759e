"""Where jobs keep what they write when the caller names no folder.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs write
archives, stream checkpoints and staged tables under it. When it is unset the
SQL warehouse folder is used. Each run takes a fresh sub-folder, so a job
never removes or overwrites a folder it did not create itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/levyline/{purpose}/{uuid.uuid4().hex}"


def free_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of queries that have ended.

    Executors keep them until the driver's garbage collector finds the query
    gone, and a driver with free memory may not collect for half an hour.
    """
    spark._jvm.System.gc()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    Later steps then start from files that outlive any executor, and Spark
    plans them with the table's true size, so small results are broadcast and
    large ones are not. Shuffle files of the queries before it are deleted first.
    """
    return stored_at(df, run_folder(df.sparkSession, purpose))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    free_shuffles(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
