"""Helpers shared by the corpus operators: reading tables and staging intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.session import new_run_dir
from skyfare.sources.tables import spread, table_path

BROADCAST_ROWS = 100_000    # of a few narrow columns each: some MB


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Table ``table`` of a table folder, as stored."""
    return spark.read.parquet(table_path(base_dir, table))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table, spread over all cores when it is stored as a few splits."""
    return spread(read(spark, base_dir, "documents"))


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    Cuts the lineage: later steps start from the files, whichever executors
    are lost meanwhile, and costly steps run once.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few; otherwise as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
