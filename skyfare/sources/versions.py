"""Sets of tables that are replaced as a whole.

Every set is written to a folder of its own under a root folder.  Publishing
it adds one row to the root's log, and readers take the newest set logged.  A
stop midway leaves the earlier set in force, and nothing is deleted or
overwritten while others read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.sources.tables import read_parquet


def new_version(root: str) -> str:
    """A folder for the next set; it counts once it is published."""
    return f"{root.rstrip('/')}/set-{uuid.uuid4().hex}"


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current set of ``root``."""
    log = _log(spark, root)
    last = 0 if log is None else log.agg(F.max("number")).first()[0]
    spark.createDataFrame([(last + 1, version)], "number long, version string").coalesce(1) \
        .write.mode("append").parquet(f"{root.rstrip('/')}/published")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the set published last, or None."""
    log = _log(spark, root)
    return None if log is None else log.agg(F.max_by("version", "number")).first()[0]


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    return read_parquet(spark, f"{root.rstrip('/')}/published")
