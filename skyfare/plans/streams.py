"""Streaming jobs over a table folder, run to completion with ``availableNow``.

Each call streams the folder's table through a fresh checkpoint and sink
under the shared folder, then returns the sink's table.  Running a stream
continuously is the same call on the streaming module with
``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.session import apply_settings, new_run_dir
from skyfare.sources.tables import Tables
from skyfare.streaming import jobs as S
from skyfare.streaming.sources import base_table_stream

RUN_STATUS_COLUMNS = ["run_id", "started_at", "status", "rows_inserted", "rows_written"]


def _dirs(spark: SparkSession, job: str):
    apply_settings(spark)
    root = new_run_dir(spark, job)
    return f"{root}/out", f"{root}/checkpoint"


def incremental_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "incremental_normalize")
    S.incremental_normalize(base_table_stream(spark, base_dir, "fetch_responses"), out, ckpt)
    return spark.read.parquet(out)


def incremental_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "incremental_replay")
    S.incremental_replay(base_table_stream(spark, base_dir, "raw_offer_files"), out, ckpt)
    return spark.read.parquet(out)


def streaming_cheapest(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "streaming_cheapest")
    t = Tables(spark, base_dir)
    S.streaming_cheapest(base_table_stream(spark, base_dir, "fare_snapshots"), t.search_configs, t.routes, out, ckpt)
    return spark.read.parquet(out)


def streaming_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "streaming_alerts")
    t = Tables(spark, base_dir)
    S.streaming_alerts(base_table_stream(spark, base_dir, "fare_snapshots"), t.search_configs, t.routes,
                       t.fare_thresholds, out, ckpt)
    return spark.read.parquet(f"{out}/current")


def streaming_run_status(spark: SparkSession, base_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "streaming_run_status")
    S.streaming_run_status(base_table_stream(spark, base_dir, "fetch_responses"), out, ckpt)
    rows = spark.read.parquet(out).withColumn("run_id", F.col("run_id").cast("bigint"))
    return rows.select(*RUN_STATUS_COLUMNS)
