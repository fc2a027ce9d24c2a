"""Keep the price roll-up of a snapshot table that other jobs load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.operators import rollup as RO
from skyfare.session import new_run_dir
from skyfare.sources.tables import Tables
from skyfare.sources.warehouse import Warehouse


def take_in(fare_snapshots: DataFrame, store: Warehouse) -> None:
    """Sum up the runs in ``fare_snapshots`` in place of what ``store`` has of them.

    Runs are told by their collection time.  Pass each new, late or reloaded
    run with all its snapshots; the rest of the history is not read.  One
    commit makes all sums count together.
    """
    run = F.unix_micros(F.col("collected_at").cast("timestamp")).alias("run_id")
    sums = store.stage(RO.run_rollup(fare_snapshots.select("*", run), "run_id"), "price-rollup")
    runs = [row.run_id for row in sums.select("run_id").distinct().collect()]
    if runs:
        # One task writes a date, and its searches lie together.
        store.replace_runs("price_rollup", sums.withColumn("collected_date", F.to_date("snapshot_time"))
                           .hint("rebalance", "collected_date").sortWithinPartitions("collected_date", "search_id"), runs)
        store.commit()


def price_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum up all snapshots of ``base_dir`` in a new store and return its rows per search and minute."""
    tables = Tables(spark, base_dir)
    store = Warehouse(spark, None, new_run_dir(spark, "price_rollup"))
    take_in(tables.fare_snapshots, store)
    return RO.price_rollup(store.table("price_rollup"))
