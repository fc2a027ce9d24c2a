"""Prices per search and minute, stored run by run, and the reports that need nothing else.

A run's rows are summed up once, when it is loaded.  Reports merge these sums,
so their cost follows the number of searches and collections rather than that
of offers, and loading a run again only replaces that run's sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions import expressions as X
from skyfare.operators.facts import search_dims
from skyfare.operators.reports import GROUP4


def run_rollup(fare_snapshots: DataFrame, *run: str) -> DataFrame:
    """Sums per search and minute of each run; ``run`` names the columns that tell runs apart."""
    return (fare_snapshots.groupBy(*run, "search_id", X.minute_bucket("collected_at").alias("snapshot_time"))
            .agg(F.count("*").alias("offers"), F.count("price_total").alias("priced"),
                 F.sum("price_total").cast("decimal(22,2)").alias("price_sum"), F.min("price_total").alias("min_price"),
                 F.max("price_total").alias("max_price"), F.max("collected_at").alias("last_collected_at")))


def _merged(rollup: DataFrame, *keys) -> DataFrame:
    return rollup.groupBy(*keys).agg(
        F.sum("offers").alias("offers"), F.sum("priced").alias("priced"),
        F.sum("price_sum").cast("decimal(22,2)").alias("price_sum"), F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"), F.max("last_collected_at").alias("last_collected_at"))


def price_rollup(rollup: DataFrame) -> DataFrame:
    """One row per search and minute, whichever runs and loads its sums came from."""
    return _merged(rollup, "search_id", "snapshot_time")


def _by_route(rollup: DataFrame, search_configs: DataFrame, routes: DataFrame, *keys) -> DataFrame:
    """Sums per search and time first, so that few rows meet the searches, and then per ``keys``."""
    times = [key for key in keys if key in ("snapshot_time", "collected_date")]
    return _merged(_merged(rollup, "search_id", *times).join(search_dims(search_configs, routes), "search_id"), *keys)


def cheapest_by_route(rollup: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """The cheapest-by-route report."""
    return _by_route(rollup, search_configs, routes, *GROUP4).select(
        *GROUP4, F.col("min_price").alias("cheapest_price"), F.col("last_collected_at").alias("last_checked")).orderBy(*GROUP4)


def price_trend_all(rollup: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Every route and departure date's minute series."""
    keys = ["origin_iata", "destination_iata", "departure_date", "snapshot_time"]
    return _averaged(_by_route(rollup, search_configs, routes, *keys)).select(*keys, "min_price", "avg_price", "offers")


def daily_price_trend(rollup: DataFrame, search_configs: DataFrame, routes: DataFrame, route: DataFrame) -> DataFrame:
    """The daily series of one route."""
    chosen = routes.join(route.select("origin_iata", "destination_iata").distinct(), ["origin_iata", "destination_iata"])
    days = rollup.withColumn("collected_date", F.to_date("snapshot_time"))
    return _averaged(_by_route(days, search_configs, chosen, "collected_date")).select(
        "collected_date", "min_price", "avg_price", "max_price").orderBy("collected_date")


def _averaged(sums: DataFrame) -> DataFrame:
    return X.with_rounded_mean(sums.withColumn("cents", (F.col("price_sum") * 100).cast("decimal(22,0)")), "cents", "priced", "avg_price")
