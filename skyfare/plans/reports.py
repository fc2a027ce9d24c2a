"""Report jobs over a fare warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import facts as FF
from skyfare.operators import reports as R
from skyfare.sources.tables import Tables, newest_snapshots


def _warehouse(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t.fare_snapshots, t.search_configs, t.routes


def _latest(spark: SparkSession, base_dir: str):
    """The tables for reports on the newest collection, which need no older snapshots."""
    t = Tables(spark, base_dir)
    return newest_snapshots(spark, base_dir), t.search_configs, t.routes


def fare_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return FF.fare_facts(*_warehouse(spark, base_dir))


def cheapest_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cheapest_by_route(*_warehouse(spark, base_dir))


def latest_fares(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latest_fares(*_latest(spark, base_dir))


def latest_fares_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latest_fares_by_route(*_warehouse(spark, base_dir))


def route_fares(spark: SparkSession, base_dir: str, origin: str | None = None,
                destination: str | None = None) -> DataFrame:
    snaps, configs, routes = _latest(spark, base_dir)
    route = FF.selection(spark, origin, destination) if origin else FF.default_route(routes)
    return R.route_fares(R.latest_rows(snaps, configs, routes), route)


def route_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.route_options(R.latest_rows(*_latest(spark, base_dir)))


def departure_dates(spark: SparkSession, base_dir: str, origin: str | None = None,
                    destination: str | None = None) -> DataFrame:
    snaps, configs, routes = _latest(spark, base_dir)
    route = FF.selection(spark, origin, destination) if origin else FF.default_route(routes)
    return R.departure_dates(R.latest_rows(snaps, configs, routes), route)


def price_trend(spark: SparkSession, base_dir: str, origin: str | None = None,
                destination: str | None = None, departure_date=None) -> DataFrame:
    snaps, configs, routes = _warehouse(spark, base_dir)
    sel = (FF.selection(spark, origin, destination, departure_date) if origin
           else FF.default_route_and_date(routes, configs))
    return R.price_trend(snaps, configs, routes, sel)


def price_trend_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.price_trend_all(*_warehouse(spark, base_dir))


def daily_price_trend(spark: SparkSession, base_dir: str, origin: str | None = None,
                      destination: str | None = None) -> DataFrame:
    snaps, configs, routes = _warehouse(spark, base_dir)
    route = FF.selection(spark, origin, destination) if origin else FF.default_route(routes)
    return R.daily_price_trend(snaps, configs, routes, route)


def trend_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.trend_ready(*_warehouse(spark, base_dir))


def overview_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return R.overview_counts(t.routes, t.fare_snapshots)


def fare_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.fare_labels(R.cheapest_groups(*_warehouse(spark, base_dir)))


def headline_fare(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.headline_fare(R.cheapest_groups(*_warehouse(spark, base_dir)))


def best_fare(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_fare(R.cheapest_groups(*_warehouse(spark, base_dir)))


def route_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return R.route_leaderboard(R.cheapest_groups(*_warehouse(spark, base_dir)), k)


def cheapest_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overview's cheapest-fare table with its display headings, in route order."""
    return R.display_table(R.cheapest_by_route(*_warehouse(spark, base_dir)), R.CHEAPEST_TABLE)


def latest_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-fares table with its display headings, cheapest first."""
    return R.display_table(R.latest_fares(*_latest(spark, base_dir)), R.LATEST_TABLE)


def route_table(spark: SparkSession, base_dir: str, origin: str | None = None,
                destination: str | None = None) -> DataFrame:
    """The route view's fare table with its display headings, cheapest first."""
    return R.display_table(route_fares(spark, base_dir, origin, destination), R.ROUTE_TABLE)
