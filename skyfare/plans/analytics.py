"""Price history, quality and approximate-statistics jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import facts as FF
from skyfare.operators import history as H
from skyfare.operators import quality as Q
from skyfare.session import new_run_dir
from skyfare.sources.tables import Tables


def _warehouse(spark: SparkSession, base_dir: str):
    t = Tables(spark, base_dir)
    return t.fare_snapshots, t.search_configs, t.routes


def price_change_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.price_change_by_run(Tables(spark, base_dir).fare_snapshots)


def price_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    snaps, configs, routes = _warehouse(spark, base_dir)
    return H.price_drops(H.price_change_by_run(snaps), configs, routes)


def fare_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.fare_volatility(FF.fare_facts(*_warehouse(spark, base_dir)))


def booking_window_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.booking_window_curve(*_warehouse(spark, base_dir))


def departure_weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.departure_weekday_profile(*_warehouse(spark, base_dir))


def cheapest_departure_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.cheapest_departure_date(*_warehouse(spark, base_dir))


def nonstop_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.nonstop_premium(*_warehouse(spark, base_dir))


def route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.route_summary(*_warehouse(spark, base_dir))


def carrier_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.carrier_share(*_warehouse(spark, base_dir))


def cheapest_carrier_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.cheapest_carrier_by_route(*_warehouse(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.price_outliers(*_warehouse(spark, base_dir), work_dir=new_run_dir(spark, "price_outliers"))


def route_price_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.route_price_percentiles(FF.fare_facts(*_warehouse(spark, base_dir)))


def distinct_itineraries_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.distinct_itineraries_approx(FF.fare_facts(*_warehouse(spark, base_dir)))


def heavy_routes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.heavy_routes(*_warehouse(spark, base_dir))


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.constraint_violations(t.routes, t.search_configs, t.fare_snapshots, t.ingest_runs)


def duplicate_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.duplicate_offers(Tables(spark, base_dir).fare_snapshots)


def snapshot_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.snapshot_dedup(Tables(spark, base_dir).fare_snapshots)


def currency_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.currency_mismatch(t.fare_snapshots, t.search_configs)


def stale_searches(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    return Q.stale_searches(*_warehouse(spark, base_dir), days=days)


def run_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.run_reconciliation(t.ingest_runs, t.fare_snapshots)


def run_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.run_health_daily(Tables(spark, base_dir).ingest_runs)


def watch_list_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return Q.watch_list_coverage(t.watch_routes, t.routes, t.search_configs, t.fare_snapshots)


def buy_or_wait_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from skyfare.operators.model import buy_or_wait
    return buy_or_wait(*_warehouse(spark, base_dir), work_dir=new_run_dir(spark, "buy_or_wait"))
