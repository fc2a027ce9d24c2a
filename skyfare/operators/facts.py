"""Fare facts: snapshots joined to their search config and route.

Two shapes of the same join are offered:

* ``fare_facts`` keeps one row per snapshot, for reports that need the
  snapshot's own columns.
* ``search_dims`` is the small dimension side (one row per search config,
  carrying its route).  Aggregating reports first reduce the snapshots per
  ``search_id`` and only then join it, so the large table is never
  shuffled for the join and a hot search cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "snapshot_id", "origin_iata", "destination_iata", "departure_date", "adults", "cabin",
    "non_stop", "currency", "carrier_code", "validating_airline_code", "stops",
    "duration_minutes", "price_total", "offer_currency", "departure_time", "arrival_time",
    "collected_at",
]

DIM_COLUMNS = [
    "search_id", "route_id", "origin_iata", "destination_iata", "is_active",
    "departure_date", "adults", "cabin", "currency", "non_stop",
]


def search_dims(search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per search config with its route's codes (inner join on route_id)."""
    return search_configs.join(routes, "route_id").select(*DIM_COLUMNS)


# Most search-dimension rows (a search config with its route, about ten short
# columns) broadcast to every task that joins the snapshot table.
MAX_BROADCAST_DIMS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count finds at most ``max_rows`` rows, else as it is.

    The count is a job over ``df``, so this is for dimension tables only.
    Spark cannot bound a join of two tables without statistics, so without
    the count it would shuffle the large side before AQE saw the small one.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def fare_facts(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
               broadcast_max_rows: int | None = MAX_BROADCAST_DIMS) -> DataFrame:
    """Each snapshot with its search config and route; unmatched snapshots are dropped.

    ``currency`` is the search's currency; the snapshot's own is ``offer_currency``.
    With ``broadcast_max_rows`` set, the dimension side is counted and, when
    within the bound, broadcast, so the snapshot table is joined map-side
    without a shuffle.  Pass None when the snapshots are already filtered
    to a small slice.
    """
    snaps = fare_snapshots.withColumnRenamed("currency", "offer_currency")
    dims = search_dims(search_configs, routes)
    if broadcast_max_rows is not None:
        dims = checked_broadcast(dims, broadcast_max_rows)
    return snaps.join(dims, "search_id").select(*FACT_COLUMNS)


def selection(spark, origin: str, destination: str, departure_date=None) -> DataFrame:
    """A one-row selection of a route (and optionally a departure date) from literals."""
    cols = [F.lit(origin).cast("string").alias("origin_iata"),
            F.lit(destination).cast("string").alias("destination_iata")]
    if departure_date is not None:
        cols.append(F.lit(departure_date).cast("date").alias("departure_date"))
    return spark.range(1).select(*cols)


def default_route(routes: DataFrame) -> DataFrame:
    """The selection used when no route is given: the codes of route 1."""
    return routes.filter(F.col("route_id") == 1).select("origin_iata", "destination_iata")


def default_route_and_date(routes: DataFrame, search_configs: DataFrame) -> DataFrame:
    """Route 1's codes with the departure date of search 1."""
    date = search_configs.filter(F.col("search_id") == 1).agg(F.min("departure_date")).scalar()
    return default_route(routes).select("*", date.alias("departure_date"))
