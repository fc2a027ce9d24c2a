"""Dashboard reports: latest, cheapest, trends, counts and selection lists.

Aggregating reports reduce the snapshots per ``search_id`` first (Spark
combines map-side, so a hot search costs one row per task), join the small
result to ``search_dims`` and finish the aggregation on the report's keys.
Selections (a route, a route and date) are small DataFrames joined to the
dimension side, so the filter reaches the snapshots as a join on
``search_id`` rather than a scan of every fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import expressions as X
from skyfare.operators.facts import MAX_BROADCAST_DIMS, checked_broadcast, fare_facts, search_dims

GROUP4 = ["origin_iata", "destination_iata", "departure_date", "currency"]


def latest_collection_time(fare_snapshots: DataFrame):
    """Scalar subquery: the greatest ``collected_at`` of all snapshots."""
    return fare_snapshots.agg(F.max("collected_at")).scalar()


# ------------------------------------------------------------------ latest

def latest_rows(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """All fares of the single most recent collection time, in no particular order."""
    latest = fare_snapshots.filter(F.col("collected_at") == latest_collection_time(fare_snapshots))
    facts = fare_facts(latest, search_configs, routes, broadcast_max_rows=None)
    return facts.select(
        "snapshot_id", "origin_iata", "destination_iata", "departure_date", "carrier_code",
        "stops", "duration_minutes", "price_total", "currency", "departure_time",
        "arrival_time", "collected_at",
    )


def latest_fares(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """All fares of the single most recent collection time, cheapest first (NULL prices last)."""
    return latest_rows(fare_snapshots, search_configs, routes).orderBy(
        F.asc_nulls_last("price_total"), "snapshot_id")


def route_fares(latest: DataFrame, route: DataFrame) -> DataFrame:
    """Latest fares of one route over all its departure dates, cheapest first."""
    return (latest.join(route.select("origin_iata", "destination_iata").distinct(),
                        ["origin_iata", "destination_iata"])
            .select("snapshot_id", "carrier_code", "stops", "duration_minutes", "price_total", "currency")
            .orderBy(F.asc_nulls_last("price_total"), "snapshot_id"))


def route_options(latest: DataFrame) -> DataFrame:
    """Routes present in the latest collection, labelled, cheapest route first.

    The input holds one collection, so it has at most one row per route of
    the fixed routes table; the final ranking runs over that bounded set.
    """
    per_route = latest.groupBy("origin_iata", "destination_iata").agg(F.min("price_total").alias("first_price"))
    order = Window.orderBy(F.asc_nulls_last("first_price"), "origin_iata", "destination_iata")
    return (per_route
            .withColumn("label", X.route_label())
            .withColumn("position", F.row_number().over(order).cast("int"))
            .select("origin_iata", "destination_iata", "label", "first_price", "position")
            .orderBy("position"))


def departure_dates(latest: DataFrame, route: DataFrame) -> DataFrame:
    """Sorted departure dates (YYYY-MM-DD) of one route in the latest collection."""
    return (latest.join(route.select("origin_iata", "destination_iata").distinct(),
                        ["origin_iata", "destination_iata"])
            .select(F.date_format("departure_date", "yyyy-MM-dd").alias("departure"))
            .distinct()
            .orderBy("departure"))


def latest_fares_by_route(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Each route's fares at its own most recent collection time."""
    dims = search_dims(search_configs, routes)
    per_search = fare_snapshots.groupBy("search_id").agg(F.max("collected_at").alias("search_last"))
    route_last = (per_search.join(dims, "search_id")
                  .groupBy("origin_iata", "destination_iata").agg(F.max("search_last").alias("route_last")))
    # (search_id, route_last): each dimension row meets at most one route's
    # last time, so counting the dimension side bounds this table too, and
    # within the bound it is broadcast into the second snapshot scan.
    wanted = dims.join(route_last, ["origin_iata", "destination_iata"]).select(
        "search_id", F.col("route_last").alias("collected_at"))
    if dims.count() <= MAX_BROADCAST_DIMS:
        wanted = F.broadcast(wanted)
    latest = fare_snapshots.join(wanted, ["search_id", "collected_at"], "left_semi")
    facts = fare_facts(latest, search_configs, routes, broadcast_max_rows=None)
    return facts.select(
        "snapshot_id", "origin_iata", "destination_iata", "departure_date", "carrier_code",
        "stops", "duration_minutes", "price_total", "currency", "collected_at",
    )


# ---------------------------------------------------------------- cheapest

def cheapest_groups(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """All-time cheapest price and newest check per route, departure date and search currency.

    Unordered: the building block of the overview, labels, leaderboard and alerts.
    """
    per_search = fare_snapshots.groupBy("search_id").agg(
        F.min("price_total").alias("cheapest_price"), F.max("collected_at").alias("last_checked"))
    return (per_search.join(search_dims(search_configs, routes), "search_id")
            .groupBy(*GROUP4)
            .agg(F.min("cheapest_price").alias("cheapest_price"), F.max("last_checked").alias("last_checked")))


def cheapest_by_route(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """The cheapest-by-route table in key order, as the overview shows it."""
    return cheapest_groups(fare_snapshots, search_configs, routes).orderBy(*GROUP4)


def fare_labels(cheapest: DataFrame) -> DataFrame:
    """Route key, route label, card title and money text for each cheapest-by-route row."""
    return cheapest.select(
        *GROUP4,
        X.route_key().alias("route_key"),
        X.route_label().alias("route_label"),
        F.concat(F.lit("Best Fare "), X.route_label()).alias("card_title"),
        X.money_text("currency", "cheapest_price").alias("money"),
    )


def headline_fare(cheapest: DataFrame) -> DataFrame:
    """The overview card as the dashboard computes it: the alphabetically first row."""
    first = cheapest.orderBy(*GROUP4).limit(1)
    return first.select(
        F.concat(F.lit("Best Fare "), X.route_label()).alias("title"),
        X.money_text("currency", "cheapest_price").alias("value"),
        *GROUP4, "cheapest_price",
    )


def best_fare(cheapest: DataFrame) -> DataFrame:
    """The lowest all-time fare per currency; ties by origin, destination, departure date."""
    best = (cheapest.filter(F.col("cheapest_price").isNotNull())
            .groupBy("currency")
            .agg(F.min(F.struct("cheapest_price", "origin_iata", "destination_iata", "departure_date")).alias("b")))
    return best.select(
        "currency", "b.origin_iata", "b.destination_iata", "b.departure_date", "b.cheapest_price",
        X.route_label("b.origin_iata", "b.destination_iata").alias("label"),
    ).orderBy("currency")


def route_leaderboard(cheapest: DataFrame, k: int = 10) -> DataFrame:
    """The k cheapest (route, departure date) rows per currency.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most k rows per currency.
    """
    order = Window.partitionBy("currency").orderBy(
        "cheapest_price", "origin_iata", "destination_iata", "departure_date")
    return (cheapest.filter(F.col("cheapest_price").isNotNull())
            .withColumn("position", F.row_number().over(order))
            .filter(F.col("position") <= k)
            .select("currency", F.col("position").cast("int").alias("position"),
                    "origin_iata", "destination_iata", "departure_date", "cheapest_price"))


# ------------------------------------------------------------------ trends

def _minute_stats(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
                  route_filter: DataFrame | None, keys: list) -> DataFrame:
    """Per (search_id, minute): min price, cent sum, priced count and row count, joined to dims."""
    dims = search_dims(search_configs, routes)
    if route_filter is not None:
        dims = dims.join(route_filter, route_filter.columns)
    snaps = fare_snapshots if route_filter is None else fare_snapshots.join(
        checked_broadcast(dims.select("search_id"), MAX_BROADCAST_DIMS), "search_id", "left_semi")
    per_search = (snaps.withColumn("snapshot_time", X.minute_bucket("collected_at"))
                  .groupBy("search_id", "snapshot_time")
                  .agg(F.min("price_total").alias("min_price"),
                       X.cents_sum("price_total").alias("cents"),
                       F.count("price_total").alias("priced"),
                       F.count(F.lit(1)).alias("offers")))
    grouped = (per_search.join(dims, "search_id")
               .groupBy(*keys)
               .agg(F.min("min_price").alias("min_price"), F.sum("cents").alias("cents"),
                    F.sum("priced").alias("priced"), F.sum("offers").alias("offers")))
    return X.with_rounded_mean(grouped, "cents", "priced", "avg_price")


def price_trend(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
                route_and_date: DataFrame) -> DataFrame:
    """Per collection minute: min and rounded mean price of one route and departure date."""
    sel = route_and_date.select("origin_iata", "destination_iata", "departure_date").distinct()
    res = _minute_stats(fare_snapshots, search_configs, routes, sel, ["snapshot_time"])
    return res.select("snapshot_time", "min_price", "avg_price").orderBy("snapshot_time")


def price_trend_all(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Every route and departure date's minute series: min, rounded mean and row count."""
    keys = ["origin_iata", "destination_iata", "departure_date", "snapshot_time"]
    res = _minute_stats(fare_snapshots, search_configs, routes, None, keys)
    return res.select(*keys, "min_price", "avg_price", F.col("offers").cast("bigint"))


def daily_price_trend(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
                      route: DataFrame) -> DataFrame:
    """Per collection day: min, rounded mean and max price of one route, all dates pooled."""
    dims = search_dims(search_configs, routes).join(
        route.select("origin_iata", "destination_iata").distinct(),
        ["origin_iata", "destination_iata"])
    snaps = fare_snapshots.join(checked_broadcast(dims.select("search_id"), MAX_BROADCAST_DIMS),
                                "search_id", "left_semi")
    res = X.rounded_mean_agg(
        snaps.withColumn("collected_date", F.to_date("collected_at")),
        ["collected_date"], "price_total", "avg_price",
        extra=[F.min("price_total").alias("min_price"), F.max("price_total").alias("max_price")])
    return res.select("collected_date", "min_price", "avg_price", "max_price").orderBy("collected_date")


def trend_ready(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Whether each route and departure date has at least two collection minutes."""
    keys = ["origin_iata", "destination_iata", "departure_date"]
    minutes = (fare_snapshots.select("search_id", X.minute_bucket("collected_at").alias("m"))
               .distinct()
               .join(search_dims(search_configs, routes), "search_id")
               .select(*keys, "m").distinct())
    return (minutes.groupBy(*keys).agg(F.count(F.lit(1)).alias("buckets"))
            .withColumn("ready", F.col("buckets") >= 2))


# ------------------------------------------------------------------ counts

def overview_counts(routes: DataFrame, fare_snapshots: DataFrame) -> DataFrame:
    """Number of routes (inactive included) and of snapshots, in one row."""
    spark = routes.sparkSession
    return spark.range(1).select(routes.agg(F.count(F.lit(1))).scalar().alias("routes"),
                                 fare_snapshots.agg(F.count(F.lit(1))).scalar().alias("snapshots"))


# ---------------------------------------------------------- display tables

# Column headings of the dashboard tables, from stored column name to heading.
DISPLAY_LABELS = {
    "origin_iata": "Origin",
    "destination_iata": "Destination",
    "departure_date": "Departure",
    "currency": "Currency",
    "cheapest_price": "Cheapest",
    "last_checked": "Last Checked",
    "carrier_code": "Carrier",
    "stops": "Stops",
    "duration_minutes": "Duration min",
    "price_total": "Price",
    "departure_time": "Dep Time",
    "arrival_time": "Arr Time",
}

CHEAPEST_TABLE = ["origin_iata", "destination_iata", "departure_date", "currency", "cheapest_price", "last_checked"]
LATEST_TABLE = ["origin_iata", "destination_iata", "departure_date", "carrier_code", "stops", "duration_minutes",
                "price_total", "currency", "departure_time", "arrival_time"]
ROUTE_TABLE = ["carrier_code", "stops", "duration_minutes", "price_total", "currency"]


def display_table(df: DataFrame, columns: list) -> DataFrame:
    """``columns`` of ``df`` under their dashboard headings, keeping the input's order."""
    return df.select(*[F.col(c).alias(DISPLAY_LABELS[c]) for c in columns])
