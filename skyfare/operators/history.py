"""Price history analytics: changes between runs, volatility, curves and carriers.

As with the dashboard reports, snapshots are first reduced per ``search_id``
(plus whatever snapshot column the report groups by), so the join with the
dimension side and the final grouping see one row per search and key
rather than one per fare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import expressions as X
from skyfare.operators.facts import MAX_BROADCAST_DIMS, checked_broadcast, fare_facts, search_dims
from skyfare.schemas import PRICE

GROUP4 = ["origin_iata", "destination_iata", "departure_date", "currency"]

# Medians of medians may fall on quarters of a cent; in this unit all are whole numbers, which doubles hold exactly.
QUARTER_CENTS = 400


def price_change_by_run(fare_snapshots: DataFrame) -> DataFrame:
    """Per search and collection: lowest price and its change from the search's previous collection."""
    runs = fare_snapshots.groupBy("search_id", "collected_at").agg(
        F.count(F.lit(1)).alias("offers"), F.min("price_total").alias("min_price"))
    w = Window.partitionBy("search_id").orderBy("collected_at")
    return (runs
            .withColumn("prev_collected_at", F.lag("collected_at").over(w))
            .withColumn("prev_min_price", F.lag("min_price").over(w))
            .withColumn("change", (F.col("min_price") - F.col("prev_min_price")).cast(PRICE))
            .select("search_id", "collected_at", "offers", "min_price", "prev_collected_at",
                    "prev_min_price", "change"))


def price_drops(changes: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Collections whose lowest price fell below the previous one, with route and drop size."""
    drops = changes.filter(F.col("change") < 0)
    pct = F.when(F.col("prev_min_price") > 0,
                 ((F.col("prev_min_price") - F.col("min_price")) / F.col("prev_min_price") * 100).cast("double"))
    return (drops.join(search_dims(search_configs, routes), "search_id")
            .select("search_id", "collected_at", "origin_iata", "destination_iata", "departure_date",
                    "currency", "prev_min_price", "min_price", pct.alias("drop_pct")))


def fare_volatility(facts: DataFrame) -> DataFrame:
    """Spread, mean, sample standard deviation and coefficient of variation per group."""
    p = F.col("price_total").cast("double")
    res = (facts.filter(F.col("price_total").isNotNull())
           .groupBy(*GROUP4)
           .agg(F.count(F.lit(1)).alias("offers"), F.min("price_total").alias("min_price"),
                F.max("price_total").alias("max_price"),
                (F.sum("price_total").cast("double") / F.count(F.lit(1))).alias("mean_price"),
                F.stddev_samp(p).alias("stddev_price")))
    cv = F.when((F.col("mean_price") != 0) & F.col("stddev_price").isNotNull(),
                F.col("stddev_price") / F.col("mean_price"))
    return res.withColumn("stddev_price", F.when(F.col("offers") > 1, F.col("stddev_price"))) \
              .withColumn("cv", cv)


def _priced_per_search(fare_snapshots: DataFrame, extra_keys: list) -> DataFrame:
    """Per search (and extra keys), over priced snapshots: count, min and cent sum."""
    return (fare_snapshots.filter(F.col("price_total").isNotNull())
            .groupBy("search_id", *extra_keys)
            .agg(F.count(F.lit(1)).alias("offers"), F.min("price_total").alias("min_price"),
                 X.cents_sum("price_total").alias("cents")))


def _curve(per_search: DataFrame, dims: DataFrame, keys: list, key_exprs: dict) -> DataFrame:
    joined = per_search.join(dims, "search_id")
    for name, expr in key_exprs.items():
        joined = joined.withColumn(name, expr)
    res = joined.groupBy(*keys).agg(F.sum("offers").alias("offers"), F.min("min_price").alias("min_price"),
                                    F.sum("cents").alias("cents"))
    res = X.with_rounded_mean(res, "cents", "offers", "avg_price")
    return res.select(*keys, F.col("offers").cast("bigint"), "min_price", "avg_price")


def booking_window_curve(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Count, min and rounded mean price by days between collection and departure."""
    per_search = _priced_per_search(fare_snapshots.withColumn("collected_date", F.to_date("collected_at")),
                                    ["collected_date"])
    keys = ["origin_iata", "destination_iata", "currency", "days_before"]
    return _curve(per_search, search_dims(search_configs, routes), keys,
                  {"days_before": F.datediff("departure_date", "collected_date").cast("int")})


def iso_weekday(date_col) -> F.Column:
    """1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(date_col) + 5) % 7 + 1).cast("int")


def departure_weekday_profile(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Count, min and rounded mean price by ISO weekday of departure."""
    keys = ["origin_iata", "destination_iata", "currency", "weekday"]
    return _curve(_priced_per_search(fare_snapshots, []), search_dims(search_configs, routes), keys,
                  {"weekday": iso_weekday("departure_date")})


def cheapest_departure_date(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and currency: the departure date with the lowest fare (earliest on ties)."""
    per_date = (_priced_per_search(fare_snapshots, []).join(search_dims(search_configs, routes), "search_id")
                .groupBy("origin_iata", "destination_iata", "currency", "departure_date")
                .agg(F.min("min_price").alias("p")))
    best = per_date.groupBy("origin_iata", "destination_iata", "currency").agg(
        F.min(F.struct("p", "departure_date")).alias("b"), F.count(F.lit(1)).alias("dates_seen"))
    return best.select("origin_iata", "destination_iata", "currency", F.col("b.departure_date").alias("departure_date"),
                       F.col("b.p").alias("cheapest_price"), "dates_seen")


def nonstop_premium(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Cheapest non-stop minus cheapest connecting fare, where both exist."""
    per_search = (fare_snapshots.filter(F.col("price_total").isNotNull() & F.col("stops").isNotNull())
                  .groupBy("search_id")
                  .agg(F.min(F.when(F.col("stops") == 0, F.col("price_total"))).alias("ns"),
                       F.min(F.when(F.col("stops") > 0, F.col("price_total"))).alias("cn")))
    res = (per_search.join(search_dims(search_configs, routes), "search_id")
           .groupBy(*GROUP4).agg(F.min("ns").alias("min_nonstop"), F.min("cn").alias("min_connecting"))
           .filter(F.col("min_nonstop").isNotNull() & F.col("min_connecting").isNotNull()))
    return res.withColumn("premium", (F.col("min_nonstop") - F.col("min_connecting")).cast(PRICE))


def route_summary(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """One line per route and currency: searches, snapshots, dates, collection span and lowest fare."""
    per_search = fare_snapshots.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("collected_at").alias("first"),
        F.max("collected_at").alias("last"), F.min("price_total").alias("p"))
    keys = ["origin_iata", "destination_iata", "currency"]
    res = (per_search.join(search_dims(search_configs, routes), "search_id")
           .groupBy(*keys)
           .agg(F.min(F.struct("route_id", "is_active")).alias("r"),
                F.countDistinct("search_id").alias("searches"), F.sum("n").alias("snapshots"),
                F.countDistinct("departure_date").alias("departure_dates"),
                F.min("first").alias("first_collected_at"), F.max("last").alias("last_collected_at"),
                F.min("p").alias("min_price")))
    return res.select(*keys, F.col("r.route_id").alias("route_id"), F.col("r.is_active").alias("is_active"),
                      "searches", F.col("snapshots").cast("bigint"), "departure_dates",
                      "first_collected_at", "last_collected_at", "min_price")


def carrier_share(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Each carrier's share of a route's fares and its lowest price (NULL carrier is its own row)."""
    per_search = fare_snapshots.groupBy("search_id", "carrier_code").agg(
        F.count(F.lit(1)).alias("n"), F.min("price_total").alias("p"))
    keys = ["origin_iata", "destination_iata", "carrier_code"]
    res = (per_search.join(search_dims(search_configs, routes), "search_id")
           .groupBy(*keys).agg(F.sum("n").alias("offers"), F.min("p").alias("min_price")))
    route_total = F.sum("offers").over(Window.partitionBy("origin_iata", "destination_iata"))
    return res.select(*keys, F.col("offers").cast("bigint"),
                      (F.col("offers") / route_total).cast("double").alias("share"), "min_price")


def cheapest_carrier_by_route(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """The carrier of the lowest fare per route and currency (smallest code on ties)."""
    per_search = (fare_snapshots.filter(F.col("price_total").isNotNull() & F.col("carrier_code").isNotNull())
                  .groupBy("search_id", "carrier_code").agg(F.min("price_total").alias("p")))
    keys = ["origin_iata", "destination_iata", "currency"]
    res = (per_search.join(search_dims(search_configs, routes), "search_id")
           .groupBy(*keys)
           .agg(F.min(F.struct("p", "carrier_code")).alias("b"), F.countDistinct("carrier_code").alias("carriers")))
    return res.select(*keys, F.col("b.carrier_code").alias("carrier_code"), F.col("b.p").alias("price"), "carriers")


def exact_median(counts: DataFrame, keys: list, value: str, count: str, out: str) -> DataFrame:
    """Per group of ``keys``: the exact median of ``value`` weighted by ``count``.

    The middle value for an odd total, the mean of the two middle values for
    an even one.  Works from (group, value, count) rows: a running count in
    value order finds the middle ranks, so a group's work is a sort of its
    distinct values, which spills to disk rather than filling memory.
    """
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (counts.withColumn("__cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("__n", F.sum(count).over(Window.partitionBy(*keys))))
    lower = F.floor((F.col("__n") + 1) / 2)
    upper = F.floor(F.col("__n") / 2) + 1
    res = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("__cum") >= lower, F.col(value))).alias("__lo"),
        F.min(F.when(F.col("__cum") >= upper, F.col(value))).alias("__hi"))
    return res.select(*keys, ((F.col("__lo") + F.col("__hi")) / 2).cast("double").alias(out))


def price_outliers(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
                   factor: float = 5.0, work_dir: str | None = None) -> DataFrame:
    """Fares more than ``factor`` median absolute deviations from their group's median.

    Groups are (route, departure date, search currency) of the fare facts.
    Both medians are exact and computed from counts per distinct price (and
    per distinct deviation).  Snapshots are counted per (search, price)
    before the dimension join, so a hot group costs a sort of its distinct
    prices, not a buffer of its rows.  The group statistics are then spread
    back to one row per search, and the snapshots are scanned a second time
    and joined to that small table on ``search_id`` only.  Given a
    ``work_dir`` (a shared folder), that table is written there once,
    counted and, within ``MAX_BROADCAST_DIMS`` rows, broadcast, so the
    second pass over the snapshots is map-only.
    """
    dims = search_dims(search_configs, routes).select("search_id", *GROUP4)
    priced = fare_snapshots.filter(F.col("price_total").isNotNull()).select(
        "snapshot_id", "search_id", "price_total", (F.col("price_total") * QUARTER_CENTS).cast("double").alias("p"))
    counts = (priced.groupBy("search_id", "p").agg(F.count(F.lit(1)).alias("n"))
              .join(dims, "search_id")
              .groupBy(*GROUP4, "p").agg(F.sum("n").alias("n")))
    med = exact_median(counts, GROUP4, "p", "n", "median_price")
    dev_counts = (counts.join(med, GROUP4)
                  .withColumn("dev", F.abs(F.col("p") - F.col("median_price")))
                  .groupBy(*GROUP4, "dev").agg(F.sum("n").alias("n")))
    mad = exact_median(dev_counts, GROUP4, "dev", "n", "mad").filter(F.col("mad") > 0)
    per_search = dims.join(med.join(mad, GROUP4), GROUP4)
    if work_dir is not None:
        per_search.write.mode("overwrite").parquet(f"{work_dir}/group_stats")
        per_search = checked_broadcast(per_search.sparkSession.read.parquet(f"{work_dir}/group_stats"),
                                       MAX_BROADCAST_DIMS)
    return (priced.join(per_search, "search_id")
            .withColumn("dev", F.abs(F.col("p") - F.col("median_price")))
            .filter(F.col("dev") > factor * F.col("mad"))
            .select("snapshot_id", *GROUP4, "price_total", (F.col("median_price") / QUARTER_CENTS).alias("median_price"),
                    (F.col("mad") / QUARTER_CENTS).alias("mad"), (F.col("dev") / F.col("mad")).alias("score")))


def route_price_percentiles(facts: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per route and currency."""
    keys = ["origin_iata", "destination_iata", "currency"]
    res = (facts.filter(F.col("price_total").isNotNull())
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("offers"),
                F.percentile_approx(F.col("price_total").cast("double"), [0.1, 0.5, 0.9], accuracy).alias("q")))
    return res.select(*keys, "offers", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def distinct_itineraries_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (carrier, departure, arrival, stops) itineraries per route."""
    parts = ["carrier_code", "departure_time", "arrival_time", "stops"]
    full = facts.filter(F.col("carrier_code").isNotNull() & F.col("departure_time").isNotNull()
                        & F.col("arrival_time").isNotNull() & F.col("stops").isNotNull())
    res = full.groupBy("origin_iata", "destination_iata").agg(
        F.count(F.lit(1)).alias("offers"),
        F.approx_count_distinct(F.struct(*parts), rsd).alias("est"))
    return res.select("origin_iata", "destination_iata", "offers",
                      F.least(F.col("est"), F.col("offers")).cast("double").alias("itineraries"))


def heavy_routes(fare_snapshots: DataFrame, search_configs: DataFrame, routes: DataFrame,
                 min_share: float = 0.01) -> DataFrame:
    """Routes holding at least ``min_share`` of all fare facts, with their share.

    Counts are reduced per search before the join, so the share is exact at
    the cost of one small aggregation.
    """
    per_search = fare_snapshots.groupBy("search_id").agg(F.count(F.lit(1)).alias("n"))
    per_route = (per_search.join(search_dims(search_configs, routes), "search_id")
                 .groupBy("origin_iata", "destination_iata").agg(F.sum("n").alias("n")))
    total = per_route.agg(F.sum("n")).scalar()
    return (per_route.withColumn("share", (F.col("n") / total).cast("double"))
            .filter(F.col("share") >= min_share)
            .select("origin_iata", "destination_iata", "share"))

