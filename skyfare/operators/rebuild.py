"""Routes, searches and snapshots from archived response files alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions import expressions as X
from skyfare.operators.offers import archive_integrity, archive_offers

# File names lack these settings of a request.
UNNAMED_SETTINGS = {"adults": 1, "cabin": "ECONOMY", "currency": "GBP", "non_stop": False}


def judged_files(raw_offer_files: DataFrame, settings: dict = UNNAMED_SETTINGS) -> DataFrame:
    """Every file name once, with the request it names and ``reason``: why it adds nothing, or null."""
    name = X.parse_archive_file_name("file_name")
    reason = (F.when(~F.col("name_ok"), "bad_name").when(~F.col("readable"), "unreadable")
              .when(F.col("elements") == 0, "empty"))
    return archive_integrity(raw_offer_files.where("file_name IS NOT NULL")).select(
        "file_name", name["request_origin"].alias("origin"), name["request_destination"].alias("destination"),
        name["departure_date"].alias("departure_date"), name["fetched_at"].alias("fetched_at"),
        *[F.lit(value).alias(key) for key, value in settings.items()], reason.alias("reason"))


def archived_offers(raw_offer_files: DataFrame, files: DataFrame) -> DataFrame:
    """Kept offers of ``files``, each under its file's request; the file stands for the run."""
    requests = files.select("file_name", "origin", "destination", "adults", "cabin",
                            F.col("currency").alias("search_currency"), "non_stop")
    kept = archive_offers(raw_offer_files, None).where("reason IS NULL").dropDuplicates(["file_name", "offer_pos"])
    return (kept.join(requests, "file_name").withColumnRenamed("file_name", "run_id")
            .withColumn("request_seq", F.lit(0)))


def rebuild_report(files: DataFrame, routes: DataFrame, configs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per rebuilt search: its files, the snapshots stored and their lowest price, and the fetch times."""
    per_search = snapshots.groupBy("search_id").agg(F.count("*").alias("snapshots"), F.min("price_total").alias("min_price"))
    key = ["origin_iata", "destination_iata", "departure_date"]
    searches = configs.join(routes, "route_id").join(per_search, "search_id", "left").select(
        *key, F.coalesce("snapshots", F.lit(0)).alias("snapshots"), "min_price")
    named = (files.withColumnsRenamed({"origin": "origin_iata", "destination": "destination_iata"}).groupBy(*key)
             .agg(F.count("*").alias("files"), F.min("fetched_at").alias("first_fetched_at"),
                  F.max("fetched_at").alias("last_fetched_at")))
    return named.join(searches, key).select(*key, "files", "snapshots", "min_price", "first_fetched_at", "last_fetched_at")
