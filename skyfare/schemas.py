"""Declared schemas of the watch list, raw inputs and warehouse tables.

The four warehouse tables keep the column order, types and not-null rules
of their DDL; price is DECIMAL(12,2) throughout and all times are zoneless
UTC wall times (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
NTZ = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


ROUTES = _schema(
    ("route_id", T.LongType(), False),
    ("origin_iata", T.StringType(), False),
    ("destination_iata", T.StringType(), False),
    ("is_active", T.BooleanType(), False),
)

SEARCH_CONFIGS = _schema(
    ("search_id", T.LongType(), False),
    ("route_id", T.LongType(), False),
    ("departure_date", T.DateType(), False),
    ("adults", T.IntegerType(), False),
    ("cabin", T.StringType(), False),
    ("currency", T.StringType(), False),
    ("non_stop", T.BooleanType(), False),
)

FARE_SNAPSHOTS = _schema(
    ("snapshot_id", T.LongType(), False),
    ("search_id", T.LongType(), False),
    ("carrier_code", T.StringType(), True),
    ("validating_airline_code", T.StringType(), True),
    ("departure_time", NTZ, True),
    ("arrival_time", NTZ, True),
    ("stops", T.IntegerType(), True),
    ("duration_minutes", T.IntegerType(), True),
    ("price_total", PRICE, True),
    ("currency", T.StringType(), True),
    ("collected_at", NTZ, False),
)

INGEST_RUNS = _schema(
    ("run_id", T.LongType(), False),
    ("started_at", NTZ, False),
    ("finished_at", NTZ, True),
    ("status", T.StringType(), False),
    ("rows_inserted", T.IntegerType(), True),
    ("error_message", T.StringType(), True),
)

WAREHOUSE = {
    "routes": ROUTES,
    "search_configs": SEARCH_CONFIGS,
    "fare_snapshots": FARE_SNAPSHOTS,
    "ingest_runs": INGEST_RUNS,
}

# Text length limits of the warehouse columns (characters).
LENGTH_LIMITS = {
    "routes": {"origin_iata": 3, "destination_iata": 3},
    "search_configs": {"cabin": 20, "currency": 3},
    "fare_snapshots": {"carrier_code": 8, "validating_airline_code": 8, "currency": 3},
    "ingest_runs": {"status": 20},
}

WATCH_ROUTES = _schema(
    ("route_pos", T.IntegerType(), False),
    ("origin", T.StringType(), False),
    ("destination", T.StringType(), False),
    ("label", T.StringType(), True),
)

WATCH_DATES = _schema(
    ("date_pos", T.IntegerType(), False),
    ("departure_date", T.DateType(), False),
)

SEARCH_SETTINGS = _schema(
    ("adults", T.IntegerType(), True),
    ("cabin", T.StringType(), True),
    ("currency", T.StringType(), True),
    ("non_stop", T.BooleanType(), True),
    ("max_offers", T.IntegerType(), True),
)

FARE_THRESHOLDS = _schema(
    ("route_key", T.StringType(), False),
    ("threshold", PRICE, False),
)

FETCH_RESPONSES = _schema(
    ("response_id", T.LongType(), False),
    ("run_id", T.LongType(), False),
    ("run_started_at", NTZ, False),
    ("request_seq", T.IntegerType(), False),
    ("origin", T.StringType(), False),
    ("destination", T.StringType(), False),
    ("departure_date", T.DateType(), False),
    ("adults", T.IntegerType(), False),
    ("cabin", T.StringType(), False),
    ("currency", T.StringType(), False),
    ("non_stop", T.BooleanType(), False),
    ("max_offers", T.IntegerType(), False),
    ("fetched_at", NTZ, False),
    ("status_code", T.IntegerType(), True),
    ("body", T.StringType(), True),
    ("error", T.StringType(), True),
)

RAW_OFFER_FILES = _schema(
    ("file_name", T.StringType(), False),
    ("content", T.StringType(), False),
)

# Prices per search and minute, kept beside the snapshots they sum up.
PRICE_ROLLUP = _schema(
    ("search_id", T.LongType(), False),
    ("snapshot_time", NTZ, False),
    ("offers", T.LongType(), False),
    ("priced", T.LongType(), False),
    ("price_sum", T.DecimalType(22, 2), True),
    ("min_price", PRICE, True),
    ("max_price", PRICE, True),
    ("last_collected_at", NTZ, False),
)

INPUTS = {
    "watch_routes": WATCH_ROUTES,
    "watch_dates": WATCH_DATES,
    "search_settings": SEARCH_SETTINGS,
    "fare_thresholds": FARE_THRESHOLDS,
    "fetch_responses": FETCH_RESPONSES,
    "raw_offer_files": RAW_OFFER_FILES,
}

ALL_TABLES = {**INPUTS, **WAREHOUSE, "price_rollup": PRICE_ROLLUP}

# The eleven fields of a normalized offer, in output order.
NORMALIZED_OFFER = _schema(
    ("origin_iata", T.StringType(), True),
    ("destination_iata", T.StringType(), True),
    ("departure_time", T.StringType(), True),
    ("arrival_time", T.StringType(), True),
    ("carrier_code", T.StringType(), True),
    ("validating_airline_code", T.StringType(), True),
    ("stops", T.IntegerType(), True),
    ("duration_minutes", T.IntegerType(), True),
    ("price_total", PRICE, True),
    ("currency", T.StringType(), True),
    ("collected_at", NTZ, True),
)
NORMALIZED_COLUMNS = [f.name for f in NORMALIZED_OFFER.fields]
