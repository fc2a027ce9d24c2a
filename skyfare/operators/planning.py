"""Search planning: watch list to requests, request parameters and the fetch fan-out."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings used when the watch list leaves one unset.
DEFAULT_SETTINGS = {"adults": 1, "cabin": "ECONOMY", "currency": "GBP", "non_stop": False, "max_offers": 10}
SETTING_TYPES = {"adults": "int", "cabin": "string", "currency": "string", "non_stop": "boolean", "max_offers": "int"}

PLAN_COLUMNS = ["request_seq", "origin", "destination", "departure_date", *DEFAULT_SETTINGS]


def effective_settings(search_settings: DataFrame) -> DataFrame:
    """Exactly one row of settings: the configured value, or the default when NULL or absent.

    A global aggregate always yields one row, even over an empty table.
    """
    present = set(search_settings.columns)
    aggs = [(F.max(k) if k in present else F.lit(None)).cast(t).alias(k) for k, t in SETTING_TYPES.items()]
    one = search_settings.agg(*aggs)
    return one.select(*[F.coalesce(F.col(k), F.lit(v).cast(SETTING_TYPES[k])).alias(k)
                        for k, v in DEFAULT_SETTINGS.items()])


def search_plan(watch_routes: DataFrame, watch_dates: DataFrame, search_settings: DataFrame) -> DataFrame:
    """Every watched route with every watched date, route-major, sharing the settings.

    The watch list is a small fixed table, so the product and the ranking
    over it stay small whatever the size of the fare history.
    """
    routes = watch_routes.select(
        "origin", "destination",
        (F.row_number().over(Window.orderBy("route_pos")) - 1).alias("route_rank"))
    dates = watch_dates.select(
        "departure_date", (F.row_number().over(Window.orderBy("date_pos")) - 1).alias("date_rank"))
    n_dates = watch_dates.agg(F.count(F.lit(1))).scalar()
    settings = effective_settings(search_settings)
    shared = [settings.agg(F.max(k)).scalar().alias(k) for k in DEFAULT_SETTINGS]
    # Every route with every date is the plan itself; both lists are small fixed tables.
    plan = (routes.crossJoin(F.broadcast(dates))
            .withColumn("request_seq", (F.col("route_rank") * n_dates + F.col("date_rank")).cast("int")))
    return plan.select("request_seq", "origin", "destination", "departure_date", *shared)


def request_params(plan: DataFrame) -> DataFrame:
    """The eight text query parameters of each planned request."""
    return plan.select(
        "request_seq",
        F.col("origin").alias("originLocationCode"),
        F.col("destination").alias("destinationLocationCode"),
        F.date_format("departure_date", "yyyy-MM-dd").alias("departureDate"),
        F.col("adults").cast("string").alias("adults"),
        F.col("cabin").alias("travelClass"),
        F.col("currency").alias("currencyCode"),
        F.lower(F.col("non_stop").cast("string")).alias("nonStop"),
        F.col("max_offers").cast("string").alias("max"),
    )


PARAM_NAMES = ["originLocationCode", "destinationLocationCode", "departureDate", "adults", "travelClass",
               "currencyCode", "nonStop", "max"]

FETCH_SCHEMA = T.StructType([
    T.StructField("request_seq", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# A transport takes the eight parameters and returns (status_code, body, error);
# it is built once per task by a factory, which keeps credentials inside it.
Transport = Callable[[dict], tuple]


def fetch_offers(plan: DataFrame, transport_factory: Callable[[], Transport], parallelism: int = 4) -> DataFrame:
    """Send every planned request through the transport, keeping answers and failures.

    Requests are spread over ``parallelism`` tasks, which caps the number of
    concurrent calls to the service.  A failure of one request becomes its
    row's ``error`` and never stops the others.  The result should be
    written before it is used: a recomputed plan would call the service again.
    """
    params = request_params(plan)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport_factory()
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                query = {k: rec[k] for k in PARAM_NAMES}
                try:
                    status, body, error = send(query)
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append({"request_seq": rec["request_seq"],
                            "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            "status_code": status, "body": body, "error": error})
            answers = pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields])
            yield answers.astype({"status_code": "Int32"})

    answers = params.repartition(parallelism, "request_seq").mapInPandas(run, FETCH_SCHEMA)
    return plan.join(answers, "request_seq")


def is_json(text: str | None) -> bool:
    """Whether ``text`` is one valid JSON value; a bare ``NaN`` or ``Infinity`` is none."""
    def refuse(name):
        raise ValueError(name)
    try:
        json.loads(text or "", parse_constant=refuse)
        return True
    except (ValueError, RecursionError):
        return False


class RecordedService:
    """A transport that answers from replies recorded for the planned requests.

    It stands in for the flight-offer service where none can be reached.  The
    replies are held by request parameters; their number is bounded by the
    watch list.
    """

    def __init__(self, replies: dict[tuple, tuple]):
        self.replies = replies

    @classmethod
    def of(cls, plan: DataFrame, service_replies: DataFrame) -> RecordedService:
        """The replies to the requests of ``plan``; of several to one request, the one with the least ``reply_id``."""
        params = request_params(service_replies.withColumnRenamed("reply_id", "request_seq"))
        replies = params.join(service_replies.select(F.col("reply_id").alias("request_seq"), "status_code", "body"), "request_seq")
        planned = request_params(plan).select(*PARAM_NAMES).distinct()
        rows = replies.join(planned, PARAM_NAMES, "left_semi").orderBy(F.desc("request_seq")).collect()
        return cls({tuple(r[k] for k in PARAM_NAMES): (r.status_code, r.body) for r in rows})

    def __call__(self) -> Transport:
        def send(query: dict) -> tuple:
            status, body = self.replies.get(tuple(query[k] for k in PARAM_NAMES), (None, None))
            if status is None:
                return None, None, "Flight search request timed out."
            if status != 200:
                return status, None, f"Search failed ({status}): {body}"
            return status, body, None
        return send
