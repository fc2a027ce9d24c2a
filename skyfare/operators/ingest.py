"""Loading fetched runs into the warehouse: failures, dimensions, snapshots and audit rows.

Within a run, requests count in ``request_seq`` order and the first failing
request (a status other than 200, no answer, or an unreadable body) stops
it: only earlier requests are stored.  A stored request with a non-empty
data array gets its route and search config even when every offer in it is
malformed; its kept offers become snapshots under the requested route,
stamped with the run's start time.  A run whose stored rows would break a
column length limit stores nothing and is logged as an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators.offers import REQUEST_FIELDS
from skyfare.operators.warehouse import assign_ids

CONFIG_KEY = ["origin", "destination", "departure_date", "adults", "cabin", "currency", "non_stop"]


def failure_text() -> F.Column:
    """The error recorded for a failing request."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
            .when(F.col("status_code").isNull(), F.lit("no answer from the flight-offer service"))
            .when(F.col("status_code") != 200, F.concat(F.lit("HTTP "), F.col("status_code").cast("string")))
            .otherwise(F.lit("unreadable response body")))


def run_failures(outcomes: DataFrame) -> DataFrame:
    """Per run with a failing request: the first failing ``request_seq`` and its error text."""
    return (outcomes.filter(~F.col("readable"))
            .groupBy("run_id")
            .agg(F.min("request_seq").alias("fail_seq"),
                 F.min_by(failure_text(), "request_seq").alias("fail_error")))


def started_runs(fetch_responses: DataFrame, ingest_runs: DataFrame) -> DataFrame:
    """A ``running`` audit row for every fetched run that has none yet."""
    runs = fetch_responses.groupBy("run_id").agg(F.min("run_started_at").alias("started_at"))
    return runs.join(ingest_runs.select("run_id"), "run_id", "left_anti").select(
        "run_id", "started_at", F.lit(None).cast("timestamp_ntz").alias("finished_at"), F.lit("running").alias("status"),
        F.lit(0).alias("rows_inserted"), F.lit(None).cast("string").alias("error_message"))


def retry_plan(fetch_responses: DataFrame) -> DataFrame:
    """Requests worth fetching again: the service was busy, failed or never answered.

    Other failures, and readable or unreadable answers, would come out the same.
    """
    code = F.col("status_code")
    return (fetch_responses.where(code.isNull() | code.isin(429, 500))
            .select("response_id", "run_id", "run_started_at", "request_seq", *REQUEST_FIELDS,
                    F.when(code.isNull(), "no_answer").otherwise(F.concat(F.lit("http_"), code)).alias("reason"))
            .dropDuplicates(["response_id"]).orderBy("run_started_at", "run_id", "request_seq", "response_id"))


def stored_requests(outcomes: DataFrame) -> DataFrame:
    """Responses that count for their run: readable ones before the run's first failure."""
    return (outcomes.join(run_failures(outcomes), "run_id", "left")
            .filter(F.col("readable") & (F.col("fail_seq").isNull() | (F.col("request_seq") < F.col("fail_seq"))))
            .drop("fail_seq", "fail_error"))


def ok_requests(outcomes: DataFrame) -> DataFrame:
    """Readable responses with a non-empty data array, whatever happened earlier in their run."""
    return outcomes.filter(F.col("readable") & (F.col("returned") > 0))


def new_routes(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Directed (origin, destination) pairs of ``requests`` missing from ``routes``, with new ids."""
    pairs = requests.select(F.col("origin").alias("origin_iata"), F.col("destination").alias("destination_iata")) \
                    .distinct()
    missing = pairs.join(routes.select("origin_iata", "destination_iata"), ["origin_iata", "destination_iata"],
                         "left_anti")
    start = F.coalesce(routes.agg(F.max("route_id")).scalar(), F.lit(0))
    return (assign_ids(missing, ["origin_iata", "destination_iata"], start, "route_id")
            .select("route_id", "origin_iata", "destination_iata", F.lit(True).alias("is_active")))


def config_keys(search_configs: DataFrame, routes: DataFrame) -> DataFrame:
    """Existing configurations by natural key with route codes, one (smallest) search_id per key."""
    r = routes.select("route_id", F.col("origin_iata").alias("origin"), F.col("destination_iata").alias("destination"))
    return (search_configs.join(r, "route_id")
            .groupBy(*CONFIG_KEY).agg(F.min("search_id").alias("search_id"), F.min("route_id").alias("route_id")))


def new_search_configs(requests: DataFrame, routes: DataFrame, search_configs: DataFrame) -> DataFrame:
    """Configurations of ``requests`` missing from ``search_configs``, with new ids and route ids.

    Every request's route must already be in ``routes``.
    """
    wanted = requests.select(*CONFIG_KEY).distinct()
    missing = wanted.join(config_keys(search_configs, routes), CONFIG_KEY, "left_anti")
    route_ids = routes.groupBy(F.col("origin_iata").alias("origin"), F.col("destination_iata").alias("destination")) \
                      .agg(F.min("route_id").alias("route_id"))
    start = F.coalesce(search_configs.agg(F.max("search_id")).scalar(), F.lit(0))
    return (assign_ids(missing.join(route_ids, ["origin", "destination"], "left"), CONFIG_KEY, start, "search_id")
            .select("search_id", "route_id", *CONFIG_KEY))


def length_violations(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Per run: a message naming the first column whose stored value would be too long."""
    lim = schemas.LENGTH_LIMITS
    req_rules = [("origin", lim["routes"]["origin_iata"], "origin_iata"),
                 ("destination", lim["routes"]["destination_iata"], "destination_iata"),
                 ("cabin", lim["search_configs"]["cabin"], "cabin"),
                 ("currency", lim["search_configs"]["currency"], "currency")]
    off_rules = [(c, n, c) for c, n in lim["fare_snapshots"].items()]

    def first_violation(df, rules):
        msg = None
        for c, n, name in reversed(rules):
            cond = F.char_length(c) > n
            text = F.lit(f"value too long for {name} (limit {n} characters)")
            msg = F.when(cond, text) if msg is None else F.when(cond, text).otherwise(msg)
        return df.select("run_id", msg.alias("violation")).filter(F.col("violation").isNotNull())

    return (first_violation(requests, req_rules).unionByName(first_violation(offers, off_rules))
            .groupBy("run_id").agg(F.min("violation").alias("violation")))


def run_audit(outcomes: DataFrame, stored_counts: DataFrame, violations: DataFrame) -> DataFrame:
    """One audit row per run: status, rows reported and written, and the error if any."""
    runs = outcomes.groupBy("run_id").agg(F.min("run_started_at").alias("started_at"),
                                          F.max("fetched_at").alias("finished_at"))
    res = (runs.join(run_failures(outcomes), "run_id", "left")
           .join(violations, "run_id", "left")
           .join(stored_counts, "run_id", "left")
           .withColumn("rows_written", F.when(F.col("violation").isNull(), F.coalesce(F.col("stored"), F.lit(0)))
                       .otherwise(F.lit(0)).cast("bigint")))
    failed = F.col("fail_seq").isNotNull() | F.col("violation").isNotNull()
    status = F.when(failed, "error").when(F.col("rows_written") == 0, "no_data").otherwise("success")
    return res.select(
        "run_id", "started_at", "finished_at", status.alias("status"),
        F.when(status == "success", F.col("rows_written")).otherwise(F.lit(0)).cast("int").alias("rows_inserted"),
        "rows_written", F.coalesce(F.col("fail_error"), F.col("violation")).alias("error_message"))


def snapshot_rows(offers: DataFrame, routes: DataFrame, search_configs: DataFrame, start) -> DataFrame:
    """Kept offers as fare snapshots: search id by the requested configuration, new snapshot ids."""
    keyed = offers.withColumnRenamed("search_currency", "currency_req")
    keys = config_keys(search_configs, routes).withColumnRenamed("currency", "currency_req")
    key = [c if c != "currency" else "currency_req" for c in CONFIG_KEY]
    with_ids = assign_ids(keyed.join(keys.select(*key, "search_id"), key), ["run_id", "request_seq", "offer_pos"],
                          start, "snapshot_id")
    return with_ids.select(
        "snapshot_id", "search_id", "carrier_code", "validating_airline_code",
        F.col("departure_time").try_cast("timestamp_ntz").alias("departure_time"),
        F.col("arrival_time").try_cast("timestamp_ntz").alias("arrival_time"),
        "stops", "duration_minutes", "price_total", "currency", "collected_at", "run_id")
