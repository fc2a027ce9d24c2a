"""A whole collection: ask the service for every watched route and date, load the answers, log the run.

Requests go out one after another, and each answer is written down before the
next request is sent.  The first failure ends the run.  A run started again
in the same folder goes on behind its last written answer, under the same run
id, so no request is repeated and no row stored twice.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import ingest as I
from skyfare.operators import offers as O
from skyfare.operators import planning as PL
from skyfare.plans.ingest import ingest, search_plan
from skyfare.session import new_run_dir
from skyfare.sources.files import LineLog, create_file, exists
from skyfare.sources.tables import Tables, table_path
from skyfare.sources.warehouse import Warehouse

RUN = "run_id long, first_response_id long, started_at string, plan string"
ANSWER = "request_seq int, fetched_at timestamp_ntz, status_code int, body string, error string"


def _answers(spark: SparkSession, log_dir: str) -> DataFrame:
    """The answers logged in ``log_dir``, without one that a stop cut off."""
    return spark.read.schema(ANSWER).json(log_dir).where("request_seq IS NOT NULL")


def send_in_order(spark: SparkSession, params: list[dict], send: PL.Transport, log_dir: str) -> None:
    """Send requests in order until one fails, logging each answer in ``log_dir`` before the next is sent.

    Requests answered there already are not sent again, nor is any behind a
    failure.  After a stop between an answer and its log entry, that one request is
    repeated.  A request fails unless it gets status 200 and a JSON body.
    """
    with LineLog(spark, log_dir) as log:
        answered = {row.request_seq: row for row in _answers(spark, log_dir).collect()} if exists(spark, log_dir) else {}
        for query in params:
            seq = query["request_seq"]
            if seq in answered:
                status, body = answered[seq].status_code, answered[seq].body
            else:
                try:
                    status, body, error = send({name: query[name] for name in PL.PARAM_NAMES})
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                log.add(json.dumps({"request_seq": seq, "fetched_at": now.isoformat(), "status_code": status,
                                    "body": body, "error": error}))
            if status != 200 or not PL.is_json(body):
                return


def _open_run(spark: SparkSession, base_dir: str, wh: Warehouse, run_dir: str, started_at: str):
    """The run's ids and its plan, chosen once; a restart finds them as they were.

    The plan tells for each request whether its search is new to the warehouse.
    """
    if not exists(spark, f"{run_dir}/run.json"):
        t = Tables(spark, base_dir)
        key = I.CONFIG_KEY
        known = I.config_keys(wh.table("search_configs"), wh.table("routes")).select(*key, F.lit(True).alias("known"))
        plan = (search_plan(spark, base_dir).join(known, key, "left")
                .select(*PL.PLAN_COLUMNS, F.col("known").isNull().alias("new_search")))
        runs = wh.table("ingest_runs").select("run_id").union(t.fetch_responses.select("run_id"))
        responses = wh.added("loaded_responses").select("response_id").union(t.fetch_responses.select("response_id"))
        last_run, last_response = (df.agg(F.max(df.columns[0])).first()[0] or 0 for df in (runs, responses))
        path = f"{new_run_dir(spark, 'search-plan')}/plan"
        plan.write.parquet(path)
        create_file(spark, f"{run_dir}/run.json", json.dumps({
            "run_id": last_run + 1, "first_response_id": last_response + 1, "started_at": started_at, "plan": path}))
    run = spark.read.schema(RUN).json(f"{run_dir}/run.json").first()
    return run, spark.read.parquet(run.plan)


def collect_fares(spark: SparkSession, base_dir: str, transport_factory, run_dir: str, started_at: str | None = None,
                  warehouse_dir: str | None = None) -> DataFrame:
    """Run one collection for the watch list of ``base_dir``; return one row per planned request.

    ``run_dir`` holds the run's answers; calling again with it resumes the
    run.  Loaded rows go to ``warehouse_dir``, a folder in ``run_dir`` by
    default, which is layered over the tables of ``base_dir``.  ``started_at``
    defaults to the time now, in UTC.

    A request's outcome is ``stored``, ``empty`` when the service knew no
    offers, ``failed`` for the one that ended the run, or ``not_sent``.
    """
    wh = Warehouse(spark, base_dir, warehouse_dir or f"{run_dir}/warehouse")
    started_at = started_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    run, plan = _open_run(spark, base_dir, wh, run_dir, started_at)
    # The watch list is small, and its requests have to go out one by one.
    params = [row.asDict() for row in PL.request_params(plan).orderBy("request_seq").collect()]
    send_in_order(spark, params, transport_factory(), f"{run_dir}/answers")
    if not params:
        return _report(plan, plan.select("request_seq", F.lit(0).alias("returned"), F.lit(0).alias("kept"), F.lit(True).alias("readable")), False)

    responses = plan.join(_answers(spark, f"{run_dir}/answers"), "request_seq").select(
        (F.col("request_seq") + run.first_response_id).cast("bigint").alias("response_id"),
        F.lit(run.run_id).cast("bigint").alias("run_id"),
        # From text, so that no local time zone can shift the zoneless time.
        F.lit(run.started_at).cast("timestamp_ntz").alias("run_started_at"),
        *[c for c in schemas.FETCH_RESPONSES.fieldNames() if c not in ("response_id", "run_id", "run_started_at")])
    ingest(spark, responses, wh, f"{run_dir}/archive")
    stored = not wh.added("fare_snapshots").where(F.col("run_id") == run.run_id).isEmpty()
    return _report(plan, O.response_outcomes(responses), stored)


def _report(plan: DataFrame, outcomes: DataFrame, stored: bool) -> DataFrame:
    """What became of each planned request; ``stored`` tells whether the run stored any offer."""
    found = plan.join(outcomes.select("request_seq", "readable", "returned", "kept"), "request_seq", "left")
    outcome = (F.when(F.col("readable").isNull(), "not_sent").when(~F.col("readable"), "failed")
               .when(F.col("returned") > 0, "stored").otherwise("empty"))
    is_stored = outcome == "stored"
    return found.select("request_seq", "origin", "destination", "departure_date", outcome.alias("outcome"),
                        F.when(is_stored, F.col("returned")).otherwise(0).alias("returned"),
                        F.when(is_stored & F.lit(stored), F.col("kept")).otherwise(0).alias("kept"),
                        (is_stored & F.col("new_search")).alias("new_search"))


def collection_run(spark: SparkSession, base_dir: str, started_at: str = "2026-04-05 00:00:00") -> DataFrame:
    """One collection with the replies recorded in the folder's ``service_replies`` table in place of the service."""
    service = PL.RecordedService.of(search_plan(spark, base_dir), spark.read.parquet(table_path(base_dir, "service_replies")))
    return collect_fares(spark, base_dir, service, new_run_dir(spark, "collection"), started_at)
