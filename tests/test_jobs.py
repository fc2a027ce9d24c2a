"""Jobs with side effects or no fixed SQL: checked by laws, round trips and brute force."""

import datetime as dt
import json
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import facts as FF
from skyfare.operators import offers as O
from skyfare.operators import planning as PL
from skyfare.operators import reference_sql
from skyfare.operators import reports as R
from skyfare.plans import analytics as PAN
from skyfare.plans import ingest as PI
from skyfare.plans import warehouse as PW
from skyfare.sources.tables import Tables
from skyfare.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same, duckdb_rows


def rows(df):
    """The rows of ``df`` as a sorted list, a multiset comparison for small results."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def scratch():
    return tempfile.mkdtemp(prefix="skyfare-test-")


# ---------------------------------------------------------------- reports

def test_mean_is_rounded_once(spark):
    routes = spark.createDataFrame([(1, "LHR", "JFK", True)], schemas.ROUTES)
    configs = spark.createDataFrame([(1, 1, dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False)], schemas.SEARCH_CONFIGS)
    t = dt.datetime(2026, 3, 1, 6, 0, 5)
    prices = [Decimal("100.01")] * 5000 + [Decimal("100.00")] * 5001
    snaps = spark.createDataFrame(
        [(i, 1, None, None, None, None, None, None, p, "GBP", t) for i, p in enumerate(prices)], schemas.FARE_SNAPSHOTS)
    trend = R.price_trend(snaps, configs, routes, FF.default_route_and_date(routes, configs)).first()
    assert trend.avg_price == Decimal("100.00")


# ------------------------------------------------------------------ alerts

def alert_rows(spark):
    return spark.createDataFrame(
        [("LHR-JFK", dt.date(2026, 6, 1), "GBP", Decimal("480.00"), Decimal("500.00"))],
        "route_key string, departure_date date, currency string, price decimal(12,2), threshold decimal(12,2)")


class Boom:
    """A sender that always fails, standing in for an unreachable chat service."""

    def __call__(self):
        def send(outbox_id, message):
            raise ConnectionError("chat service unreachable")
        return send


class FileSender:
    """A sender that leaves each message in a local folder."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        def send(outbox_id, message):
            with open(os.path.join(self.folder, outbox_id), "w", encoding="utf-8") as file:
                file.write(message)
        return send


class CountingSender:
    """Leaves a file for every message sent; its process ends after ``lives`` messages."""

    def __init__(self, folder, lives=None):
        self.folder, self.lives = folder, lives

    def __call__(self):
        left = [self.lives]

        def send(outbox_id, message):
            if left[0] == 0:
                os._exit(1)
            left[0] = None if left[0] is None else left[0] - 1
            open(os.path.join(self.folder, f"{outbox_id}-{uuid.uuid4().hex}"), "w").close()
        return send


# ---------------------------------------------------------------- planning

def test_search_plan_on_a_dirty_watch_list(spark):
    # A made-up watch list: a lower-case code with a space, a route listed twice, null settings.
    routes = spark.createDataFrame([(5, " lhr", "JFK", None), (2, "LHR", "DXB", "x" * 300), (9, "LHR", "DXB", "é")],
                                   schemas.WATCH_ROUTES)
    dates = spark.createDataFrame([(1, dt.date(2026, 6, 15)), (0, dt.date(2026, 6, 1))], schemas.WATCH_DATES)
    settings = spark.createDataFrame([(None, "BUSINESS", None, None, 5)], schemas.SEARCH_SETTINGS)
    plan = PL.search_plan(routes, dates, settings).orderBy("request_seq").collect()
    assert [(r.request_seq, r.origin, r.destination, str(r.departure_date)) for r in plan] == [
        (0, "LHR", "DXB", "2026-06-01"), (1, "LHR", "DXB", "2026-06-15"), (2, " lhr", "JFK", "2026-06-01"),
        (3, " lhr", "JFK", "2026-06-15"), (4, "LHR", "DXB", "2026-06-01"), (5, "LHR", "DXB", "2026-06-15")]
    assert {(r.adults, r.cabin, r.currency, r.non_stop, r.max_offers) for r in plan} == {(1, "BUSINESS", "GBP", False, 5)}
    empty = spark.createDataFrame([], schemas.SEARCH_SETTINGS)
    p = PL.request_params(PL.search_plan(routes, dates, empty)).orderBy("request_seq").first()
    assert (p.adults, p.travelClass, p.currencyCode, p.nonStop, p.max, p.departureDate) == (
        "1", "ECONOMY", "GBP", "false", "10", "2026-06-01")


class FakeService:
    """An in-process stand-in for the flight-offer service: answers from the parameters."""

    def __call__(self):
        def send(query):
            if query["originLocationCode"] == "BAD":
                raise TimeoutError("Flight search request timed out.")
            return 200, json.dumps({"data": [], "echo": query}), None
        return send


def test_fetch_sends_each_request_once(spark):
    routes = spark.createDataFrame([(0, "LHR", "JFK", None), (1, "BAD", "DXB", None)], schemas.WATCH_ROUTES)
    dates = spark.createDataFrame([(0, dt.date(2026, 6, 1)), (1, dt.date(2026, 6, 2))], schemas.WATCH_DATES)
    plan = PL.search_plan(routes, dates, spark.createDataFrame([], schemas.SEARCH_SETTINGS))
    rows = PL.fetch_offers(plan, FakeService(), parallelism=3).collect()
    assert sorted(r.request_seq for r in rows) == [0, 1, 2, 3]
    for r in rows:
        if r.origin == "BAD":
            assert r.status_code is None and "timed out" in r.error
        else:
            echo = json.loads(r.body)["echo"]
            assert echo["departureDate"] == str(r.departure_date) and r.fetched_at is not None


# ------------------------------------------------------------------ archive

def test_archive_round_trip(spark, sf001):
    folder = scratch()
    n = PI.archive_responses(spark, sf001, folder).count()
    records = PI.archive_responses(spark, sf001, folder)
    assert records.count() == n
    replayed = O.archive_record_offers(PI.read_archive(spark, folder))
    direct = O.normalize_offers(Tables(spark, sf001).fetch_responses).join(
        records.select("response_id"), "response_id", "left_semi")
    assert rows(replayed.select(*direct.columns)) == rows(direct)


def test_archive_splits_large_runs_and_keeps_each_response_once(spark):
    base = data_dir("sf0.1")
    folder = scratch()
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        records = PI.archive_responses(spark, base, folder)
        n = records.count()
    finally:
        spark.conf.set(key, before)
    per_run = [len([f for f in files if f.endswith(".parquet")])
               for d, _, files in os.walk(folder) if os.path.basename(d).startswith("run_id=")]
    assert max(per_run) > 1
    assert n == records.select("response_id").distinct().count() == O.archive_records(
        Tables(spark, base).fetch_responses).count()


# ----------------------------------------------------------------- upserts

def test_upserts_match_brute_force_and_are_idempotent(spark, sf001):
    wh = Warehouse(spark, sf001, scratch())
    responses = Tables(spark, sf001).fetch_responses
    added = PI._upsert_routes(spark, wh, responses).collect()
    assert PI._upsert_routes(spark, wh, responses).count() == 0
    _, ok = duckdb_rows("""
        SELECT DISTINCT origin, destination FROM fetch_responses
        WHERE status_code = 200 AND json_valid(body) AND json_array_length(body, '$.data') > 0
          AND NOT regexp_matches(body, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}\\]]')
        EXCEPT SELECT origin_iata, destination_iata FROM routes""", sf001)
    assert {(r.origin_iata, r.destination_iata) for r in added} == set(ok)
    base_max = Tables(spark, sf001).routes.agg(F.max("route_id")).first()[0]
    assert min(r.route_id for r in added) > base_max and len({r.route_id for r in added}) == len(added)


def test_a_run_with_a_too_long_code_stores_nothing(spark):
    # A made-up run whose only offer carries a nine-character carrier code.
    offer = {"itineraries": [{"duration": "PT1H", "segments": [
        {"departure": {"iataCode": "LHR", "at": "2026-06-01T08:00:00"},
         "arrival": {"iataCode": "JFK", "at": "2026-06-01T09:00:00"}, "carrierCode": "ABCDEFGHI"}]}],
        "price": {"grandTotal": "100.00", "currency": "GBP"}}
    row = (1, 42, dt.datetime(2026, 3, 1), 0, "LHR", "JFK", dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False, 10,
           dt.datetime(2026, 3, 1, 0, 0, 1), 200, json.dumps({"data": [offer]}), None)
    root = scratch()
    wh = Warehouse(spark, None, f"{root}/warehouse")
    audit = PI.ingest(spark, spark.createDataFrame([row], schemas.FETCH_RESPONSES), wh, f"{root}/archive").first()
    assert (audit.status, audit.rows_inserted, audit.rows_written) == ("error", 0, 0)
    assert "carrier_code" in audit.error_message
    assert wh.table("fare_snapshots").count() == 0 and wh.table("routes").count() == 0


# --------------------------------------------------------------- warehouse

def test_setup_creates_missing_tables_once(spark):
    folder = scratch()
    first = PW.warehouse_setup(spark, folder)
    assert first.count() == 28 and first.filter("row_count != 0").count() == 0
    stamp = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)}
    second = PW.warehouse_setup(spark, folder).collect()
    assert {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)} == stamp
    types = {(r.table_name, r.column_name): (r.spark_type, r.not_null) for r in second}
    assert types[("fare_snapshots", "price_total")] == ("decimal(12,2)", False)
    assert types[("routes", "route_id")] == ("bigint", True)


def test_history_export_round_trip(spark, sf001):
    folder = scratch()
    report = PW.export_history(spark, sf001, folder)
    assert_same(report, reference_sql("fare_history_export"), sf001)
    t = Tables(spark, sf001)
    facts = FF.fare_facts(t.fare_snapshots, t.search_configs, t.routes)
    back = spark.read.parquet(folder).select(*facts.columns)
    assert rows(back) == rows(facts)
    files = sorted(os.listdir(folder))
    PW.export_history(spark, sf001, folder)
    assert sorted(os.listdir(folder)) == files and spark.read.parquet(folder).count() == facts.count()


def test_merge_leaves_one_id_per_key(spark, sf001):
    out = scratch()
    mapping = PW.merge_searches(spark, sf001, out)
    assert mapping.count() > 0
    merged = Tables(spark, out)
    keys = merged.search_configs.groupBy("route_id", "departure_date", "adults", "cabin", "currency", "non_stop").count()
    assert keys.filter("count > 1").count() == 0
    assert merged.fare_snapshots.count() == Tables(spark, sf001).fare_snapshots.count()
    assert PW.merge_searches(spark, out, scratch()).count() == 0


# ------------------------------------------------------------------ approx

def test_percentiles_within_one_percent(spark, sf001):
    got = {(r.origin_iata, r.destination_iata, r.currency): r for r in PAN.route_price_percentiles(spark, sf001).collect()}
    t = Tables(spark, sf001)
    facts = FF.fare_facts(t.fare_snapshots, t.search_configs, t.routes).filter("price_total is not null").toPandas()
    for key, g in facts.groupby(["origin_iata", "destination_iata", "currency"]):
        prices = sorted(float(p) for p in g.price_total)
        r = got[key]
        assert r.offers == len(prices)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            exact = next(p for i, p in enumerate(prices) if i + 1 >= q * len(prices))
            assert prices[0] <= v <= prices[-1]
            assert abs(v - exact) <= 0.01 * abs(exact) + 1e-9


def test_distinct_itineraries_within_five_percent(spark, sf001):
    _, exact = duckdb_rows("""
        SELECT r.origin_iata, r.destination_iata, COUNT(*),
               COUNT(DISTINCT (fs.carrier_code, fs.departure_time, fs.arrival_time, fs.stops))
        FROM fare_snapshots fs JOIN search_configs sc USING (search_id) JOIN routes r ON r.route_id = sc.route_id
        WHERE fs.carrier_code IS NOT NULL AND fs.departure_time IS NOT NULL AND fs.arrival_time IS NOT NULL
          AND fs.stops IS NOT NULL GROUP BY 1, 2""", sf001)
    got = {(r.origin_iata, r.destination_iata): r for r in PAN.distinct_itineraries_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for o, d, n, k in exact:
        r = got[(o, d)]
        assert r.offers == n and r.itineraries <= n and abs(r.itineraries - k) <= 0.05 * k


def test_heavy_routes_bounds(spark, sf001):
    _, shares = duckdb_rows("""
        SELECT r.origin_iata, r.destination_iata, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () AS share
        FROM fare_snapshots fs JOIN search_configs sc USING (search_id) JOIN routes r ON r.route_id = sc.route_id
        GROUP BY 1, 2""", sf001)
    got = {(r.origin_iata, r.destination_iata): r.share for r in PAN.heavy_routes_approx(spark, sf001).collect()}
    for o, d, share in shares:
        if share >= 0.011:
            assert abs(got[(o, d)] - share) <= 0.05 * share
        if share < 0.009:
            assert (o, d) not in got


def test_buy_or_wait_scores_every_search_and_beats_chance(spark, sf001):
    scored = PAN.buy_or_wait_model(spark, sf001).toPandas()
    assert scored.search_id.is_unique
    assert scored.holdout_auc.iloc[0] > 0.6
    assert set(scored.decision) <= {"buy", "wait"}
    assert ((scored.p_fall >= 0) & (scored.p_fall <= 1)).all()

