"""A collection sends in order, stops at the first failure, and resumes without repeating anything."""

import json
import os

import pytest
from pyspark.sql import functions as F

from skyfare.operators import offers as O
from skyfare.operators import planning as PL
from skyfare.plans import collection
from skyfare.plans.ingest import search_plan
from skyfare.sources.files import LineLog
from skyfare.sources.tables import Tables, table_path
from skyfare.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.test_jobs import scratch

STARTED = "2030-01-02 03:04:05"


class Service:
    """A made-up service: one offer for each request, but for the requests named in ``replies``.  It remembers what it was asked."""

    def __init__(self, replies=None, stop_at=None):
        self.replies, self.stop_at, self.asked = replies or {}, stop_at, []

    def __call__(self):
        def send(query):
            if self.stop_at == len(self.asked):
                raise KeyboardInterrupt
            self.asked.append(tuple(query.values()))
            if len(self.asked) - 1 in self.replies:
                return self.replies[len(self.asked) - 1]
            o, d, day = query["originLocationCode"].strip().upper(), query["destinationLocationCode"].strip().upper(), query["departureDate"]
            offer = {"itineraries": [{"duration": "PT7H5M", "segments": [
                {"departure": {"iataCode": o, "at": f"{day}T09:00:00"}, "arrival": {"iataCode": d, "at": f"{day}T16:05:00"}, "carrierCode": "ZZ"}]}],
                "price": {"grandTotal": "123.45", "currency": query["currencyCode"]}}
            return 200, json.dumps({"data": [offer]}), None
        return send


def clean_watch_list(spark, folder):
    """A table folder with three routes and two dates, all new to its warehouse."""
    routes = [(i, o, d, None) for i, (o, d) in enumerate([("AAA", "BBB"), ("BBB", "AAA"), ("AAA", "BBB")])]
    spark.createDataFrame(routes, "route_pos int, origin string, destination string, label string").write.parquet(table_path(folder, "watch_routes"))
    spark.sql("SELECT 0 AS date_pos, DATE'2030-02-01' AS departure_date UNION ALL SELECT 1, DATE'2030-02-02'").write.parquet(
        table_path(folder, "watch_dates"))
    spark.createDataFrame([(None, None, None, None, None)], "adults int, cabin string, currency string, non_stop boolean, max_offers int") \
        .write.parquet(table_path(folder, "search_settings"))
    for name in ("fetch_responses", "ingest_runs"):
        getattr(Tables(spark, data_dir("sf0.001")), name).limit(0).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(scope="module")
def watched(spark):
    return clean_watch_list(spark, scratch())


def outcomes(df):
    return [(r.outcome, r.returned, r.kept, r.new_search) for r in df.orderBy("request_seq").collect()]


def test_no_request_follows_a_failure(spark, watched):
    root, service = scratch(), Service({1: (200, '{"meta": {}}', None), 3: (429, None, "busy")})
    rows = outcomes(collection.collect_fares(spark, watched, service, root, STARTED))
    assert rows == [("stored", 1, 1, True), ("empty", 0, 0, False), ("stored", 1, 1, True), ("failed", 0, 0, False),
                    ("not_sent", 0, 0, False), ("not_sent", 0, 0, False)]
    assert len(service.asked) == 4
    # Running it again neither sends nor stores anything.
    assert outcomes(collection.collect_fares(spark, watched, service, root, STARTED)) == rows
    assert len(service.asked) == 4
    wh = Warehouse(spark, watched, f"{root}/warehouse")
    run = wh.table("ingest_runs").collect()
    assert [(r.run_id, r.status, r.rows_inserted, r.error_message) for r in run] == [(1, "error", 0, "busy")]
    assert wh.table("fare_snapshots").count() == 2


def test_a_stopped_run_goes_on_where_it_was(spark, watched):
    root, service = scratch(), Service(stop_at=2)
    with pytest.raises(KeyboardInterrupt):
        collection.collect_fares(spark, watched, service, root, STARTED)
    service.stop_at = None
    rows = outcomes(collection.collect_fares(spark, watched, service, root))
    assert rows == [("stored", 1, 1, True)] * 6
    planned = PL.request_params(search_plan(spark, watched)).orderBy("request_seq").collect()
    assert service.asked == [tuple(r[1:]) for r in planned]
    wh = Warehouse(spark, watched, f"{root}/warehouse")
    snapshots = wh.table("fare_snapshots")
    assert {str(r.collected_at) for r in snapshots.collect()} == {STARTED}
    # A request planned twice is stored twice under one search.
    assert (snapshots.count(), wh.table("search_configs").count(), wh.table("routes").count()) == (6, 4, 2)
    assert [(r.status, r.rows_inserted) for r in wh.table("ingest_runs").collect()] == [("success", 6)]


def test_each_answer_is_stored_before_the_next_request_and_all_share_a_file(spark):
    log, stored = scratch(), []

    def send(query):
        files = [os.path.join(log, name) for name in os.listdir(log) if not name.endswith(".crc")] if os.path.exists(log) else []
        stored.append(sum(len(open(name).readlines()) for name in files))
        return 200, "{}", None

    params = [{"request_seq": i, **dict.fromkeys(PL.PARAM_NAMES, "x")} for i in range(40)]
    collection.send_in_order(spark, params, send, log)
    assert stored == list(range(40))
    assert len([name for name in os.listdir(log) if name.endswith(".json")]) == 1


def test_a_log_left_open_is_read_up_to_its_last_whole_line(spark):
    log, asked = scratch(), []
    crashed = LineLog(spark, log)
    # Made-up answers; the last one is cut off as by a crash.
    crashed.add('{"request_seq": 0, "status_code": 200, "body": "{}"}')
    crashed.add('{"request_seq": 1, "status_code": 200, "bo')
    params = [{"request_seq": i, **dict.fromkeys(PL.PARAM_NAMES, str(i))} for i in range(3)]
    for _ in range(2):
        collection.send_in_order(spark, params, lambda query: (asked.append(query["max"]), (200, "{}", None))[1], log)
    assert asked == ["1", "2"]


def test_a_second_run_knows_the_searches_of_the_first(spark, watched):
    shared = f"{scratch()}/warehouse"
    for new in (True, False):
        rows = outcomes(collection.collect_fares(spark, watched, Service(), scratch(), STARTED, shared))
        assert {r[3] for r in rows} == {new}
    runs = Warehouse(spark, watched, shared).table("ingest_runs")
    assert sorted(r.run_id for r in runs.collect()) == [1, 2]


@pytest.mark.parametrize("text, valid", [('{"a": [1]}', True), ("null", True), ('{"a": NaN}', False), ('{"a": 1', False), ("{} {}", False),
                                         ("", False), (None, False), ("Infinity", False), ("01", False), ('"\t"', False)])
def test_sender_and_loader_agree_on_json(spark, text, valid):
    parsed = O.parse_json(spark.createDataFrame([(text,)], "body string"), "body", "doc")
    assert PL.is_json(text) == valid == (parsed.where("doc IS NOT NULL").count() == 1)


def test_recorded_replies(spark, folder):
    """Every planned request against the rules, one by one."""
    replies = {}
    fields = ["origin", "destination", "departure_date", "adults", "cabin", "currency", "non_stop", "max_offers"]
    for r in spark.read.parquet(table_path(folder, "service_replies")).orderBy(F.desc("reply_id")).collect():
        replies[tuple(r[f] for f in fields)] = r
    t = Tables(spark, folder)
    configs = {tuple(r) for r in t.search_configs.join(t.routes, "route_id").select(
        "origin_iata", "destination_iata", "departure_date", "adults", "cabin", "currency", "non_stop").collect()}
    wanted, failed = [], False
    for r in search_plan(spark, folder).orderBy("request_seq").collect():
        reply = replies.get(tuple(r[f] for f in fields))
        if failed:
            wanted.append(("not_sent", 0, False))
        elif reply is None or reply.status_code != 200 or not PL.is_json(reply.body):
            failed = True
            wanted.append(("failed", 0, False))
        else:
            n = len(json.loads(reply.body).get("data") or [])
            wanted.append(("stored" if n else "empty", n, bool(n) and tuple(r[f] for f in fields[:-1]) not in configs))
    found = outcomes(collection.collection_run(spark, folder))
    assert [(o, n, new) for o, n, _, new in found] == wanted
    assert all(kept <= n for _, n, kept, _ in found) and any(kept for _, _, kept, _ in found)
