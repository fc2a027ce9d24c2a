"""Reports and loads on small made-up tables with results worked out by hand."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import history, model, offers, reports
from skyfare.operators.warehouse import assign_ids
from skyfare.plans import ingest, streams
from skyfare.sources.tables import Tables
from skyfare.sources.warehouse import Warehouse

DAY = dt.date(2026, 6, 1)


@pytest.fixture
def fares(spark):
    """Two routes and one search each; ``make`` adds (search, price, collection day) snapshots."""
    routes = spark.createDataFrame([(1, "AAA", "BBB", True), (2, "CCC", "DDD", True)], schemas.ROUTES)
    configs = spark.createDataFrame(
        [(10, 1, DAY, 1, "ECONOMY", "GBP", False), (20, 2, DAY, 1, "ECONOMY", "EUR", False)], schemas.SEARCH_CONFIGS)

    def make(rows):
        snapshots = spark.createDataFrame(
            [(i, s, "ZZ", "ZZ", None, None, 0, 60, None if p is None else Decimal(p), "USD", dt.datetime(2026, 3, d))
             for i, (s, p, d) in enumerate(rows, 1)], schemas.FARE_SNAPSHOTS)
        return snapshots, configs, routes
    return make


def test_latest_fares_are_those_of_the_newest_collection(fares):
    rows = reports.latest_fares(*fares([(10, "5.00", 1), (10, "9.00", 2), (20, None, 2), (20, "7.00", 2)])).collect()
    assert [(r.snapshot_id, r.origin_iata, r.price_total) for r in rows] == [
        (4, "CCC", Decimal("7.00")), (2, "AAA", Decimal("9.00")), (3, "CCC", None)]


def test_cheapest_by_route_covers_all_collections(fares):
    rows = reports.cheapest_by_route(*fares([(10, "5.00", 1), (10, "9.00", 2), (20, None, 2)])).collect()
    assert [(r.origin_iata, r.currency, r.cheapest_price, r.last_checked.day) for r in rows] == [
        ("AAA", "GBP", Decimal("5.00"), 2), ("CCC", "EUR", None, 2)]


def test_a_price_at_exactly_five_deviations_is_no_outlier(fares):
    prices = ["99.98", "99.98", "100.00", "100.02", "100.10"]
    assert history.price_outliers(*fares([(10, p, 1) for p in prices])).count() == 0
    row = history.price_outliers(*fares([(10, p, 1) for p in [*prices[:4], "100.11"]])).first()
    assert (row.median_price, row.mad, round(row.score, 6)) == (100.0, 0.02, 5.5)


def test_open_searches_have_no_label_until_they_fall_or_depart(spark, fares):
    snapshots, configs, routes = fares([(10, "9.00", 1), (10, "8.00", 2), (20, "5.00", 1), (20, "6.00", 2)])
    configs = configs.withColumn("departure_date", F.when(F.col("search_id") == 20, F.lit("2026-03-03").cast("date")).otherwise(F.lit(DAY)))
    later = snapshots.where("snapshot_id = 1").withColumn("collected_at", F.lit("2026-03-09").cast("timestamp_ntz")) \
        .withColumn("price_total", F.lit(None).cast("decimal(12,2)"))
    rows = {(r.search_id, r.collected_at.day): r for r in model.collection_features(snapshots.union(later), configs, routes).collect()}
    assert {k: r.label for k, r in rows.items()} == {(10, 1): 1.0, (10, 2): None, (20, 1): 0.0, (20, 2): 0.0}
    assert [k for k, r in rows.items() if r.is_current] == [(10, 2)]


def test_a_short_history_scores_the_known_share(fares):
    scored = model.buy_or_wait(*fares([(10, "9.00", 1), (10, "8.00", 2), (20, "5.00", 1)]), tempfile.mkdtemp(prefix="skyfare-model-"))
    assert {(r.search_id, r.p_fall, r.holdout_auc) for r in scored.collect()} == {(10, 1.0, 0.5), (20, 1.0, 0.5)}


def test_new_ids_are_unique_over_many_rows(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("extra"))
    ids = assign_ids(rows, ["key"], 5, "new_id").agg(F.count_distinct("new_id"), F.min("new_id"), F.max("new_id")).first()
    assert tuple(ids) == (1_000_000, 6, 1_000_005)


@pytest.mark.parametrize("text,whole", [('{"a": 1}', True), (' [1, 2] ', True), ("null", True), ('{"a": 1} x', False),
                                        ("1, 2", False), ("1],[2", False), ("{}]", False), ("", False), (None, False), ('{"a"', False)])
def test_json_has_to_end_with_its_value(spark, text, whole):
    row = offers.parse_json(spark.createDataFrame([(text,)], "body string"), "body", "doc").select(F.to_json("doc").alias("j"), "doc").first()
    assert (row.doc is not None) == whole


def test_responses_loaded_in_two_parts_leave_what_one_load_leaves(spark, sf001):
    responses = Tables(spark, sf001).fetch_responses
    whole_dir, parts_dir = (tempfile.mkdtemp(prefix="skyfare-load-") for _ in range(2))
    whole, parts = (Warehouse(spark, sf001, f"{d}/warehouse") for d in (whole_dir, parts_dir))
    ingest.ingest(spark, responses, whole, f"{whole_dir}/archive")
    for part in (1, 0):
        ingest.ingest(spark, responses.where(F.col("response_id") % 2 == part), parts, f"{parts_dir}/archive")

    def stored(wh, name, drop):
        return sorted(map(str, wh.table(name).drop(*drop).collect()))
    assert stored(whole, "ingest_runs", []) == stored(parts, "ingest_runs", [])
    assert stored(whole, "fare_snapshots", ["snapshot_id", "search_id"]) == stored(parts, "fare_snapshots", ["snapshot_id", "search_id"])
    ids = parts.table("fare_snapshots")
    assert ids.select("snapshot_id").distinct().count() == ids.count()


def test_archiving_in_two_parts_keeps_both(spark, sf001):
    records = offers.archive_records(Tables(spark, sf001).fetch_responses)
    folder = tempfile.mkdtemp(prefix="skyfare-archive-") + "/raw"
    for part in (0, 1, 1):
        ingest.write_archive(records.where(F.col("response_id") % 2 == part), folder)
    kept = ingest.read_archive(spark, folder)
    assert kept.count() == kept.select("response_id").distinct().count() == records.count()
    assert dict(kept.dtypes)["run_id"] == "bigint"


def test_every_planned_request_gets_an_answer_or_a_failure(spark, sf001):
    rows = ingest.fetch_offers(spark, sf001).collect()
    assert len(rows) == ingest.search_plan(spark, sf001).count()
    assert all(r.fetched_at and (r.body is None) != (r.error is None) for r in rows)
    assert any(r.status_code == 200 for r in rows)


def test_started_runs_are_logged_once(spark, sf0001):
    responses = Tables(spark, sf0001).fetch_responses
    wh = Warehouse(spark, sf0001, tempfile.mkdtemp(prefix="skyfare-start-"))
    rows = ingest.log_started_runs(responses, wh)
    assert rows.count() == responses.select("run_id").distinct().count()
    assert ingest.log_started_runs(responses, wh).count() == 0
    assert wh.table("ingest_runs").where("status = 'running'").count() == rows.count()


def test_only_passing_failures_are_fetched_again(spark, sf001):
    rows = ingest.fetch_retry_plan(spark, sf001).collect()
    found = Tables(spark, sf001).fetch_responses.where("status_code IS NULL OR status_code IN (429, 500)")
    assert sorted(r.response_id for r in rows) == sorted(r.response_id for r in found.select("response_id").distinct().collect())
    assert {r.reason for r in rows} <= {"http_429", "http_500", "no_answer"}


def test_run_status_ids_are_longs(spark, sf0001):
    assert dict(streams.streaming_run_status(spark, sf0001).dtypes)["run_id"] == "bigint"
