"""Loads count as a whole or not at all, and two at a time never give out the same ids."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.plans import ingest
from skyfare.sources.files import create_file
from skyfare.sources.tables import Tables, typed
from skyfare.sources.warehouse import ConcurrentLoad, Warehouse
from tests.test_jobs import scratch

TABLES = ["routes", "search_configs", "fare_snapshots", "ingest_runs"]


def state(wh):
    return {name: sorted(map(str, wh.table(name).collect())) for name in TABLES}


class Stop(Exception):
    """Stands for a crash."""


def test_files_appear_once(spark):
    path = f"{scratch()}/log/1.json"
    assert create_file(spark, path, "é") and not create_file(spark, path, "other")
    assert spark.read.text(path).first()[0] == "é"


@pytest.mark.parametrize("last", ["routes", "search_configs", "fare_snapshots", "ingest_runs", "loaded_responses"])
def test_a_stop_after_any_write_leaves_the_old_state(spark, sf0001, monkeypatch, last):
    responses = Tables(spark, sf0001).fetch_responses
    root = scratch()
    wh = Warehouse(spark, sf0001, f"{root}/warehouse")
    ingest.log_started_runs(responses, wh)
    before = state(wh)
    write = Warehouse._write

    def stopping(self, name, df, by):
        write(self, name, df, by)
        if name == last:
            raise Stop

    monkeypatch.setattr(Warehouse, "_write", stopping)
    with pytest.raises(Stop):
        ingest.ingest(spark, responses, wh, f"{root}/archive")
    monkeypatch.undo()
    reopened = Warehouse(spark, sf0001, f"{root}/warehouse")
    assert state(reopened) == before
    if last == "loaded_responses":
        audit = ingest.ingest(spark, responses, reopened, f"{root}/archive")
        assert reopened.added("fare_snapshots").count() == audit.agg(F.sum("rows_written")).first()[0] > 0


def test_two_loads_at_once_share_no_ids(spark, sf0001, monkeypatch):
    """The second load runs whole while the first is about to be committed."""
    responses = Tables(spark, sf0001).fetch_responses
    root = scratch()
    first, second = (Warehouse(spark, None, f"{root}/warehouse") for _ in range(2))
    parts = [responses.where(F.col("run_id") % 2 == k) for k in range(2)]
    commit, met = Warehouse.commit, []

    def interrupted(self):
        if self is first and self._runs and self.added("loaded_responses").count() and not met:
            met.append(True)
            ingest.ingest(spark, parts[1], second, f"{root}/archive")
        commit(self)

    monkeypatch.setattr(Warehouse, "commit", interrupted)
    ingest.ingest(spark, parts[0], first, f"{root}/archive")
    assert met
    wh = Warehouse(spark, None, f"{root}/warehouse")
    for name, keys in (("routes", ["route_id"]), ("routes", ["origin_iata", "destination_iata"]), ("search_configs", ["search_id"]),
                       ("search_configs", ["route_id", "departure_date", "adults", "cabin", "currency", "non_stop"]),
                       ("fare_snapshots", ["snapshot_id"]), ("ingest_runs", ["run_id"])):
        table = wh.table(name)
        assert table.count() == table.select(*keys).distinct().count() > 0
    assert wh.table("ingest_runs").count() == responses.select("run_id").distinct().count()


def test_a_load_that_began_earlier_is_refused(spark):
    first, second = (Warehouse(spark, None, root) for root in [scratch()] * 2)
    second.commit()
    with pytest.raises(ConcurrentLoad):
        first.commit()
    first.refresh()
    first.commit()


def test_many_runs_share_files(spark):
    # A made-up answer with one offer, the same for each of 40 runs.
    segment = {"departure": {"iataCode": "AAA", "at": "2030-02-01T09:00:00"}, "arrival": {"iataCode": "BBB", "at": "2030-02-01T16:05:00"},
               "carrierCode": "ZZ"}
    offer = {"itineraries": [{"duration": "PT7H5M", "segments": [segment]}], "price": {"grandTotal": "123.45", "currency": "GBP"}}
    responses = spark.range(40).select(
        F.col("id").alias("response_id"), F.col("id").alias("run_id"), F.lit(json.dumps({"data": [offer]})).alias("body"),
        F.expr("TIMESTAMP_NTZ'2030-01-02 03:04:05'").alias("run_started_at"), F.expr("TIMESTAMP_NTZ'2030-01-02 03:04:06'").alias("fetched_at"),
        *[F.lit(value).alias(name) for name, value in {
            "request_seq": 0, "origin": "AAA", "destination": "BBB", "departure_date": "2030-02-01", "adults": 1, "cabin": "ECONOMY",
            "currency": "GBP", "non_stop": False, "max_offers": 10, "status_code": 200}.items()])
    root = scratch()
    wh = Warehouse(spark, None, f"{root}/warehouse")
    ingest.ingest(spark, typed(responses, schemas.FETCH_RESPONSES), wh, f"{root}/archive")
    for name in ("fare_snapshots", "ingest_runs"):
        assert wh.table(name).count() == 40
        assert len(list(Path(root, "warehouse", f"{name}.parquet").rglob("*.parquet"))) < 40
