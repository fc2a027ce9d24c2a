"""Compaction of snapshot files, rebuilding from the archive, and jobs in a caller's own session."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyfare import schemas
from skyfare.operators import compaction as C
from skyfare.plans import reports
from skyfare.plans import warehouse as PW
from skyfare.sources.tables import Tables
from skyfare.sources.versions import current_version
from tests.conftest import data_dir

COLUMNS = schemas.FARE_SNAPSHOTS.fieldNames()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compaction_keeps_rows_in_few_sorted_files(spark, scale):
    root = tempfile.mkdtemp(prefix="skyfare-test-")
    snapshots = Tables(spark, data_dir(scale)).fare_snapshots
    C.write_by_run(snapshots, f"{root}/by-run")
    by_run = spark.read.parquet(f"{root}/by-run")
    report = PW.compact_snapshots(spark, by_run, f"{root}/sets", rows_per_file=5).collect()
    assert any(r.files_after > 1 for r in report)
    assert all(1 <= r.files_after <= r.files_before for r in report)
    assert sum(r.rows for r in report) == snapshots.count()

    compacted = spark.read.parquet(current_version(spark, f"{root}/sets"))
    assert compacted.select(COLUMNS).exceptAll(snapshots.select(COLUMNS)).isEmpty()
    files = (compacted.withColumn("file", F.input_file_name()).groupBy("collected_date", "file")
             .agg(F.min("search_id").alias("low"), F.max("search_id").alias("high")).orderBy("collected_date", "low", "high").collect())
    for a, b in zip(files, files[1:]):
        assert a.collected_date != b.collected_date or a.high <= b.low
    stored = compacted.select("search_id", F.input_file_name().alias("file")).collect()
    assert all(a.file != b.file or a.search_id <= b.search_id for a, b in zip(stored, stored[1:]))

    again = PW.compact_snapshots(spark, compacted, f"{root}/sets", rows_per_file=5)
    assert sum(r.rows for r in again.collect()) == len(stored)


def test_changed_rows_are_noticed(spark):
    def table(*rows):
        return spark.createDataFrame([(dt.date(2026, 3, 1), *r) for r in rows], "collected_date date, a int, b int")

    before = table((1, None), (1, None), (2, 3))
    assert C.changed_dates(before, table((2, 3), (1, None), (1, None)), ["a", "b"]).isEmpty()
    for after in (table((1, None), (2, 3)), table((None, 1), (1, None), (2, 3)), table((1, None), (2, 3), (2, 3))):
        assert not C.changed_dates(before, after, ["a", "b"]).isEmpty()


def offer(price):
    leg = {"departure": {"iataCode": "LHR", "at": "2026-06-01T10:00:00"},
           "arrival": {"iataCode": "CDG", "at": "2026-06-01T12:00:00"}, "carrierCode": "AA"}
    return {"itineraries": [{"duration": "PT2H", "segments": [leg]}], "validatingAirlineCodes": ["AA"],
            "price": {"currency": "EUR", "grandTotal": price}}


def test_rebuild_from_archive(spark):
    # Made-up file names and offers.
    files = [("LHR_JFK_2026-06-01_20260301_060000.json", json.dumps([offer("90.00"), offer("80.00"), {}])),
             ("LHR_JFK_2026-06-01_20260301_060000.json", json.dumps([offer("90.00"), offer("80.00"), {}])),
             ("LHR_JFK_2026-06-01_20260302_060000.json", json.dumps([offer("85.00")])),
             ("LHR_SFO_2026-06-01_20260302_060000.json", json.dumps([{}])),
             ("LHR_BOS_2026-06-01_20260302_060000.json", "[]"),
             ("LHR_ORD_2026-06-01_20260302_060000.json", '[{"price": '),
             ("LHR_ORD_2026-13-01_20260302_060000.json", json.dumps([offer("1.00")])),
             ("LHR_ORD_2026-06-01_20260302_060000.json.tmp", json.dumps([offer("1.00")]))]
    root = tempfile.mkdtemp(prefix="skyfare-test-")
    raw = spark.createDataFrame(files, schemas.RAW_OFFER_FILES)
    for _ in range(2):       # a second run takes the place of the first
        found = {(r.origin_iata, r.destination_iata): tuple(r)[3:] for r in PW.rebuild_from_archive(spark, raw, root).collect()}
        first, last = dt.datetime(2026, 3, 1, 6), dt.datetime(2026, 3, 2, 6)
        assert found == {("LHR", "JFK"): (2, 3, Decimal("80.00"), first, last), ("LHR", "SFO"): (1, 0, None, last, last)}

    tables = current_version(spark, root)
    rebuilt = Tables(spark, tables)
    assert (rebuilt.routes.count(), rebuilt.search_configs.count(), rebuilt.fare_snapshots.count()) == (2, 2, 3)
    assert sorted(r.snapshot_id for r in rebuilt.fare_snapshots.collect()) == [1, 2, 3]
    assert rebuilt.search_configs.join(rebuilt.routes, "route_id").count() == 2
    rejected = spark.read.parquet(f"{tables}/rejected_files.parquet").collect()
    assert {(r.file_name, r.reason) for r in rejected} == {
        (files[4][0], "empty"), (files[5][0], "unreadable"), (files[6][0], "bad_name"), (files[7][0], "bad_name")}


def test_jobs_bring_their_session_settings(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trend = reports.price_trend(spark, data_dir("sf0.001")).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert trend == reports.price_trend(spark, data_dir("sf0.001")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
