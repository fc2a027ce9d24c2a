"""The stored roll-up equals one made from scratch, however its runs came in, and yields the reports to the cent."""

import pytest
from pyspark.sql import functions as F

from skyfare.operators import facts as FF
from skyfare.operators import reference_sql
from skyfare.operators import reports as R
from skyfare.operators import rollup as RO
from skyfare.plans import ingest, rollup
from skyfare.sources.tables import Tables
from skyfare.sources.warehouse import Warehouse
from tests.oracle import assert_same
from tests.test_jobs import rows, scratch


def test_rollup_of_all_snapshots(spark, folder):
    assert_same(rollup.price_rollup(spark, folder), reference_sql("price_rollup"), folder)


def test_runs_may_come_in_any_order_and_again(spark, sf0001):
    snapshots = Tables(spark, sf0001).fare_snapshots
    store = Warehouse(spark, None, scratch())
    part = F.hour("collected_at") % 3
    rollup.take_in(snapshots.where(part == 2).limit(50), store)     # a run that was still loading
    for k in (2, 0, 1, 0):
        rollup.take_in(snapshots.where(part == k), store)
    assert rows(RO.price_rollup(store.table("price_rollup"))) == rows(rollup.price_rollup(spark, sf0001))


@pytest.fixture(scope="module")
def sums(spark, sf001):
    t = Tables(spark, sf001)
    return rollup.price_rollup(spark, sf001), t.fare_snapshots, t.search_configs, t.routes


def test_reports_need_only_the_rollup(sums):
    stored, snapshots, configs, routes = sums
    route = FF.default_route(routes)
    assert rows(RO.cheapest_by_route(stored, configs, routes)) == rows(R.cheapest_by_route(snapshots, configs, routes))
    assert rows(RO.price_trend_all(stored, configs, routes)) == rows(R.price_trend_all(snapshots, configs, routes))
    assert rows(RO.daily_price_trend(stored, configs, routes, route)) == rows(R.daily_price_trend(snapshots, configs, routes, route))


def test_loads_keep_the_rollup_in_step(spark, sf0001):
    """Also after late responses load a run again."""
    responses = Tables(spark, sf0001).fetch_responses
    root = scratch()
    wh = Warehouse(spark, None, f"{root}/warehouse")
    for part in (1, 0):
        ingest.ingest(spark, responses.where(F.col("response_id") % 2 == part), wh, f"{root}/archive")
        snapshots, configs, routes = (wh.table(name) for name in ("fare_snapshots", "search_configs", "routes"))
        stored = wh.table("price_rollup")
        assert rows(RO.price_rollup(stored)) == rows(RO.run_rollup(snapshots))
        assert rows(RO.cheapest_by_route(stored, configs, routes)) == rows(R.cheapest_by_route(snapshots, configs, routes))
        assert rows(R.latest_fares(wh.newest_snapshots(), configs, routes)) == rows(R.latest_fares(snapshots, configs, routes))
