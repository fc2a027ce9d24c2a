"""Properties over generated inputs: the split of offers, partition independence, mean bounds."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyfare import schemas
from skyfare.operators import facts as FF
from skyfare.operators import offers as O
from skyfare.operators import reports as R
from tests.test_jobs import rows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

code = st.sampled_from(["LHR", "JFK", "DUB", None, 7])
stamp = st.sampled_from(["2026-06-01T08:00:00", None, ""])
segment = st.fixed_dictionaries(
    {"departure": st.one_of(st.none(), st.fixed_dictionaries({"iataCode": code, "at": stamp})),
     "arrival": st.fixed_dictionaries({"iataCode": code, "at": stamp})},
    optional={"carrierCode": st.sampled_from(["BA", None, "ABCDEFGHIJ"])})
offer = st.one_of(
    st.sampled_from([7, None, "x", []]),
    st.fixed_dictionaries(
        {},
        optional={
            "itineraries": st.lists(st.fixed_dictionaries(
                {"segments": st.lists(segment, max_size=3)},
                optional={"duration": st.sampled_from(["PT2H", "PTH", "P1DT2H30M", 90, None, "pt2h"])}),
                max_size=2),
            "price": st.one_of(st.none(), st.fixed_dictionaries(
                {}, optional={"grandTotal": st.sampled_from(["12.5", "n/a", "1_000", 3, " 7.125 ", None]),
                              "currency": st.sampled_from(["GBP", None])})),
            "validatingAirlineCodes": st.one_of(st.none(), st.lists(st.sampled_from(["BA", "EI"]), max_size=2)),
        }))


def responses(spark, bodies):
    base = dt.datetime(2026, 3, 1, 6, 0, 5)
    data = [(i + 1, 9, base, i, "LHR", "JFK", dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False, 10,
             base + dt.timedelta(seconds=i), 200, json.dumps({"data": b}), None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(data, schemas.FETCH_RESPONSES)


@SETTINGS
@given(st.lists(st.lists(offer, max_size=6), min_size=1, max_size=4))
def test_kept_and_rejected_split_every_offer(spark, bodies):
    df = responses(spark, bodies)
    kept = {(r.response_id, r.offer_pos) for r in O.normalize_offers(df).collect()}
    rejected = {(r.response_id, r.offer_pos) for r in O.offer_rejects(df).collect()}
    every = {(i + 1, p) for i, b in enumerate(bodies) for p in range(len(b))}
    assert kept.isdisjoint(rejected) and kept | rejected == every


@SETTINGS
@given(st.lists(st.lists(offer, max_size=6), min_size=1, max_size=4), st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, bodies, parts):
    df = responses(spark, bodies)
    assert rows(O.normalize_offers(df.repartition(parts))) == rows(O.normalize_offers(df.coalesce(1)))


@SETTINGS
@given(st.lists(st.decimals(min_value=Decimal("0.00"), max_value=Decimal("99999.99"), places=2), min_size=1,
                max_size=40))
def test_daily_min_mean_max_are_ordered(spark, prices):
    routes = spark.createDataFrame([(1, "LHR", "JFK", True)], schemas.ROUTES)
    configs = spark.createDataFrame([(1, 1, dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False)],
                                    schemas.SEARCH_CONFIGS)
    t = dt.datetime(2026, 3, 1, 6, 0, 5)
    snaps = spark.createDataFrame(
        [(i, 1, None, None, None, None, None, None, p, "GBP", t) for i, p in enumerate(prices)],
        schemas.FARE_SNAPSHOTS)
    day = R.daily_price_trend(snaps, configs, routes, FF.default_route(routes)).first()
    exact = sum(prices) / len(prices)
    assert day.min_price <= day.avg_price <= day.max_price
    assert abs(day.avg_price - exact) <= Decimal("0.005")
