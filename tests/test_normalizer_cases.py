"""The offer rules case by case, on offers made up for the test."""

import copy
import datetime as dt
import json
from decimal import Decimal

import pytest

from skyfare.functions.expressions import duration_minutes, duration_readable
from skyfare.operators import offers as O
from skyfare.schemas import FETCH_RESPONSES

# A made-up offer with two segments, used as the base of every case.
BASE = {
    "itineraries": [{"duration": "PT10H35M", "segments": [
        {"departure": {"iataCode": "LHR", "at": "2026-06-01T08:25:00"},
         "arrival": {"iataCode": "DUB", "at": "2026-06-01T09:45:00"}, "carrierCode": "BA"},
        {"departure": {"iataCode": "DUB", "at": "2026-06-01T11:20:00"},
         "arrival": {"iataCode": "JFK", "at": "2026-06-01T14:00:00"}, "carrierCode": "EI"}]}],
    "validatingAirlineCodes": ["EI", "BA"],
    "price": {"grandTotal": "412.30", "currency": "GBP"},
}


def changed(fn):
    o = copy.deepcopy(BASE)
    fn(o)
    return o


def seg0(o):
    return o["itineraries"][0]["segments"][0]


CASES = [
    ("base", BASE, True, {"stops": 1, "duration_minutes": 635, "price_total": Decimal("412.30"),
                          "validating_airline_code": "EI", "carrier_code": "BA", "destination_iata": "JFK"}),
    ("second itinerary", changed(lambda o: o["itineraries"].append({"segments": []})), True, {}),
    ("empty middle segment", changed(lambda o: o["itineraries"][0]["segments"].insert(1, {})), True, {"stops": 2}),
    ("no validating codes", changed(lambda o: o.pop("validatingAirlineCodes")), True, {"validating_airline_code": None}),
    ("null validating codes", changed(lambda o: o.update(validatingAirlineCodes=None)), True,
     {"validating_airline_code": None}),
    ("empty validating codes", changed(lambda o: o.update(validatingAirlineCodes=[])), True,
     {"validating_airline_code": None}),
    ("null carrier", changed(lambda o: seg0(o).update(carrierCode=None)), True, {"carrier_code": None}),
    ("null currency", changed(lambda o: o["price"].update(currency=None)), True, {"currency": None}),
    ("missing carrier", changed(lambda o: seg0(o).pop("carrierCode")), False, "no_carrier"),
    ("missing currency", changed(lambda o: o["price"].pop("currency")), False, "no_currency"),
    ("missing itineraries", changed(lambda o: o.pop("itineraries")), False, "no_itinerary"),
    ("null itineraries", changed(lambda o: o.update(itineraries=None)), False, "no_itinerary"),
    ("empty itineraries", changed(lambda o: o.update(itineraries=[])), False, "no_itinerary"),
    ("missing segments", changed(lambda o: o["itineraries"][0].pop("segments")), False, "no_segments"),
    ("empty segments", changed(lambda o: o["itineraries"][0].update(segments=[])), False, "no_segments"),
    ("null departure", changed(lambda o: seg0(o).update(departure=None)), False, "bad_departure"),
    ("numeric duration", changed(lambda o: o["itineraries"][0].update(duration=90)), False, "bad_duration"),
    ("duration PTH", changed(lambda o: o["itineraries"][0].update(duration="PTH")), False, "bad_duration"),
    ("missing price", changed(lambda o: o.pop("price")), False, "no_price"),
    ("missing total", changed(lambda o: o["price"].pop("grandTotal")), False, "bad_price"),
    ("null total", changed(lambda o: o["price"].update(grandTotal=None)), False, "bad_price"),
    ("n/a total", changed(lambda o: o["price"].update(grandTotal="n/a")), False, "bad_price"),
    ("comma total", changed(lambda o: o["price"].update(grandTotal="1,200.00")), False, "bad_price"),
    ("NaN total", changed(lambda o: o["price"].update(grandTotal="NaN")), False, "bad_price"),
    ("underscore total", changed(lambda o: o["price"].update(grandTotal="1_000")), False, "bad_price"),
    ("huge total", changed(lambda o: o["price"].update(grandTotal="10000000000")), False, "bad_price"),
    ("numeric total", changed(lambda o: o["price"].update(grandTotal=2.5)), True, {"price_total": Decimal("2.50")}),
    ("padded total", changed(lambda o: o["price"].update(grandTotal=" 12.5 ")), True,
     {"price_total": Decimal("12.50")}),
    ("exponent total", changed(lambda o: o["price"].update(grandTotal="1e2")), True,
     {"price_total": Decimal("100.00")}),
    ("three decimals", changed(lambda o: o["price"].update(grandTotal="12.345")), True,
     {"price_total": Decimal("12.35")}),
    ("offer is 7", 7, False, "not_object"),
    ("offer is null", None, False, "not_object"),
    ("other airport", changed(lambda o: o["itineraries"][0]["segments"][-1]["arrival"].update(iataCode="EWR")), True,
     {"destination_iata": "EWR"}),
]


@pytest.fixture(scope="module")
def normalized(spark):
    body = json.dumps({"meta": {"count": len(CASES)}, "data": [c[1] for c in CASES]})
    row = (1, 7, dt.datetime(2026, 3, 1, 6, 0, 5), 0, "LHR", "JFK", dt.date(2026, 6, 1), 1, "ECONOMY", "GBP",
           False, 10, dt.datetime(2026, 3, 1, 6, 0, 6), 200, body, None)
    responses = spark.createDataFrame([row, row], FETCH_RESPONSES)  # the same response stored twice
    kept = {r.offer_pos: r.asDict() for r in O.normalize_offers(responses).collect()}
    rejected = {r.offer_pos: r.reason for r in O.offer_rejects(responses).collect()}
    return kept, rejected


@pytest.mark.parametrize("pos", range(len(CASES)), ids=[c[0] for c in CASES])
def test_case(normalized, pos):
    kept, rejected = normalized
    _, _, keep, expect = CASES[pos]
    if keep:
        assert pos in kept and pos not in rejected
        for k, v in expect.items():
            assert kept[pos][k] == v, (k, kept[pos][k], v)
        assert kept[pos]["collected_at"] == dt.datetime(2026, 3, 1, 6, 0, 5)
    else:
        assert pos not in kept
        assert rejected[pos] == expect


def test_repeated_offer_gives_two_rows(spark):
    body = json.dumps({"data": [BASE, BASE]})
    row = (2, 7, dt.datetime(2026, 3, 1), 0, "LHR", "JFK", dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False, 10,
           dt.datetime(2026, 3, 1), 200, body, None)
    assert O.normalize_offers(spark.createDataFrame([row], FETCH_RESPONSES)).count() == 2


@pytest.mark.parametrize("text,minutes", [
    ("PT7H55M", 475), ("PT2H", 120), ("PT45M", 45), ("PT26H10M", 1570), ("P1DT2H30M", 150), ("PT1.5H", 300),
    ("P2M", 2), ("PT30S", 0), ("pt2h", 0), ("", 0), (None, 0)])
def test_duration_minutes(spark, text, minutes):
    row = spark.createDataFrame([(text,)], "d string").select(duration_minutes("d").alias("m")).first()
    assert row.m == minutes


def test_duration_without_digit_is_unreadable(spark):
    df = spark.createDataFrame([("PTH",), ("PT2H",), ("HM",)], "d string")
    assert [r.ok for r in df.select(duration_readable("d").alias("ok")).collect()] == [False, True, False]


def test_unreadable_bodies_are_rejects(spark):
    rows = [(i, 7, dt.datetime(2026, 3, 1), i, "LHR", "JFK", dt.date(2026, 6, 1), 1, "ECONOMY", "GBP", False, 10,
             dt.datetime(2026, 3, 1), 200, body, None)
            for i, body in [(1, '{"data": [1'), (2, "NaN"), (3, None)]]
    rej = O.offer_rejects(spark.createDataFrame(rows, FETCH_RESPONSES)).collect()
    assert sorted((r.response_id, r.offer_pos, r.reason) for r in rej) == [
        (1, -1, "unreadable_body"), (2, -1, "unreadable_body"), (3, -1, "unreadable_body")]
