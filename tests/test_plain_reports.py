"""Cheapest and latest fares against plain Python over the collected tables."""

import pytest

from skyfare.plans import reports
from skyfare.sources.tables import Tables


@pytest.fixture(scope="module")
def facts(spark, folder):
    """Every snapshot with its search and route, as dictionaries."""
    t = Tables(spark, folder)
    routes = {r.route_id: r for r in t.routes.collect()}
    searches = {r.search_id: r for r in t.search_configs.collect()}
    found = []
    for snapshot in t.fare_snapshots.collect():
        search = searches.get(snapshot.search_id)
        if search and search.route_id in routes:
            route = routes[search.route_id]
            found.append(snapshot.asDict() | {"departure_date": search.departure_date, "currency": search.currency,
                                              "origin_iata": route.origin_iata, "destination_iata": route.destination_iata})
    return found


@pytest.fixture(scope="module")
def lowest(facts):
    prices = {}
    for f in facts:
        known = prices.setdefault((f["origin_iata"], f["destination_iata"], f["departure_date"], f["currency"]), [])
        known += [f["price_total"]] if f["price_total"] is not None else []
    return {key: min(known, default=None) for key, known in prices.items()}


def test_latest_fares_of_each_route(spark, folder, facts):
    newest = {}
    for f in facts:
        key = f["origin_iata"], f["destination_iata"]
        newest[key] = max(f["collected_at"], newest.get(key, f["collected_at"]))
    found = reports.latest_fares_by_route(spark, folder)
    wanted = [tuple(f[c] for c in found.columns) for f in facts if f["collected_at"] == newest[f["origin_iata"], f["destination_iata"]]]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))


def test_best_fare_and_labels(spark, folder, lowest):
    best = {}
    for (o, d, day, currency), price in lowest.items():
        if price is not None:
            best[currency] = min(best.get(currency, (price, o, d, day)), (price, o, d, day))
    assert {tuple(r) for r in reports.best_fare(spark, folder).collect()} == {
        (currency, o, d, day, price, f"{o} to {d}") for currency, (price, o, d, day) in best.items()}
    assert {tuple(r) for r in reports.fare_labels(spark, folder).collect()} == {
        (o, d, day, currency, f"{o}-{d}", f"{o} to {d}", f"Best Fare {o} to {d}", None if price is None else f"{currency} {price}")
        for (o, d, day, currency), price in lowest.items()}
