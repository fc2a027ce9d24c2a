"""Reports checked against their reference SQL on the sample tables."""

import pytest

from tests.conftest import data_dir

from skyfare.operators import reference_sql
from skyfare.plans import reports as P
from tests.oracle import assert_same

ORDERED = {"route_fares", "route_options", "departure_dates", "price_trend",
           "daily_price_trend", "cheapest_table", "latest_table", "route_table"}

NAMES = ["fare_facts", "route_fares",
         "route_options", "departure_dates", "price_trend", "price_trend_all", "daily_price_trend",
         "trend_ready", "overview_counts", "headline_fare",
         "route_leaderboard", "cheapest_table", "latest_table", "route_table"]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, folder, name):
    df = getattr(P, name)(spark, folder)
    n = assert_same(df, reference_sql(name), folder, ordered=name in ORDERED)
    assert n > 0
