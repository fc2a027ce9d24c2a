"""Offer normalization over fetched responses and archive files."""

import pytest

from tests.conftest import data_dir

from skyfare.operators import reference_sql
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["search_plan", "request_params"])
def test_plan_matches_sql(spark, folder, name):
    from skyfare.plans import ingest
    assert_same(getattr(ingest, name)(spark, folder), reference_sql(name), folder)
