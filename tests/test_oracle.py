"""Every query with a SQL statement of its result matches DuckDB on the generated tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from turnscope import runs
from turnscope.plans.result_sql import ORACLE_SQL

ORDERED = {"destination_difficulty", "daily_trend", "top_flights", "peak_days", "route_difficulty", "fleet_difficulty"}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(runs, name)(spark, folder)
    assert_same(df, folder, ORACLE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_rows(spark, name):
    folder = data_dir("odd")
    df = getattr(runs, name)(spark, folder)
    assert_same(df, folder, ORACLE_SQL[name], ordered=name in ORDERED)
