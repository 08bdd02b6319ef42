"""Estimating jobs stay within their allowed error of the exact answer; their key sets are exact."""

import pytest
from callboard.jobs import reports
from callboard.plans.units import approx_distinct_units
from tests.compare import duck_rows

# name: (number of key columns, relative tolerance, absolute tolerance)
ESTIMATES = {
    "approx_distinct_units_hourly": (2, 0.05, 0.0),
    "approx_distinct_locations_by_zone": (1, 0.05, 0.0),
    "close_duration_quantiles": (1, 0.02, 0.0),
    "response_time_quantiles": (1, 0.02, 1.0),
}


def test_frequent_call_types_bounds(spark, sf01):
    # Exact counts trivially meet the heavy-hitter error bounds; check the threshold itself.
    _, rows = duck_rows(sf01, "frequent_call_types")
    got = {r.tycod: r.calls for r in reports.frequent_call_types(spark, sf01).collect()}
    assert got == {t: c for t, c in rows}
