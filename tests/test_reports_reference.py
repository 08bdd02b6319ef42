"""Report jobs agree with their reference SQL on the shipped tables, clean and odd."""

import pytest

from callboard.jobs import reports
from callboard.jobs.reference_sql import available
from tests.compare import assert_same_rows

REPORT_JOBS = [n for n in available() if hasattr(reports, n)]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_matches_reference(spark, sf001, odd, name):
    for location in (sf001, odd):
        assert_same_rows(getattr(reports, name)(spark, location), location, name)
