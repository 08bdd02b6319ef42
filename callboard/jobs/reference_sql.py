"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``sql/{job}.sql`` states what a job returns with its default
parameters, as an independent check of the Spark plans: the tests run both
and compare the rows. The statements refer to the source tables through the
views of ``sql/_sources.sql``, which read empty strings as NULL and mark each
comment line with its first matching noise pattern.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


#: Jobs that return estimates: their SQL states the exact answer the estimate must stay close to.
ESTIMATES = frozenset(
    {
        "approx_distinct_units_hourly",
        "approx_distinct_locations_by_zone",
        "close_duration_quantiles",
        "response_time_quantiles",
    }
)


def available(include_estimates: bool = False) -> list[str]:
    """Names of the jobs whose reference SQL states their exact result."""
    names = (p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return sorted(n for n in names if include_estimates or n not in ESTIMATES)


def reference_sql(name: str) -> str:
    """A complete DuckDB statement for job ``name`` over views named like the tables."""
    prelude = (SQL_DIR / "_sources.sql").read_text().strip().rstrip(",")
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"
