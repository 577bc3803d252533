"""Reference SQL of the reports, in DuckDB's dialect, for checking the Spark plans.

Each ``<report>.sql`` is a final SELECT over the common table expressions of
``terms.sql``; ``statement`` joins the two and fills in the run date and history depth.
The reference evaluates the overdue history one report date at a time, so it also checks
the per-patient interval rewrite the Spark plans use.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from carecadence.config import DEFAULT_AS_OF


#: Run dates of the reports that look back over all records, where these end.
RUN_DATES = dict.fromkeys(("treatment_cohort_flow", "retention_cohorts", "return_after_missing"), dt.date(2024, 10, 1))


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "terms.sql"
    )


def statement(name: str, as_of: dt.date | None = None, days: int = 30) -> str:
    """The full DuckDB statement of report ``name`` for run date ``as_of`` (default: the report's)."""
    as_of = as_of or RUN_DATES.get(name, DEFAULT_AS_OF)
    terms = _text("terms").replace("{as_of}", as_of.isoformat()).replace("{days}", str(days))
    body = _text(name)
    return f"{terms}\n{body}"
