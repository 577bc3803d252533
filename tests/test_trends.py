"""Trend figures of many run dates agree with the reports of each single date."""

from __future__ import annotations

import datetime as dt

from carecadence import jobs
from carecadence.plans import cohorts, overdue
from carecadence.plans.context import Run


def test_figures_across_a_quarter_end(spark, sf_small):
    first, last = dt.date(2024, 3, 28), dt.date(2024, 5, 2)
    rows = {r.run_date: tuple(r)[1:] for r in jobs.retention_trend_backfill(spark, sf_small, first, last).collect()}
    assert len(rows) == (last - first).days + 1
    for day in (first, dt.date(2024, 4, 1), dt.date(2024, 4, 9), last):
        run = Run.open(spark, sf_small, day)
        assert rows[day] == (
            run.synced().count(),
            cohorts.appointments_due(run).select("person_id").distinct().count(),
            cohorts.missed_patients(run).count(),
            cohorts.visits(run).count(),
            overdue.overdue_snapshot(run).count(),
        )
