"""The writing jobs: the refresh, its resumption, the archive merge and the exports."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest

from carecadence import jobs
from carecadence.plans.context import Run
from carecadence.plans.refresh import RefreshStopped, refresh
from tests.conftest import bag, scratch_dir

AS_OF = dt.date(2024, 3, 20)


def _expected(spark, folder, name):
    fn = getattr(jobs, name)
    return fn(spark, folder, as_of=AS_OF)


def test_resume_notices_a_source_rewritten_in_place(spark, sf_small):
    folder, target = os.path.join(scratch_dir(), "sources"), os.path.join(scratch_dir(), "reports")
    shutil.copytree(sf_small, folder, copy_function=shutil.copyfile)
    with pytest.raises(RefreshStopped):
        refresh(Run.open(spark, folder, AS_OF), target, stop_after=8)
    path = os.path.join(folder, "appointments.parquet")
    rows = pq.read_table(path)
    pq.write_table(rows.slice(0, rows.num_rows // 2), path)
    spark.catalog.refreshByPath(path)
    resumed = bag(jobs.resume_refresh(spark, folder, AS_OF, target=target).collect())
    full = bag(jobs.daily_refresh(spark, folder, AS_OF, target=os.path.join(scratch_dir(), "reports")).collect())
    assert resumed == full


def test_archive_keeps_latest_run_per_report_date(spark, sf_small):
    dates = [dt.date(2024, 3, 10), dt.date(2024, 3, 20), dt.date(2024, 4, 5)]
    target = os.path.join(scratch_dir(), "archive")
    got = bag(jobs.history_archive_merge(spark, sf_small, tuple(dates), 30, target).collect())
    # Brute force: replay the runs over a dictionary keyed by report date.
    archive: dict = {}
    for d in dates:
        for k in range(1, 31):
            archive[d - dt.timedelta(days=k)] = []
        for row in jobs.prune_unsynced_history(spark, sf_small, d, 30).collect():
            archive[row.report_date].append(tuple(row))
    want = bag(r for rows in archive.values() for r in rows)
    assert got == want
    # A rerun of the last run date changes nothing.
    again = bag(jobs.history_archive_merge(spark, sf_small, (dates[-1],), 30, target).collect())
    assert again == want


def test_dashboard_export_is_one_ordered_file(spark, sf_small):
    out = scratch_dir()
    path = os.path.join(out, "export")
    rows = jobs.dashboard_export(spark, sf_small, AS_OF, path).collect()
    keys = [
        (r.facility_name is None, r.facility_name or "", r.appointment_date,
         r.district is None, r.district or "", r.prime_partner is None, r.prime_partner or "")
        for r in rows
    ]
    assert keys == sorted(keys)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert sum(1 for _ in fh) == len(rows) + 1


def test_archive_does_not_grow_with_runs(spark, sf_small):
    target = os.path.join(scratch_dir(), "archive")
    folders = lambda: {folder for folder, _, found in os.walk(target) if "tables" in folder and "_SUCCESS" in found}
    jobs.history_archive_merge(spark, sf_small, ("2024-03-10", "2024-03-11", "2024-03-12"), 30, target)
    before = folders()
    jobs.history_archive_merge(spark, sf_small, ("2024-03-12", "2024-03-13", "2024-03-14"), 30, target)
    assert folders() == before and len(before) == 4  # two places for each of two months
