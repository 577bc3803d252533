"""Reports without a fixed output: approximation bounds, the review sample, the backfill
and the restatement, each checked against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from carecadence import jobs
from carecadence.plans import overdue
from carecadence.plans.context import Run
from tests.conftest import bag, duck

AS_OF = dt.date(2024, 3, 20)


def test_patients_estimate_within_five_percent(spark, sf_mid):
    got = {tuple(r[:4]): (r.encounters, r.patients_estimate) for r in jobs.approx_patients_per_facility_month(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute(
        """
        SELECT d.district, rtrim(s.site_name), d.prime_partner,
               CAST(date_trunc('month', e.visit_date) AS DATE),
               count(DISTINCT e.encounter_id), count(DISTINCT e.person_id)
        FROM encounters e
        JOIN sites s ON s.site_id = abs(e.person_id) % 100000
        JOIN (SELECT s2.site_id, l.name AS district, pp.prime_partner FROM sites s2
              JOIN locations l ON s2.parent_district = l.location_id
              JOIN prime_partners pp ON s2.partner_code = pp.partner_code) d ON d.site_id = s.site_id
        WHERE e.voided = 0 AND e.program_id = 1
        GROUP BY ALL
        """
    ).fetchall()
    want = {tuple(r[:4]): (r[4], r[5]) for r in exact}
    assert set(got) == set(want)
    for k, (enc, est) in got.items():
        assert enc == want[k][0]
        assert abs(est - want[k][1]) <= 0.05 * want[k][1]


def test_overdue_quantiles_within_rank_error(spark, sf_mid):
    rows = jobs.prune_unsynced_history(spark, sf_mid, AS_OF).collect()
    by_date = defaultdict(list)
    for r in rows:
        by_date[r.report_date].append(r.number_of_days_overdue)
    for r in jobs.approx_overdue_quantiles(spark, sf_mid, AS_OF).collect():
        days = by_date[r.report_date]
        assert r.rows == len(days)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            assert v in days
            at_most = sum(d <= v for d in days) / len(days)
            below = sum(d < v for d in days) / len(days)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_review_sample_sizes_and_membership(spark, sf_mid):
    snap = bag(jobs.overdue_snapshot(spark, sf_mid, AS_OF).collect())
    sample = jobs.overdue_review_sample(spark, sf_mid, AS_OF, 0.05, 7).collect()
    picked = Counter(tuple(r) for r in sample)
    assert all(n == 1 for n in picked.values())
    assert all(k in snap for k in picked)
    groups = Counter((r.district, r.facility_name, r.partner) for r in jobs.overdue_snapshot(spark, sf_mid, AS_OF).collect())
    got = Counter((r.district, r.facility_name, r.partner) for r in sample)
    assert got == Counter({g: max(1, math.ceil(0.05 * m)) for g, m in groups.items()})
    again = jobs.overdue_review_sample(spark, sf_mid, AS_OF, 0.05, 7).collect()
    assert Counter(tuple(r) for r in again) == picked


def test_backfill_matches_each_run_date(spark, sf_small):
    start, end = dt.date(2024, 3, 30), dt.date(2024, 4, 2)
    rows = {r.run_date: r for r in jobs.retention_trend_backfill(spark, sf_small, start, end).collect()}
    assert sorted(rows) == [start + dt.timedelta(days=i) for i in range(4)]
    for day, r in rows.items():
        assert r.synced_facilities == jobs.synced_sites(spark, sf_small, day).count()
        assert r.patients_due == jobs.appointments_due(spark, sf_small, day).select("person_id").distinct().count()
        assert r.patients_missed == jobs.missed_patients(spark, sf_small, day).count()
        assert r.visits == jobs.visits(spark, sf_small, day).count()
        assert r.overdue_identifiers == jobs.overdue_snapshot(spark, sf_small, day).count()


def test_restatement_against_both_histories(spark, sf_mid):
    cutoff = dt.datetime(2024, 3, 1)
    got = {r.report_date: tuple(r)[1:] for r in jobs.history_restatement(spark, sf_mid, AS_OF, 30, cutoff).collect()}
    run = Run.open(spark, sf_mid, AS_OF)
    from pyspark.sql import functions as F

    early = run.src.replace(encounters=run.src.encounters.filter(F.col("date_created") <= F.lit(cutoff).cast("timestamp_ntz")))
    before = Counter(tuple(r) for r in overdue.overdue_history(Run(early, run.period)).collect())
    after = Counter(tuple(r) for r in overdue.overdue_history(run).collect())
    want = {}
    for d in {k[0] for k in before} | {k[0] for k in after}:
        b = Counter({k: v for k, v in before.items() if k[0] == d})
        a = Counter({k: v for k, v in after.items() if k[0] == d})
        want[d] = (sum(b.values()), sum(a.values()), sum((b - a).values()), sum((a - b).values()))
    assert got == want
    assert any(v[2] or v[3] for v in want.values())
