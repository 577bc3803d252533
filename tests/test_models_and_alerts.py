"""Model-based reports and alerts: quality bars, shapes and brute-force checks."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carecadence import jobs
from carecadence.config import Period
from carecadence.plans import overdue
from carecadence.plans.context import Run
from carecadence.sources.reader import Sources
from carecadence.sources.schemas import SOURCE_SCHEMAS
from tests.conftest import scratch_dir

KEYS = ["person_id", "encounter_id", "booked_on", "due_on"]


def test_risk_scores_rank_lost_bookings(spark, sf_mid):
    t = dt.date(2024, 9, 1)
    risk = jobs.missed_appointment_risk(spark, sf_mid, t)
    labels = jobs.booking_outcomes(spark, sf_mid, t).select(*KEYS, F.col("lost").cast("double").alias("label"))
    scored = risk.join(labels, KEYS)
    assert scored.count() == risk.count() > 0
    assert risk.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    window = risk.filter(
        (F.col("due_on") < F.lit(t - dt.timedelta(days=119)))
        | (F.col("due_on") > F.lit(t - dt.timedelta(days=29)))
        | (F.col("booked_on") >= F.col("due_on"))
    )
    assert window.count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert auc >= 0.55


def test_sync_forecast_one_row_per_registered_site(spark, sf_small):
    out = jobs.sync_failure_forecast(spark, sf_small).collect()
    sites = {r.site_id for r in jobs.sync_reliability(spark, sf_small).select("site_id").distinct().collect()}
    registered = spark.read.parquet(os.path.join(sf_small, "sync_sites.parquet")).select("site_id").distinct().count()
    assert len(out) == registered
    assert sites <= {r.site_id for r in out}
    assert all(0.0 <= r.failure_probability <= 1.0 for r in out)


def test_segments_cover_each_patient_once(spark, sf_small):
    seg = jobs.patient_visit_segments(spark, sf_small)
    n = seg.count()
    assert n == seg.select("person_id").distinct().count() > 0
    assert seg.filter(F.col("segment").isNull()).count() == 0


def test_unmet_appointments_are_overdue_whatever_the_quarter(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    # Patient 1 never came back; patient 2 came on 1 May; patient 3 came early, before the due day.
    frames = {
        "encounters": [(n, n * 100000 + 1, 1, 7, day(2, 1), day(2, 1), 0) for n in (1, 2, 3)]
        + [(4, 200001, 1, 81, day(5, 1), day(5, 1), 0), (5, 300001, 1, 81, day(3, 1), day(3, 1), 0)],
        "appointments": [(n, n, day(3, 10), 5373, 0) for n in (1, 2, 3)],
        "de_identified_identifiers": [(n * 100000 + 1, f"ID{n}", 0) for n in (1, 2, 3)],
        "sites": [(1, "Alpha", 1, "P1")],
        "locations": [(1, "North")],
        "prime_partners": [("P1", "Partner One")],
    }
    run = made_up_run(spark, dt.date(2024, 5, 20), frames)
    spells = overdue.overdue_spells(run.attendance_days(None, None), run.booking_rows(), run.codes.early_grace_days)
    for on, days, who in (((3, 24), 14, ["ID1", "ID2"]), ((4, 7), 28, ["ID1", "ID2"]), ((5, 9), 60, ["ID1"])):
        rows = overdue.listed_in_spells(run, spells, dt.date(2024, *on)).collect()
        assert sorted((r.de_identified_identifier, r.number_of_days_overdue) for r in rows) == [(w, days) for w in who]


def test_spells_agree_with_the_rule_day_by_day(spark):
    """Made-up histories: the list of each day, from spells and from every pair of rows."""
    pick, start = random.Random(5), dt.date(2024, 1, 1)
    day = lambda most: start + dt.timedelta(days=pick.randrange(most))
    visits = {(n % 40, day(200)) for n in range(120)}
    bookings = [(n % 50, day(200), pick.choice([None, day(260), day(260)])) for n in range(200)]
    spells = overdue.overdue_spells(
        spark.createDataFrame(sorted(visits), "person_id long, visit_day date"),
        spark.createDataFrame(bookings, "person_id long, booked_on date, due_on date"),
        31,
    ).collect()
    for on in (start + dt.timedelta(days=n) for n in range(0, 280, 3)):
        expected = {}
        for person, booked, due in bookings:
            last = max((v for p, v in visits if p == person and v <= on), default=None)
            met = last and due and last > booked and last >= due - dt.timedelta(days=31)
            if due and due <= on and not met:
                expected[person] = min(due, expected.get(person, due))
        listed = [(s.person_id, s.missed_date) for s in spells if s.overdue_from <= on and not (s.overdue_until and s.overdue_until <= on)]
        assert sorted(listed) == sorted(expected.items())


def made_up_run(spark, as_of, frames):
    """A run over rows made up for a test; tables not given are empty."""
    tables = {name: spark.createDataFrame(frames.get(name, []), schema) for name, schema in SOURCE_SCHEMAS.items()}
    return Run(Sources(spark, None, tables), Period.of(as_of))


def test_alerts_are_raised_past_the_quarter_and_not_repeated(spark, sf_small):
    root = os.path.join(scratch_dir(), "alerts")
    first = jobs.overdue_alert_stream(spark, sf_small, dt.date(2024, 3, 20), root).collect()
    second = jobs.overdue_alert_stream(spark, sf_small, dt.date(2024, 4, 10), root).collect()
    got = [tuple(r)[:6] for r in second]
    assert len(got) == len(set(got))
    assert {tuple(r)[:6] for r in first} < set(got)
    assert all(r.days_overdue_when_raised >= r.milestone for r in second)
