"""Levelled clinic days, published figures and the load forecast against plain recomputations."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecadence import jobs
from carecadence.plans import levelling, publication
from tests.conftest import bag, scratch_dir


def can_fit(counts: dict[int, int], days: int, peak: int) -> bool:
    """Whether some plan has this peak: each day takes those with the nearest due day."""
    left = dict(counts)
    for day in range(max(counts) + 1):
        room = peak
        for due in sorted(d for d in left if day >= d - days):
            used = min(room, left[due])
            left[due], room = left[due] - used, room - used
        if left.get(day):
            return False
    return True


def test_no_plan_has_a_lower_peak():
    pick = random.Random(4)
    for _ in range(300):
        days = pick.randint(0, 7)
        counts = {d: pick.choice([1, 2, 9, 30]) for d in pick.sample([*range(25), 900], pick.randint(1, 12))}
        plan = levelling.level(counts, days)
        load, numbers = Counter(), defaultdict(list)
        for due, new, first, n in plan:
            assert max(0, due - days) <= new <= due and n > 0
            load[new] += n
            numbers[due] += range(first, first + n)
        assert {due: sorted(found) for due, found in numbers.items()} == {due: list(range(n)) for due, n in counts.items()}
        peak = max(load.values())
        assert peak == levelling.lowest_peak(counts, days) and can_fit(counts, days, peak)
        assert peak == 1 or not can_fit(counts, days, peak - 1)
        assert peak < max(counts.values()) or all(due == new for due, new, _, _ in plan)


def test_every_coming_appointment_gets_a_day(spark, sf_small):
    t = dt.date(2024, 7, 1)
    rows = jobs.level_clinic_days(spark, sf_small, t).collect()
    booked = jobs.bookings(spark, sf_small).filter((F.col("booked_on") < F.lit(t)) & (F.col("due_on") >= F.lit(t)))
    located = jobs.located_patients(spark, sf_small).select("site_id", "facility_name", "person_id")
    assert bag(tuple(r)[:4] for r in rows) == bag(located.join(booked.select("person_id", "due_on").distinct(), "person_id").select("site_id", "facility_name", "person_id", "due_on").collect())
    assert all(max(t, r.due_on - dt.timedelta(7)) <= r.new_due_on <= r.due_on for r in rows)


def test_rounded_tables_add_up():
    pick = np.random.default_rng(3)
    for _ in range(300):
        counts = pick.integers(0, 12, pick.integers(1, 8, 2))
        rounded = publication.round_with_totals(counts)
        for axis in (None, 0, 1):
            true, shown = (np.atleast_1d(t.sum(axis=axis)) for t in (counts, rounded))
            assert (shown % 5 == 0).all() and (abs(shown - true) < 5).all() and (shown >= 0).all()
        assert (rounded % 5 == 0).all() and (abs(rounded - counts) < 5).all()


def test_published_figures(spark, sf_small):
    rows = jobs.public_attendance_figures(spark, sf_small, target=os.path.join(scratch_dir(), "reports")).collect()
    shown = {tuple(r)[:4]: r.patients for r in rows}
    seen = jobs.attendances(spark, sf_small).filter("visit_day < '2024-10-01'").join(jobs.located_patients(spark, sf_small), "person_id")
    people = jobs.patient_demographics(spark, sf_small, "2024-10-01").select("person_id", "age_bracket", "gender")
    seen = seen.join(people, "person_id", "left").na.fill({"age_bracket": "unknown", "gender": "NA"})
    true = Counter()
    for month, person, district, age, gender in seen.select(F.trunc("visit_day", "month"), "person_id", "district", "age_bracket", "gender").distinct().collect():
        for key in {(district, age, gender), (None, age, gender), (district, None, None), (None, None, None)}:
            true[month, *key] += 1
    assert len(rows) == len(shown) and set(shown) == set(true)
    assert all(n % 5 == 0 and abs(n - true[key]) < 5 for key, n in shown.items())
    for month in {key[0] for key in shown}:
        cells = {key[1:]: n for key, n in shown.items() if key[0] == month}
        overall = cells[None, None, None]
        assert overall == sum(n for (d, a, _), n in cells.items() if d and a) == sum(n for (d, a, _), n in cells.items() if d and not a)
        assert overall == sum(n for (d, a, _), n in cells.items() if not d and a)


@pytest.mark.parametrize("as_of", ["2024-07-01", "2024-03-15"])
def test_forecast_beats_repeating_last_month(spark, sf_mid, as_of):
    t = dt.date.fromisoformat(as_of)
    seen = jobs.attendances(spark, sf_mid).join(jobs.located_patients(spark, sf_mid), "person_id")
    actual = Counter((r.district, r.facility_name, r.prime_partner, r.visit_day) for r in seen.collect())
    rows = jobs.clinic_load_forecast(spark, sf_mid, t).collect()
    assert len(rows) == 28 * len({key[:3] for key in actual if key[3] < t})
    error = naive = 0.0
    for r in rows:
        key = (r.district, r.facility_name, r.prime_partner)
        assert r.expected_visits >= 0 and t <= r.day < t + dt.timedelta(28)
        error += (r.expected_visits - actual[*key, r.day]) ** 2
        naive += (actual[*key, r.day - dt.timedelta(28)] - actual[*key, r.day]) ** 2
    assert error <= 0.55 * naive
