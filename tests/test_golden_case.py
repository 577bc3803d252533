"""A ten-patient case small enough to follow by hand.

All rows are made up for the test.  Run date 2024-03-20: the quarter starts 2024-01-01 and
the report date of the snapshot is 2024-03-19.  Site 1 (Alpha) pulled successfully on
2024-03-19, site 20 (Beta) did not.  Patient n has id n * 100000 + site and pseudonym IDn.
"""

from __future__ import annotations

import datetime as dt

import pytest

from carecadence.config import Period
from carecadence.plans import cohorts, overdue, summaries
from carecadence.plans.context import Run
from carecadence.sources.reader import Sources
from carecadence.sources.schemas import SOURCE_SCHEMAS

D = dt.date
AS_OF = D(2024, 3, 20)

# patient: (site, [(visit day, encounter type, [due days booked])], people voided)
PATIENTS = {
    1: (1, [(D(2023, 12, 1), 7, [D(2024, 3, 5)])], 0),
    2: (1, [(D(2023, 12, 1), 7, [D(2024, 2, 21)])], 0),
    3: (1, [(D(2023, 12, 1), 7, [D(2024, 1, 20), D(2024, 3, 1)]),
            (D(2024, 3, 5), 78, []), (D(2024, 3, 5), 138, [])], 0),
    4: (1, [(D(2023, 12, 1), 7, [D(2024, 3, 5)]), (D(2024, 3, 10), 81, [])], 0),
    5: (1, [(D(2023, 11, 1), 7, [D(2024, 1, 10)]), (D(2023, 12, 15), 81, [])], 0),
    6: (1, [(D(2023, 12, 15), 81, [D(2024, 1, 19)])], 0),
    7: (1, [(D(2024, 1, 10), 81, [D(2024, 4, 10), D(2024, 5, 10)])], 0),
    8: (1, [(D(2023, 12, 20), 7, [D(2024, 3, 25)]), (D(2024, 2, 21), 81, [])], 0),
    9: (1, [(D(2023, 12, 1), 7, [D(2024, 3, 18)])], 1),
    10: (20, [(D(2023, 12, 1), 7, [D(2024, 3, 18)])], 0),
}


def _ts(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


@pytest.fixture(scope="module")
def run(spark):
    encounters, appointments, people, ids = [], [], [], []
    enc_id = appt_id = 0
    for n, (site, visits, voided) in PATIENTS.items():
        pid = n * 100000 + site
        people.append((pid, "0", D(1990, 1, 1), voided))
        ids.append((pid, f"ID{n}", 0))
        for day, kind, dues in visits:
            enc_id += 1
            encounters.append((enc_id, pid, 1, kind, _ts(day), _ts(day), 0))
            for due in dues:
                appt_id += 1
                appointments.append((appt_id, enc_id, _ts(due), 5373, 0))
    frames = {
        "encounters": encounters,
        "appointments": appointments,
        "people": people,
        "de_identified_identifiers": ids,
        "outcomes": [(6 * 100000 + 1, 3348, _ts(D(2024, 1, 5)), 0)],
        "sites": [(1, "Alpha", 1, "P1"), (20, "Beta", 2, "P2")],
        "locations": [(1, "North"), (2, "South")],
        "prime_partners": [("P1", "Partner One"), ("P2", "Partner Two")],
        "sync_sites": [(1, "sync-alpha-01"), (20, "sync-beta-20")],
        "sync_logs": [
            (1, "sync-alpha-01", dt.datetime(2024, 3, 19, 2, 0), "pull done exit 0"),
            (2, "sync-beta-20", dt.datetime(2024, 3, 19, 2, 0), "pull failed exit 1"),
        ],
    }
    src = Sources(
        spark,
        None,
        {k: spark.createDataFrame(v, SOURCE_SCHEMAS[k]) for k, v in frames.items()},
    )
    return Run(src, Period.of(AS_OF))


def test_cohort_sizes(run):
    assert cohorts.appointments_due(run).count() == 7
    assert cohorts.visits(run).count() == 4
    assert overdue.overdue_history(run).count() == 112
    assert overdue.prune_unsynced_history(run).count() == 110
    assert summaries.overdue_bucket_summary(run).count() == 30
    assert summaries.visit_demographics(run).count() == 2


def test_missed_counts(run):
    got = {(r.recent_appointment, r.missed_appointments) for r in cohorts.missed_appointment_counts(run).collect()}
    assert got == {(D(2024, 1, 19), 1), (D(2024, 1, 20), 1), (D(2024, 2, 21), 1), (D(2024, 3, 5), 1)}


def test_unscheduled_visits(run):
    got = {
        (r.person_id // 100000, r.visit_date, r.appointment_before_visit, r.appointment_after_visit)
        for r in cohorts.unscheduled_visits(run).collect()
    }
    assert got == {
        (7, D(2024, 1, 10), D(1900, 12, 31), D(2024, 4, 10)),
        (7, D(2024, 1, 10), D(1900, 12, 31), D(2024, 5, 10)),
        (8, D(2024, 2, 21), D(2024, 3, 25), None),
    }


def test_snapshot_labels_keep_gaps(run):
    got = {
        (r.de_identified_identifier, r.number_of_days_overdue, r.overdue_kpi)
        for r in overdue.overdue_snapshot(run).collect()
    }
    assert got == {
        ("ID1", 14, "overdue_14_days"),
        ("ID2", 27, ""),
        ("ID3", 59, ""),
        ("ID6", 60, "overdue_60_days"),
    }


def test_history_per_patient(run):
    rows = overdue.overdue_history(run).collect()
    per = {}
    for r in rows:
        per[r.de_identified_identifier] = per.get(r.de_identified_identifier, 0) + 1
    assert per == {"ID1": 15, "ID2": 28, "ID3": 30, "ID4": 5, "ID6": 30, "ID9": 2, "ID10": 2}
    labels = {r.overdue_kpi for r in rows if r.number_of_days_overdue in (27, 59)}
    assert labels == {"overdue_15_to_27_days", "overdue_29_to_59_days"}


def test_attendance_summary(run):
    got = {
        (r.appointment_date, r.appointments_due, r.appointments_done, r.missed_appointments, r.visits_with_no_appt_in_q)
        for r in summaries.attendance_summary(run).collect()
    }
    assert got == {
        (D(2024, 1, 10), 1, 1, 0, 0),
        (D(2024, 1, 19), 1, 0, 1, 0),
        (D(2024, 1, 20), 1, 0, 1, 0),
        (D(2024, 2, 21), 1, 0, 1, 1),
        (D(2024, 3, 1), 1, 1, 0, 0),
        (D(2024, 3, 5), 2, 1, 1, 0),
    }


def test_reason_summary(run):
    got = {
        (r.date_of_incident, r.incomplete_visits, r.transferred_out, r.deceased, r.missed_for_unknown_reason)
        for r in summaries.missed_reason_summary(run).collect()
    }
    assert got == {(D(2024, 1, 5), 0, 0, 1, None), (D(2024, 3, 5), 1, 1, 0, -1)}


def test_first_day_of_quarter_is_empty(run):
    first = run.at(D(2024, 4, 1))
    assert cohorts.appointments_due(first).count() == 0
    assert overdue.overdue_history(first).count() == 0
    assert cohorts.report_calendar(first).count() == 0
