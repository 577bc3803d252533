"""Hand-made patient histories for the status, retention, tracing and forecast reports.

All rows are made up for the test.  Patient n has id n * 100000 + 1, at the one facility.
"""

from __future__ import annotations

import datetime as dt

import pytest

from carecadence.config import Period
from carecadence.plans import cohorts, retention, summaries, tracing
from carecadence.plans.context import Run
from carecadence.sources import reader
from carecadence.sources.reader import Sources
from carecadence.sources.schemas import SOURCE_SCHEMAS

D = dt.date


def at(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def patient(n: int) -> int:
    return n * 100_000 + 1


def make_run(spark, as_of, visits, deaths=(), identifiers=(), partner="P"):
    """``visits``: (patient, day, encounter type, due day or None)."""
    frames = {name: [] for name in SOURCE_SCHEMAS}
    for i, (n, day, kind, due) in enumerate(visits):
        frames["encounters"].append((i, patient(n), 1, kind, at(day), at(day), 0))
        if due:
            frames["appointments"].append((i, i, at(due), 5373, 0))
    frames["outcomes"] = [(patient(n), 3348, at(day), 0) for n, day in deaths]
    frames["people"] = [(patient(n), "0", D(1990, 1, 1), 0) for n in {v[0] for v in visits}]
    frames["de_identified_identifiers"] = [(patient(n), name, 0) for n, name in identifiers]
    frames |= {"sites": [(1, "Alpha", 1, "P1")], "locations": [(1, "North")], "prime_partners": [("P1", partner)]}
    frames["sync_sites"] = [(1, "alpha")]
    frames["sync_logs"] = [(1, "alpha", at(as_of - dt.timedelta(days=1)), "exit 0")]
    src = Sources(spark, None, {k: spark.createDataFrame(v, SOURCE_SCHEMAS[k]) for k, v in frames.items()})
    return Run(src, Period.of(as_of))


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Every table counts as large, and joins shuffle.  Gives the number of shuffle partitions."""
    monkeypatch.setattr(reader, "LARGE_TABLE_ROWS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_missed_patients_of_large_tables_are_spread(spark, large_tables):
    visits = [(n, D(2023, 11, 10), 81, D(2024, 2, 10)) for n in range(1, 40)]
    visits += [(1, D(2024, 2, 12), 78, None), (4, D(2024, 2, 10), 81, None)]
    run = make_run(spark, D(2024, 2, 20), visits, deaths=[(2, D(2024, 2, 1)), (3, D(2024, 2, 11))])
    assert run.booking_rows().rdd.getNumPartitions() == large_tables
    assert cohorts.missed_patients(run).rdd.getNumPartitions() == large_tables
    assert cohorts.missed_patients(run).count() == 38
    events = summaries.missed_reason_events(run).select("person_id", "classification").collect()
    assert sorted(map(tuple, events)) == [(patient(1), "incomplete visit"), (patient(2), "patient died")]


def test_attendance_history_of_large_tables_is_spread(spark, large_tables):
    visits = [(n, D(2024, 1, day), 81, None) for n in range(1, 40) for day in (10, 10, 11)]
    run = make_run(spark, D(2024, 7, 1), visits)
    seen = run.attendance_days(None, run.period.yesterday)
    assert seen.rdd.getNumPartitions() == large_tables
    assert seen.count() == 2 * 39


def test_partitions_of_histories_grow_with_the_table(spark, large_tables, monkeypatch):
    monkeypatch.setattr(reader, "HISTORY_PARTITION_ROWS", 5)
    visits = [(n, D(2024, 1, 10), 81, D(2024, 2, 10)) for n in range(1, 5 * large_tables + 6)]
    run = make_run(spark, D(2024, 7, 1), visits)
    for rows in (run.attendance_days(None, run.period.yesterday), run.booking_rows(), retention.care_episodes(run)):
        assert rows.rdd.getNumPartitions() == large_tables + 1
        assert rows.count() == len(visits)


def test_histories_of_large_tables_are_spread(spark, large_tables):
    visits = [(n, D(2024, 1, 10), 81, D(2024, 2, 10)) for n in range(1, 40)]
    episodes = retention.care_episodes(make_run(spark, D(2024, 7, 1), visits))
    assert episodes.rdd.getNumPartitions() == large_tables
    assert episodes.count() == 39


def test_retention_of_large_tables_is_spread(spark, large_tables, capsys):
    visits = [(n, D(2024, 1, 10), 81, D(2024, 2, 10)) for n in range(1, 40)]
    cohorts_of = retention.retention_cohorts(make_run(spark, D(2024, 7, 1), visits))
    cohorts_of.explain()
    histories = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(person_id" in line and "REPARTITION_BY_NUM" in line]
    assert histories
    assert [r.started for r in cohorts_of.collect()] == [39]


def test_treatment_balance(spark):
    visits = [
        (1, D(2024, 1, 31), 81, D(2024, 6, 30)),  # in care at every quarter end
        (2, D(2024, 1, 10), 81, D(2024, 3, 3)),  # 28 days overdue on 31 March: still in care, then lost
        (3, D(2024, 1, 10), 81, D(2024, 3, 2)),  # 29 days overdue on 31 March: lost, back in May
        (3, D(2024, 5, 20), 81, D(2024, 7, 1)),
        (4, D(2024, 2, 1), 81, D(2024, 8, 1)),  # transferred in April
        (4, D(2024, 4, 2), 138, None),
        (5, D(2024, 2, 1), 81, D(2024, 8, 1)),  # transferred and dead: dead
        (5, D(2024, 4, 2), 92, None),
        (6, D(2024, 3, 31), 81, None),  # a death before the last visit is an error in the records
    ]
    run = make_run(spark, D(2024, 7, 1), visits, deaths=[(5, D(2024, 6, 30)), (6, D(2024, 3, 30))])
    rows = {r.quarter_start: tuple(r)[4:] for r in retention.treatment_cohort_flow(run).collect()}
    # opening, started, returned, lost, transferred_out, died, closing
    assert rows == {D(2024, 1, 1): (0, 5, 0, 0, 0, 0, 5), D(2024, 4, 1): (5, 0, 1, 2, 1, 1, 2)}


def test_treatment_balance_works_histories_out_once(spark):
    run = make_run(spark, D(2024, 7, 5), [(1, D(2024, 2, 1), 81, D(2024, 8, 1)), (1, D(2024, 4, 5), 81, None)])
    # Beta has no visit in a finished quarter, and its rows come twice. One visit has no patient.
    late = [(50, 7 * 100_000 + 2, 1, 81, at(D(2024, 7, 4)), None, 0)] * 2 + [(51, None, 1, 81, at(D(2023, 1, 1)), None, 0)]
    encounters = run.src.encounters.union(spark.createDataFrame(late, SOURCE_SCHEMAS["encounters"]))
    sites = spark.createDataFrame([(1, "Alpha", 1, "P1")] + [(2, "Beta", 1, "P1")] * 2, SOURCE_SCHEMAS["sites"])
    flow = retention.treatment_cohort_flow(Run(run.src.replace(encounters=encounters, sites=sites), run.period))
    assert {(r.facility_name, r.quarter_start): tuple(r)[4:] for r in flow.collect()} == {
        ("Alpha", D(2024, 1, 1)): (0, 1, 0, 0, 0, 0, 1),
        ("Alpha", D(2024, 4, 1)): (1, 0, 0, 1, 0, 0, 0),
        ("Beta", D(2024, 1, 1)): (0,) * 7,
        ("Beta", D(2024, 4, 1)): (0,) * 7,
    }
    assert flow.count() == 4
    # The result is worked out from the written counts, without the patients' histories.
    assert "Window" not in flow._jdf.queryExecution().optimizedPlan().toString()


def test_treatment_balance_without_visits(spark):
    assert retention.treatment_cohort_flow(make_run(spark, D(2024, 7, 1), [])).collect() == []


def test_retention_at_month_ends(spark):
    visits = [
        (1, D(2023, 11, 30), 81, D(2024, 2, 1)),  # three months on is 29 February: 28 days overdue
        (2, D(2023, 11, 30), 81, D(2024, 1, 31)),  # 29 days overdue
        (3, D(2023, 11, 1), 81, D(2023, 11, 2)),  # lost and back by then
        (3, D(2024, 1, 31), 81, None),
        (4, D(2023, 12, 1), 81, None),  # its month isn't over: 31 December comes to 31 March
    ]
    run = make_run(spark, D(2024, 3, 31), visits)
    (row,) = retention.retention_cohorts(run).collect()
    assert tuple(row)[2:] == (D(2023, 11, 1), 3, 3, 2, 1, 0, 0, pytest.approx(2 / 3))


def test_return_after_missing(spark):
    visits = [(n, D(2024, 1, 1), 7, D(2024, 2, 1)) for n in range(1, 5)]
    visits += [(1, D(2024, 2, 3), 81, None), (2, D(2024, 2, 3), 81, None), (3, D(2024, 2, 6), 81, None)]
    run = make_run(spark, D(2024, 2, 5), visits)
    assert [tuple(r)[2:] for r in retention.return_after_missing(run).collect()] == [(2, 4, 2, 0.5)]
    run = make_run(spark, D(2024, 3, 1), visits)
    assert [tuple(r)[2:] for r in retention.return_after_missing(run).orderBy("days_since_due").collect()] == [(2, 4, 2, 0.5), (5, 2, 1, 0.25)]


def test_worklist_finds_visits_under_other_ids(spark):
    due = (D(2024, 1, 5), 7, D(2024, 2, 1))
    visits = [(n, *due) for n in (1, 2, 3, 4, 5)]
    # Thousands of ids share one pseudonym; two of them attended on the latest day.
    linked = [(n, "SHARED") for n in [1, *range(100, 3000)]]
    visits += [(2000, D(2023, 12, 10), 81, None), (700, D(2023, 12, 20), 81, None), (600, D(2023, 12, 20), 81, None)]
    visits += [(900, D(2024, 1, 20), 81, None), (800, D(2024, 1, 20), 81, None), (4, D(2024, 2, 2), 138, None)]
    # Patient 5 attended only under an id that is linked in two steps, and before the booking.
    linked += [(5, "X"), (50, "X"), (50, "Y"), (51, "Y")]
    visits += [(51, D(2024, 1, 5), 81, None)]
    run = make_run(spark, D(2024, 2, 11), visits, deaths=[(2, D(2024, 1, 5)), (3, D(2024, 1, 4))], identifiers=linked)
    rows = {r.person_id // 100_000: (r.days_overdue, r.status, r.evidence_day, r.seen_as, r.seen_facility) for r in tracing.tracing_worklist(run).collect()}
    assert rows == {
        1: (9, "seen under another id", D(2024, 1, 20), patient(800), "Alpha"),
        2: (9, "died", D(2024, 1, 5), None, None),
        3: (9, "to trace", None, None, None),
        4: (9, "transferred out", D(2024, 2, 2), None, None),
        5: (9, "to trace", None, None, None),
    }


def test_facility_without_partner_has_no_surplus_or_remainder(spark):
    visits = [(1, D(2023, 12, 1), 7, D(2024, 2, 1)), (2, D(2024, 2, 1), 81, None), (1, D(2024, 2, 5), 78, None)]
    visits += [(3, D(2023, 12, 1), 7, D(2024, 2, 5))]
    for partner, surplus, remainder in (("P", 1, 0), (None, 0, None)):
        run = make_run(spark, D(2024, 2, 11), visits, partner=partner)
        first = summaries.attendance_summary(run).filter("appointment_date = '2024-02-01'").first()
        assert (first.missed_appointments, first.visits_with_no_appt_in_q) == (1, surplus)
        assert summaries.missed_reason_summary(run).first().missed_for_unknown_reason == remainder
