"""Overdue lists: yesterday's snapshot, any past report date, and the daily history.

The history asks, for each report date R of the last ``days`` days, which located patients
(1) have a booking due in [Q, R], (2) have not attended in [Q, R], and (3) have no early
visit in [Q - 31, Q] after the booking of an appointment due in [Q, R].  Each condition
switches only once as R grows, so each patient is overdue on one unbroken run of dates:

    first_due    earliest due day on or after Q
    first_visit  earliest attendance on or after Q
    early_clear  earliest due day >= Q among bookings made before the patient's last early visit
    listed on    [first_due, least(first_visit, early_clear, last R + 1) - 1]

So the whole history costs a few per-patient aggregates, whatever its depth; rows multiply
only in the final explode of each patient's interval into report dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.expressions import overdue_bucket
from carecadence.operators.clinical import GEO, attach_site, keep_synced
from carecadence.operators.relational import asof_min, live, union_distinct
from carecadence.plans.cohorts import missed_patients
from carecadence.plans.context import Run

LIST_COLUMNS = [
    "report_date",
    "de_identified_identifier",
    "number_of_days_overdue",
    "overdue_kpi",
    "facility_name",
    "district",
    "partner",
    "date_appointment_missed",
]


def live_identifiers(run: Run) -> DataFrame:
    """Distinct (person_id, identifier) of live pseudonyms, identifiers as stored."""
    return (
        live(run.src.de_identified_identifiers)
        .select("person_id", F.col("identifier").alias("de_identified_identifier"))
        .distinct()
    )


def overdue_snapshot(run: Run) -> DataFrame:
    """Yesterday's pseudonymous overdue list, from the missed patients of the run."""

    def build() -> DataFrame:
        y = F.lit(run.period.yesterday)
        days = F.datediff(y, F.col("recent_appointment"))
        return (
            missed_patients(run)
            .join(live_identifiers(run), "person_id", "inner")
            .select(
                y.alias("report_date"),
                "de_identified_identifier",
                days.alias("number_of_days_overdue"),
                overdue_bucket(days, gaps=True).alias("overdue_kpi"),
                "facility_name",
                "district",
                F.col("prime_partner").alias("partner"),
                F.col("recent_appointment").alias("date_appointment_missed"),
            )
            .distinct()
        )

    return run._memo("overdue_snapshot", build)


def overdue_intervals_between(run: Run, first_r: dt.date, last_r: dt.date) -> DataFrame:
    """Per located patient, the run of report dates in [first_r, last_r] on which they were
    overdue: person_id, geo, missed_date, first_overdue_date, last_overdue_date.

    Q always comes from the run date; report dates before Q list nobody.
    """
    p = run.period
    q = p.quarter_start
    lo = max(first_r, q)
    if last_r < lo:
        schema = (
            "person_id BIGINT, district STRING, facility_name STRING, prime_partner STRING, "
            "missed_date DATE, first_overdue_date DATE, last_overdue_date DATE"
        )
        return run.spark.createDataFrame([], schema)

    # One row per patient and booking day keeps a patient with very many bookings small.
    due = (
        run.bookings_due(q, last_r)
        .groupBy("person_id", "booked_on")
        .agg(F.min("due_on").alias("due_on"))
    )
    first_due = due.groupBy("person_id").agg(F.min("due_on").alias("first_due"))
    first_visit = (
        run.attendance_days(q, last_r)
        .groupBy("person_id")
        .agg(F.min("visit_day").alias("first_visit"))
    )
    last_early = (
        run.attendance_days(p.quarter_minus(run.codes.early_grace_days), q)
        .groupBy("person_id")
        .agg(F.max("visit_day").alias("last_early"))
    )
    early_clear = (
        due.join(last_early, "person_id", "inner")
        .filter(F.col("booked_on") < F.col("last_early"))
        .groupBy("person_id")
        .agg(F.min("due_on").alias("early_clear"))
    )
    end_exclusive = F.least(
        F.col("first_visit"), F.col("early_clear"), F.lit(last_r + dt.timedelta(days=1))
    )
    intervals = (
        first_due.join(first_visit, "person_id", "left")
        .join(early_clear, "person_id", "left")
        .select(
            "person_id",
            F.col("first_due").alias("missed_date"),
            F.greatest(F.col("first_due"), F.lit(lo)).alias("first_overdue_date"),
            F.date_sub(end_exclusive, 1).alias("last_overdue_date"),
        )
        .filter(F.col("first_overdue_date") <= F.col("last_overdue_date"))
    )
    return attach_site(intervals, run.site_dim()).select(
        "person_id", *GEO, "missed_date", "first_overdue_date", "last_overdue_date"
    )


def _explode_listing(run: Run, intervals: DataFrame) -> DataFrame:
    """One row per report date of each interval and live identifier of the patient.

    Patients who share an identifier, facility and missed date are merged first: their
    intervals begin on the same day, so the latest end covers them all and the exploded rows
    need no further shuffle.
    """
    merged = (
        intervals.join(live_identifiers(run), "person_id", "inner")
        .groupBy(
            "de_identified_identifier",
            "facility_name",
            "district",
            F.col("prime_partner").alias("partner"),
            F.col("missed_date").alias("date_appointment_missed"),
        )
        .agg(F.min("first_overdue_date").alias("__first"), F.max("last_overdue_date").alias("__last"))
    )
    listed = merged.withColumn("report_date", F.explode(F.sequence("__first", "__last")))
    days = F.datediff(F.col("report_date"), F.col("date_appointment_missed"))
    return listed.select(
        "report_date",
        "de_identified_identifier",
        days.alias("number_of_days_overdue"),
        overdue_bucket(days, gaps=False).alias("overdue_kpi"),
        "facility_name",
        "district",
        "partner",
        "date_appointment_missed",
    )


def overdue_spells(visits: DataFrame, bookings: DataFrame, grace_days: int) -> DataFrame:
    """When each patient was overdue for which appointment, in any quarter.

    An appointment is met by a visit after its booking, no earlier than the early-visit grace
    before its due day.  A later visit meets whatever an earlier one does, so a patient's last
    visit decides, and each visit opens at most one spell: with the earliest appointment that it
    doesn't meet.  It ends at the next visit.

    ``visits`` has person_id and visit_day, ``bookings`` person_id, booked_on and due_on.  Returns
    person_id, missed_date, overdue_from, and overdue_until (excluded; NULL while it goes on).
    """
    due = bookings.filter(F.col("due_on").isNotNull())
    never = due.select("person_id", F.lit(dt.date(1000, 1, 1)).alias("visit_day"))
    next_visit = F.lead("visit_day").over(Window.partitionBy("person_id").orderBy("visit_day"))
    visits = union_distinct([visits.select("person_id", "visit_day"), never]).withColumn("overdue_until", next_visit)
    # A visit meets every appointment but those whose first day to be met is still to come.
    first_met = F.greatest(F.date_add("booked_on", 1), F.date_sub("due_on", grace_days))
    due = due.select("person_id", first_met.alias("visit_day"), "due_on")
    return (
        asof_min(visits, due, "person_id", "visit_day", "due_on", "missed_date")
        .filter(F.col("missed_date").isNotNull() & (F.col("overdue_until").isNull() | (F.col("missed_date") < F.col("overdue_until"))))
        .select("person_id", "missed_date", F.greatest("visit_day", "missed_date").alias("overdue_from"), "overdue_until")
    )


def listed_in_spells(run: Run, spells: DataFrame, report_date: dt.date) -> DataFrame:
    """The overdue list of one report date, from :func:`overdue_spells`."""
    day = F.lit(report_date)
    listed = spells.filter((F.col("overdue_from") <= day) & (F.col("overdue_until").isNull() | (F.col("overdue_until") > day)))
    listed = listed.select("person_id", "missed_date", day.alias("first_overdue_date"), day.alias("last_overdue_date"))
    return _explode_listing(run, attach_site(listed, run.site_dim()))


def overdue_on_date(run: Run, report_date: dt.date) -> DataFrame:
    """The overdue list as it stood on one report date (no sync or people filter)."""
    return _explode_listing(run, overdue_intervals_between(run, report_date, report_date))


def overdue_history(run: Run, days: int | None = None) -> DataFrame:
    """The overdue lists of report dates T - 1 .. T - days, recomputed from the sources."""
    n = run.codes.history_days if days is None else days

    def build() -> DataFrame:
        p = run.period
        return _explode_listing(
            run, overdue_intervals_between(run, p.days_before(n), p.yesterday)
        )

    return run._memo(f"overdue_history_{n}", build)


def overdue_intervals(run: Run, days: int | None = None) -> DataFrame:
    """The compact history: one row per patient overdue on at least one report date."""
    n = run.codes.history_days if days is None else days
    p = run.period
    iv = overdue_intervals_between(run, p.days_before(n), p.yesterday)
    return iv.select(
        "person_id",
        "district",
        "facility_name",
        F.col("prime_partner").alias("partner"),
        "missed_date",
        "first_overdue_date",
        "last_overdue_date",
        (F.datediff("last_overdue_date", "first_overdue_date") + 1).alias("days_listed"),
    )


def prune_unsynced_history(run: Run, days: int | None = None) -> DataFrame:
    """The published history: rows of facilities whose pull succeeded yesterday."""
    n = run.codes.history_days if days is None else days
    return run._memo(
        f"published_history_{n}",
        # Unsynced facilities are dropped while a patient is one row, not one per report date.
        lambda: _explode_listing(
            run,
            keep_synced(
                overdue_intervals_between(run, run.period.days_before(n), run.period.yesterday), run.synced()
            ),
        ),
    )
