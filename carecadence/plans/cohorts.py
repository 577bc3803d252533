"""Quarter-to-date cohorts: the due list, the visit list, unscheduled and missed patients.

Every function takes a ``Run`` and returns a lazy DataFrame.  Results are memoised on the
run, so reports that share a cohort share one plan; the refresh pins written tables in
their place.  Patient-keyed steps aggregate before they join, so a patient with a huge
number of rows (a training record, say) reaches each shuffle as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators.clinical import GEO, attach_site, demographics
from carecadence.operators.relational import asof_max, date_spine, flag_exists, union_distinct
from carecadence.plans.context import Run

VISIT_COLUMNS = [
    *GEO,
    "visit_date",
    "person_id",
    "gender",
    "patient_age",
    "age_bracket",
    "appt_scheduled",
    "period_of_visit",
]
HAD_APPOINTMENT = "had appointment in quarter"
NO_APPOINTMENT = "had no appointment within quarter"
IN_QUARTER = "visit occurred within the quarter"
BEFORE_QUARTER = "visit before appointment and quarter"


def report_calendar(run: Run) -> DataFrame:
    """The report dates of the run, newest first: [max(Q, T - days), Y]."""
    p = run.period
    first = max(p.quarter_start, p.days_before(run.codes.history_days))
    return date_spine(run.spark, first, p.yesterday, "selected_date").orderBy(F.desc("selected_date"))


def appointments_due(run: Run) -> DataFrame:
    """Bookings due in [Q, Y] of located patients at synced facilities with a live person
    row: one row per (person_id, due day), with demographics and the latest booking day."""

    def build() -> DataFrame:
        p = run.period
        due = attach_site(run.bookings_due(p.quarter_start, p.yesterday), run.synced_dim())
        per_day = due.groupBy("person_id", "due_on", *GEO).agg(
            F.max("booked_on").alias("visit_date")
        )
        people = demographics(run.src, p.as_of, "NA").filter(F.col("voided") == 0).drop("voided")
        return per_day.join(people, "person_id", "inner").select(
            *GEO,
            F.col("due_on").alias("appointment_date"),
            "person_id",
            "gender",
            "patient_age",
            "age_bracket",
            "visit_date",
        )

    return run._memo("appointments_due", build)


def _with_visit_demographics(df: DataFrame, run: Run) -> DataFrame:
    """Demographics for visit rows: 'NP' for other genders if a people row exists (voided
    or not), else NA, 0, unknown."""
    people = demographics(run.src, run.period.as_of, "NP").drop("voided")
    return df.join(people, "person_id", "left").select(
        *df.columns,
        F.coalesce("gender", F.lit("NA")).alias("gender"),
        F.coalesce("patient_age", F.lit(0)).alias("patient_age"),
        F.coalesce("age_bracket", F.lit("unknown")).alias("age_bracket"),
    )


def _booked_in_quarter(run: Run) -> DataFrame:
    """Booking rows whose raw due time lies in [Q 00:00, QE 00:00]."""
    p = run.period
    rows = run.bookings_due(p.quarter_start, p.quarter_end)
    return rows.filter(
        (F.col("due_on") < F.lit(p.quarter_end))
        | (F.col("due_at") == F.lit(p.quarter_end).cast("timestamp_ntz"))
    )


def visits_in_quarter(run: Run) -> DataFrame:
    """Attendances in [Q, Y] at synced facilities, flagged by an appointment this quarter."""

    def build() -> DataFrame:
        p = run.period
        att = attach_site(run.attendance_days(p.quarter_start, p.yesterday), run.synced_dim())
        flagged = flag_exists(att, _booked_in_quarter(run), "person_id", "__booked").select(
            *GEO,
            F.col("visit_day").alias("visit_date"),
            "person_id",
            F.when(F.col("__booked"), F.lit(HAD_APPOINTMENT))
            .otherwise(F.lit(NO_APPOINTMENT))
            .alias("appt_scheduled"),
            F.lit(IN_QUARTER).alias("period_of_visit"),
        )
        return _with_visit_demographics(flagged, run).select(VISIT_COLUMNS)

    return run._memo("visits_in_quarter", build)


def early_visits(run: Run) -> DataFrame:
    """Attendances in [Q - 31, Q] after the booking of an appointment due in [Q, Y], by
    patients who have not attended in [Q, Y]."""

    def build() -> DataFrame:
        p = run.period
        first_booked = (
            run.bookings_due(p.quarter_start, p.yesterday)
            .groupBy("person_id")
            .agg(F.min("booked_on").alias("__first_booked"))
        )
        seen = run.attendance_days(p.quarter_start, p.yesterday).select("person_id")
        early = attach_site(
            run.attendance_days(p.quarter_minus(run.codes.early_grace_days), p.quarter_start),
            run.synced_dim(),
        )
        rows = (
            early.join(first_booked, "person_id", "inner")
            .filter(F.col("visit_day") > F.col("__first_booked"))
            .join(seen, "person_id", "left_anti")
            .select(
                *GEO,
                F.col("visit_day").alias("visit_date"),
                "person_id",
                F.lit(HAD_APPOINTMENT).alias("appt_scheduled"),
                F.lit(BEFORE_QUARTER).alias("period_of_visit"),
            )
        )
        return _with_visit_demographics(rows, run).select(VISIT_COLUMNS)

    return run._memo("early_visits", build)


def visits(run: Run) -> DataFrame:
    """The visit list: in-quarter attendances plus qualifying early visits."""
    return run._memo(
        "visits", lambda: visits_in_quarter(run).unionByName(early_visits(run))
    )


def visitors(run: Run) -> DataFrame:
    """The patients of the visit list, once each: (person_id).

    Each part of the list is reduced to its patients on its own, so that Spark leaves out the
    joins that only add columns.  They are written once, which keeps the joins of the visit list
    out of the tasks that read it.
    """

    def build() -> DataFrame:
        parts = [visits(run)] if "visits" in run._cache else [visits_in_quarter(run), early_visits(run)]
        patients = union_distinct([part.select("person_id").distinct() for part in parts])
        return run._checkpoint(patients, "visitors")

    return run._memo("visitors", build)


def reporting_facilities(run: Run) -> DataFrame:
    return appointments_due(run).select("facility_name").distinct()


def missed_patients(run: Run) -> DataFrame:
    """Patients of the due list with no row in the visit list, with their first due day."""

    def build() -> DataFrame:
        seen = run.src.spread(visitors(run), "encounters", "person_id")
        return (
            appointments_due(run)
            .join(seen, "person_id", "left_anti")
            .groupBy(*GEO, "person_id")
            .agg(
                F.min("appointment_date").alias("recent_appointment"),
                F.max("visit_date").alias("visit_date"),
            )
        )

    return run._memo("missed_patients", build)


def unscheduled_visits(run: Run) -> DataFrame:
    """Visits by patients with nothing due, with the appointment before and those booked
    on the visit day.

    *Before* is the largest due day among all bookings made strictly before the visit day.
    It is found with an as-of join, not by pairing every visit with every earlier booking.
    """

    def build() -> DataFrame:
        sentinel = F.lit(run.codes.sentinel_date)
        v = visits(run).join(
            appointments_due(run).select("person_id"), "person_id", "left_anti"
        ).select(*GEO, "person_id", "visit_date")
        patients = v.select("person_id").distinct()
        booked = (
            run.booking_rows()
            .select("person_id", "booked_on", "due_on")
            .distinct()
            .join(patients, "person_id", "left_semi")
        )
        before = asof_max(
            v.withColumn("booked_on", F.col("visit_date")), booked, "person_id", "booked_on", "due_on", "__before"
        )
        same_day = (
            booked.select(
                "person_id",
                F.col("booked_on").alias("visit_date"),
                F.coalesce("due_on", sentinel).alias("__after"),
            )
            .distinct()
            .withColumn("__booked", F.lit(True))
        )
        return (
            before.join(same_day, ["person_id", "visit_date"], "left")
            .select(
                *GEO,
                "person_id",
                "visit_date",
                F.coalesce("__before", sentinel).alias("appointment_before_visit"),
                F.when(F.col("__booked"), F.col("__after")).alias("appointment_after_visit"),
            )
        )

    return run._memo("unscheduled_visits", build)


def unscheduled_visit_counts(run: Run) -> DataFrame:
    return (
        unscheduled_visits(run)
        .groupBy("visit_date", *GEO)
        .agg(F.count(F.lit(1)).alias("total_vwa"))
    )


def missed_appointment_counts(run: Run) -> DataFrame:
    """Missed patients per first missed due day and facility."""
    return run._memo(
        "missed_appointment_counts",
        lambda: missed_patients(run)
        .groupBy("recent_appointment", *GEO)
        .agg(F.count(F.lit(1)).alias("missed_appointments")),
    )
