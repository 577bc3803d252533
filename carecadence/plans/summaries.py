"""Dashboard summaries per day and facility.

All are grouped counts; Spark computes each as a partial aggregate on the map side and a
final one after the shuffle, so a facility with a large share of patients costs no more
than any other.  Facilities without a partner form groups of their own.  They match in the
counts of missed appointments, but have no figure where a report compares them with visits or
with reasons: nobody is accountable for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators.clinical import GEO
from carecadence.operators.relational import count_labels, day_between, live, null_safe_join
from carecadence.plans.cohorts import (
    appointments_due,
    missed_appointment_counts,
    missed_patients,
    visits,
)
from carecadence.plans.context import Run
from carecadence.plans.overdue import prune_unsynced_history

AGE_BANDS = [
    ("ages_0_to_4", "0_to_4"),
    ("ages_5_to_9", "5_to_9"),
    ("ages_10_to_14", "10_to_14"),
    ("ages_15_to_19", "15_to_19"),
    ("ages_20_and_above", "20_and_above"),
]
GENDERS = [("male", "M"), ("female", "F")]
BUCKET_COLUMNS = [
    ("overdue_14_days", "overdue_14_days"),
    ("overdue_less_than_14_days", "overdue_less_than_14_days"),
    ("overdue_15_to_27_days", "overdue_15_to_27_days"),
    ("overdue_28_days", "overdue_28_days"),
    ("overdue_29_to_59_days", "overdue_29_to_59_days"),
    ("overdue_60_days", "overdue_60_days"),
    ("overdue_over_60_days", "overdue_Over_60_days"),
]
INCOMPLETE = "incomplete visit"
TRANSFERRED = "transferred out"
DIED = "patient died"


def attendance_summary(run: Run) -> DataFrame:
    """Due, done and missed appointments per due day and facility, with surplus visits.

    Facilities without a partner count no visits, so they have no surplus either.
    """

    def build() -> DataFrame:
        due = appointments_due(run).groupBy(
            F.col("appointment_date"), *GEO
        ).agg(F.count(F.lit(1)).alias("due"))
        seen = visits(run).groupBy(F.col("visit_date").alias("appointment_date"), *GEO).agg(
            F.count(F.lit(1)).alias("v")
        )
        missed = missed_appointment_counts(run).select(
            F.col("recent_appointment").alias("appointment_date"),
            *GEO,
            F.col("missed_appointments").alias("m"),
        )
        keys = ["appointment_date", *GEO]
        j = null_safe_join(due.join(seen, keys, "left"), missed, keys)
        m0 = F.coalesce(F.col("m"), F.lit(0))
        v0 = F.coalesce(F.col("v"), F.lit(0))
        surplus = F.when(F.col("m").isNull(), F.lit(0)).otherwise(
            F.greatest(F.lit(0), v0 - (F.col("due") - F.col("m")))
        )
        return j.select(
            *keys,
            F.col("due").alias("appointments_due"),
            (F.col("due") - m0).alias("appointments_done"),
            m0.alias("missed_appointments"),
            surplus.cast("bigint").alias("visits_with_no_appt_in_q"),
        )

    return run._memo("attendance_summary", build)


def _reason_counts(run: Run) -> DataFrame:
    """Reason events of missed patients, pre-counted per (patient, event day, reason).

    Events are reduced to counts per patient, day and reason before they meet the missed
    list, so the join carries at most a few rows per patient and day however many repeated
    rows the sources hold; the multiset is restored from the count where rows are needed.
    """

    def build() -> DataFrame:
        c = run.codes
        enc = live(run.src.encounters).filter(
            F.col("encounter_type_id").isin(c.incomplete, *c.transfers)
            # Only events after a missed day of the quarter count.
            & day_between("visit_date", run.period.quarter_start + dt.timedelta(days=1), None)
        )
        enc_events = enc.groupBy(
            "person_id",
            F.col("visit_date").cast("date").alias("date_of_incident"),
            F.when(F.col("encounter_type_id") == c.incomplete, F.lit(INCOMPLETE))
            .otherwise(F.lit(TRANSFERRED))
            .alias("classification"),
        ).agg(F.count(F.lit(1)).alias("n"))
        horizon = F.lit(run.period.quarter_minus(c.death_lookback_days)).cast("timestamp_ntz")
        deaths = (
            live(run.src.outcomes)
            .filter(F.col("concept_id").isin(*c.deaths) & (F.col("start_date") > horizon))
            .groupBy(
                "person_id",
                F.col("start_date").cast("date").alias("date_of_incident"),
                F.lit(DIED).alias("classification"),
            )
            .agg(F.count(F.lit(1)).alias("n"))
        )
        missed = missed_patients(run).select(*GEO, "person_id", "recent_appointment")
        # Deaths count before the missed day, the others after it.  One join finds both.
        died = F.col("classification") == DIED
        return missed.join(enc_events.unionByName(deaths), "person_id", "inner").filter(
            (died & (F.col("date_of_incident") < F.col("recent_appointment")))
            | (~died & (F.col("date_of_incident") > F.col("recent_appointment")))
        )

    return run._memo("reason_counts", build)


def missed_reason_events(run: Run) -> DataFrame:
    """Incomplete visits, transfers out and deaths of missed patients, one row per event."""
    return _reason_counts(run).select(
        *GEO,
        "person_id",
        F.col("recent_appointment").alias("missed_appointment_date"),
        "date_of_incident",
        "classification",
        F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("__copy"),
    ).drop("__copy")


def missed_reason_summary(run: Run) -> DataFrame:
    """Reason counts per incident day and facility, with the unexplained remainder.

    The remainder is NULL on days without missed appointments, and without a partner.
    """

    def build() -> DataFrame:
        counts = _reason_counts(run).groupBy("date_of_incident", *GEO).agg(
            F.sum(F.when(F.col("classification") == INCOMPLETE, F.col("n")).otherwise(0)).alias("incomplete_visits"),
            F.sum(F.when(F.col("classification") == TRANSFERRED, F.col("n")).otherwise(0)).alias("transferred_out"),
            F.sum(F.when(F.col("classification") == DIED, F.col("n")).otherwise(0)).alias("deceased"),
        )
        missed = missed_appointment_counts(run).select(
            F.col("recent_appointment").alias("date_of_incident"),
            *GEO,
            F.col("missed_appointments").alias("m"),
        )
        keys = ["date_of_incident", *GEO]
        j = counts.join(missed, keys, "left")
        unknown = F.col("m") - F.col("incomplete_visits") - F.col("transferred_out") - F.col("deceased")
        return j.select(
            *keys,
            F.col("incomplete_visits").cast("bigint").alias("incomplete_visits"),
            F.col("transferred_out").cast("bigint").alias("transferred_out"),
            F.col("deceased").cast("bigint").alias("deceased"),
            unknown.cast("bigint").alias("missed_for_unknown_reason"),
        )

    return run._memo("missed_reason_summary", build)


def overdue_bucket_summary(run: Run, days: int | None = None) -> DataFrame:
    """Published history rows per report date and facility, by overdue bucket."""
    return count_labels(
        prune_unsynced_history(run, days),
        ["report_date", "district", "facility_name", "partner"],
        "overdue_kpi",
        BUCKET_COLUMNS,
    )


def appointment_demographics(run: Run) -> DataFrame:
    """Due-list rows per due day and facility by age band and gender."""
    return _demographic_counts(appointments_due(run), "appointment_date")


def visit_demographics(run: Run) -> DataFrame:
    """Visit-list rows of patients who were due, per visit day and facility."""
    due_people = appointments_due(run).select("person_id")
    return _demographic_counts(
        visits(run).join(due_people, "person_id", "left_semi"), "visit_date"
    )


def _demographic_counts(df: DataFrame, day: str) -> DataFrame:
    aggs = [F.count_if(F.col("age_bracket") == b).alias(n) for n, b in AGE_BANDS]
    aggs += [F.count_if(F.col("gender") == g).alias(n) for n, g in GENDERS]
    return df.groupBy(day, *GEO).agg(*aggs)


def dashboard_order(df: DataFrame) -> DataFrame:
    """Facility name ascending with NULLs last, then day, district and partner."""
    return df.orderBy(
        F.asc_nulls_last("facility_name"),
        F.asc_nulls_last("appointment_date"),
        F.asc_nulls_last("district"),
        F.asc_nulls_last("prime_partner"),
    )
