"""The tracing worklist: every missed patient, with what the records already say became of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators.clinical import GEO, attach_site
from carecadence.plans.cohorts import missed_patients
from carecadence.plans.context import Run
from carecadence.plans.insights import patient_record_linkage
from carecadence.plans.retention import DIED, TRANSFERRED_OUT, death_days, transfer_days

SEEN_ELSEWHERE = "seen under another id"
TO_TRACE = "to trace"


def last_seen_under_other_ids(run: Run) -> DataFrame:
    """For each patient id with linked ids: the latest attendance under one of the others.

    Columns person_id, other_id (the smallest that attended that day) and other_day.  A group
    of linked ids keeps only its latest id, and the latest of the rest, which stands in for that
    one id itself.  So no two members of a group are paired, however many it has.
    """
    members = patient_record_linkage(run).filter(F.col("group_size") > 1).select("person_id", "group_id")
    seen = run.attendance_days(None, run.period.yesterday).groupBy("person_id").agg(F.max("visit_day").alias("day"))
    latest = members.join(seen, "person_id").select("group_id", F.struct(F.unix_date("day").alias("day"), (-F.col("person_id")).alias("id")).alias("seen"))
    first = latest.groupBy("group_id").agg(F.max("seen").alias("first"))
    second = latest.join(first, "group_id").filter(F.col("seen") != F.col("first")).groupBy("group_id").agg(F.max("seen").alias("second"))
    found = members.join(first, "group_id").join(second, "group_id", "left")
    other = F.when(F.col("first.id") == -F.col("person_id"), F.col("second")).otherwise(F.col("first"))
    return found.withColumn("other", other).filter(F.col("other").isNotNull()).select(
        "person_id", (-F.col("other.id")).alias("other_id"), F.date_from_unix_date("other.day").alias("other_day")
    )


def tracing_worklist(run: Run) -> DataFrame:
    """Missed patients with days overdue, and the latest evidence since their booking.

    A death goes before a transfer, and that before a visit under another id of the same person.
    Only the latest day of each kind matters, so events are reduced to one row per patient
    before they meet the list.
    """
    yesterday = F.lit(run.period.yesterday)
    missed = missed_patients(run)

    def latest(events: DataFrame, name: str) -> DataFrame:
        return events.filter(F.col("day") <= yesterday).groupBy("person_id").agg(F.max("day").alias(name))

    others = last_seen_under_other_ids(run)
    facilities = attach_site(others.select("other_id").distinct(), run.site_dim(), "other_id").select(
        "other_id", F.col("facility_name").alias("other_facility")
    )
    listed = (
        missed.join(latest(death_days(run), "died_on"), "person_id", "left")
        .join(latest(transfer_days(run), "transferred_on"), "person_id", "left")
        .join(others.join(facilities, "other_id", "left"), "person_id", "left")
    )
    booked = F.col("visit_date")
    elsewhere = F.col("status") == SEEN_ELSEWHERE
    status = (
        F.when(F.col("died_on") >= booked, F.lit(DIED))
        .when(F.col("transferred_on") >= booked, F.lit(TRANSFERRED_OUT))
        .when(F.col("other_day") > booked, F.lit(SEEN_ELSEWHERE))
        .otherwise(F.lit(TO_TRACE))
    )
    evidence = F.when(F.col("status") == DIED, F.col("died_on")).when(F.col("status") == TRANSFERRED_OUT, F.col("transferred_on"))
    return listed.withColumn("status", status).select(
        *GEO,
        "person_id",
        "recent_appointment",
        F.datediff(yesterday, "recent_appointment").alias("days_overdue"),
        "status",
        evidence.when(elsewhere, F.col("other_day")).alias("evidence_day"),
        F.when(elsewhere, F.col("other_id")).alias("seen_as"),
        F.when(elsewhere, F.col("other_facility")).alias("seen_facility"),
    )
