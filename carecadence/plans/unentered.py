"""The chance that a patient listed as missed did come, and the visit just isn't entered yet."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.config import Period
from carecadence.functions.expressions import calendar_day
from carecadence.operators.clinical import GEO, attach_site, synced_facilities
from carecadence.operators.relational import bounded_broadcast, day_between, live
from carecadence.plans.context import Run

#: Past lists a chance is learned from: one a month, on the same day of the month.
LEARNED_MONTHS = 6
#: Late entries are counted per period of this many days after the list; later ones are too rare.
ENTRY_PERIOD_DAYS = 28
ENTRY_PERIODS = 5
#: Days overdue at which a new group of patients begins.
OVERDUE_GROUPS = (2, 4, 8, 15, 22, 29, 43, 61)
#: Patients of all groups that each group is topped up with, so that small groups stay steady.
SHARED_PATIENTS = 20


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day of an earlier month, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def _dates(days: Iterable[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in sorted(days)])


def missed_as_known(run: Run, days: Iterable[dt.date]) -> DataFrame:
    """The missed patients of several run dates, each from the encounters entered before it.

    Columns run_date, person_id, recent_appointment, and entered_on: the day that a visit was
    entered which takes the patient off the list; NULL if there is none.  Facilities are not looked at.
    All run dates share one pass over the tables: a row goes to the few dates it counts for.
    """
    days = sorted(days)
    first, last = Period.of(days[0]), Period.of(days[-1])
    grace = run.codes.early_grace_days

    def quarter(day: Column) -> Column:
        return F.trunc(day, "quarter")

    due = live(run.src.appointments).filter(
        (F.col("concept_id") == run.codes.next_visit) & day_between("appointment_date", first.quarter_start, last.yesterday)
    )
    due = due.select("encounter_id", calendar_day("appointment_date").alias("due_on"))
    encounters = live(run.src.encounters).filter(F.col("program_id") == run.codes.program)
    entered = F.min(calendar_day("date_created")).alias("entered")
    bookings = encounters.join(due.select("encounter_id"), "encounter_id", "left_semi").groupBy("encounter_id").agg(
        F.min("person_id").alias("person_id"), F.min(calendar_day("visit_date")).alias("booked_on"), entered
    )
    counts_for = F.filter(
        _dates(days), lambda t: (t > F.col("due_on")) & (quarter(t) == quarter(F.col("due_on"))) & (t > F.col("entered"))
    )
    listed = due.join(bookings, "encounter_id").select("person_id", "due_on", "booked_on", F.explode(counts_for).alias("run_date"))
    listed = listed.groupBy("run_date", "person_id").agg(
        F.min("due_on").alias("recent_appointment"), F.min("booked_on").alias("first_booked")
    )

    visits = encounters.filter(
        (F.col("encounter_type_id") == run.codes.visit) & day_between("visit_date", first.quarter_minus(grace), last.yesterday)
    )
    visits = visits.groupBy("person_id", calendar_day("visit_date").alias("day")).agg(entered)
    counts_for = F.filter(_dates(days), lambda t: (t > F.col("day")) & (F.date_sub(quarter(t), grace) <= F.col("day")))
    visits = visits.select("person_id", "day", "entered", F.explode(counts_for).alias("run_date"))

    # A visit before the quarter only counts if it follows the booking.
    counted = (F.col("day") >= quarter(F.col("run_date"))) | (F.col("day") > F.col("first_booked"))
    return (
        listed.join(visits, ["run_date", "person_id"], "left")
        .groupBy("run_date", "person_id")
        .agg(F.min("recent_appointment").alias("recent_appointment"), F.min(F.when(counted, F.col("entered"))).alias("entered_on"))
        .filter(F.col("entered_on").isNull() | (F.col("entered_on") >= F.col("run_date")))
        .join(live(run.src.people).select("person_id"), "person_id", "left_semi")
    )


def chances_by_days_overdue(listed: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """For each run date and group of days overdue, the chance that a visit is entered later.

    ``listed`` holds past lists too (run_date, overdue_group, entered_on).  Many of their late entries
    are still to come on a run date, so entries are counted per period after a list, among the
    patients not taken off before, and only in periods that were over by the run date.  The chance
    of staying on the list is the product over all periods.
    """
    period = F.floor(F.datediff("entered_on", "run_date") / ENTRY_PERIOD_DAYS)
    counts = listed.groupBy(F.col("run_date").alias("listed_on"), "overdue_group", period.alias("entry_period")).agg(
        F.count(F.lit(1)).alias("patients")
    )
    learns = F.filter(_dates(days), lambda t: (t > F.col("listed_on")) & (F.add_months(t, -LEARNED_MONTHS) <= F.col("listed_on")))
    over = F.filter(
        F.sequence(F.lit(0), F.lit(ENTRY_PERIODS - 1)),
        lambda k: (F.datediff("run_date", "listed_on") >= (k + 1) * ENTRY_PERIOD_DAYS)
        & (F.col("entry_period").isNull() | (F.col("entry_period") >= k)),
    )
    at_risk = counts.withColumn("run_date", F.explode(learns)).withColumn("period", F.explode(over))
    entries = F.sum(F.when(F.col("entry_period") == F.col("period"), F.col("patients")).otherwise(0))
    in_all = at_risk.groupBy("run_date", "period").agg((entries / F.sum("patients")).alias("usual"))
    in_group = at_risk.groupBy("run_date", "period", "overdue_group").agg(entries.alias("entries"), F.sum("patients").alias("patients"))
    # A group without patients of its own in a period takes the usual share.
    groups = in_all.withColumn("overdue_group", F.explode(F.sequence(F.lit(0), F.lit(len(OVERDUE_GROUPS)))))
    share = (F.coalesce("entries", F.lit(0)) + SHARED_PATIENTS * F.col("usual")) / (F.coalesce("patients", F.lit(0)) + SHARED_PATIENTS)
    return (
        groups.join(in_group, ["run_date", "period", "overdue_group"], "left")
        .groupBy("run_date", "overdue_group")
        .agg((1 - F.product(1 - share)).alias("chance"))
    )


def unentered_visit_chance(run: Run, days: Iterable[dt.date]) -> DataFrame:
    """Missed patients of each run date in ``days`` with the chance that they came after all.

    Lists and chances of a run date use only what was entered before it.  Without any past list
    the chance is 0.
    """
    days = sorted(set(days))
    past = {months_before(t, n) for t in days for n in range(1, LEARNED_MONTHS + 1)}
    overdue = F.datediff("run_date", "recent_appointment")
    group = sum(((overdue >= first).cast("int") for first in OVERDUE_GROUPS), F.lit(0))
    listed = missed_as_known(run, past.union(days)).withColumn("overdue_group", group)
    listed = attach_site(run._checkpoint(listed, "missed-as-known"), run.site_dim())
    chances = bounded_broadcast(chances_by_days_overdue(listed, days))
    synced = bounded_broadcast(synced_facilities(run.src, days, run.codes))
    return (
        listed.join(synced, ["run_date", "facility_name"], "left_semi")
        .join(chances, ["run_date", "overdue_group"], "left")
        .select("run_date", *GEO, "person_id", "recent_appointment", F.coalesce("chance", F.lit(0.0)).alias("chance"))
    )
