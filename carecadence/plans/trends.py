"""Headline figures of many run dates at once, each as if the daily job had run on that date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.config import Period
from carecadence.operators.clinical import attach_site, synced_facilities
from carecadence.operators.relational import date_spine, live, union_all
from carecadence.plans.context import Run
from carecadence.plans.overdue import live_identifiers

FIGURES = ["patients_due", "patients_missed", "visits", "overdue_identifiers"]


def _quarter(day: str) -> Column:
    return F.trunc(day, "quarter").cast("date").alias("quarter")


def counted_intervals(run: Run, start: dt.date, end: dt.date) -> DataFrame:
    """What each patient adds to the figures, and on which run dates.

    Columns figure, facility_name, counts_from and counts_to (both included).  Within a quarter
    each row of a report appears and disappears at most once as the run date moves on:

    * A patient is due from the day after the first due day, and missed from then on up to the day
      of the first visit, or until an early visit comes to count.
    * A visit counts from the day after it.  One before the quarter counts from the day after the
      first due day booked before it, and no longer once the patient attends in the quarter.
    """
    first, last = Period.of(start), Period.of(end)
    grace = run.codes.early_grace_days
    patient = ["quarter", "person_id"]
    last_date = F.date_sub(F.add_months("quarter", 3), 1)

    due = run.bookings_due(first.quarter_start, last.yesterday).groupBy(_quarter("due_on"), "person_id", "booked_on")
    due = due.agg(F.min("due_on").alias("due_on"))
    attended = run.attendance_days(first.quarter_minus(grace), last.yesterday)
    inside = attended.select(_quarter("visit_day"), "person_id", "visit_day")
    next_quarter = F.add_months(F.trunc("visit_day", "quarter"), 3)
    early = attended.filter(F.datediff(next_quarter, "visit_day") <= grace).select(next_quarter.alias("quarter"), "person_id", "visit_day")

    first_visit = inside.groupBy(*patient).agg(F.min("visit_day").alias("first_visit"))
    # At most a month of early visits meets a patient's bookings.
    early = (
        early.join(due, patient)
        .filter(F.col("booked_on") < F.col("visit_day"))
        .groupBy(*patient, "visit_day")
        .agg(F.min("due_on").alias("cleared_by"))
    )
    cleared = early.groupBy(*patient).agg(F.min("cleared_by").alias("cleared_by"))
    listed = (
        due.groupBy(*patient)
        .agg(F.min("due_on").alias("missed_date"))
        .join(live(run.src.people).select("person_id"), "person_id")
        .join(first_visit, patient, "left")
        .join(cleared, patient, "left")
        .withColumns({"counts_from": F.date_add("missed_date", 1), "counts_to": F.least("first_visit", "cleared_by", last_date)})
    )
    missed = attach_site(listed, run.site_dim())
    # Patients who share an identifier, facility and missed day are one row of the overdue list.
    identifiers = (
        missed.filter(F.col("counts_from") <= F.col("counts_to"))
        .join(live_identifiers(run), "person_id")
        .groupBy("de_identified_identifier", "district", "facility_name", "prime_partner", "counts_from", "quarter")
        .agg(F.max("counts_to").alias("counts_to"))
    )
    early = early.join(first_visit, patient, "left")
    visits = inside.select("person_id", F.date_add("visit_day", 1).alias("counts_from"), last_date.alias("counts_to")).unionByName(
        early.select("person_id", F.date_add("cleared_by", 1).alias("counts_from"), F.least("first_visit", last_date).alias("counts_to"))
    )

    def counted(figure: str, rows: DataFrame, to: Column) -> DataFrame:
        return rows.select(F.lit(figure).alias("figure"), "facility_name", "counts_from", to.alias("counts_to"))

    to = F.col("counts_to")
    return union_all([
        counted("patients_due", missed, last_date),
        counted("patients_missed", missed, to),
        counted("visits", attach_site(visits, run.site_dim()), to),
        counted("overdue_identifiers", identifiers, to),
    ]).filter("counts_from <= counts_to")


def retention_trend_backfill(run: Run, start: dt.date, end: dt.date) -> DataFrame:
    """Headline figures as of each run date in [start, end], all in one pass.

    Patients are reduced to changes per facility and day; the figures of a date are running sums
    of the changes at facilities synced for that date.
    """
    dates = date_spine(run.spark, start, end, "run_date")
    synced = synced_facilities(run.src, [start + dt.timedelta(days=n) for n in range((end - start).days + 1)], run.codes)
    changes = F.explode(F.array(
        F.struct(F.col("counts_from").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("counts_to", 1).alias("day"), F.lit(-1).alias("change")),
    ))
    changes = counted_intervals(run, start, end).select("figure", "facility_name", changes.alias("c"))
    changes = changes.groupBy("figure", "facility_name", "c.day").agg(F.sum("c.change").alias("change"))
    asked = synced.select(
        F.explode(F.array(*map(F.lit, FIGURES))).alias("figure"), "facility_name", F.col("run_date").alias("day"), F.lit(0).alias("change")
    )
    so_far = Window.partitionBy("figure", "facility_name").orderBy("day")
    running = changes.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
    figures = running.withColumn("rows", F.sum("change").over(so_far)).filter("asked").groupBy(F.col("day").alias("run_date")).agg(
        F.count_if(F.col("figure") == FIGURES[0]).alias("synced_facilities"),
        *(F.sum(F.when(F.col("figure") == name, F.col("rows"))).alias(name) for name in FIGURES),
    )
    # Dates without a synced facility still get a row.
    return dates.join(figures, "run_date", "left").na.fill(0)
