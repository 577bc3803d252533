"""Expected attendances per facility and day, from open bookings and recent visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.functions.expressions import calendar_day
from carecadence.operators.clinical import GEO, attach_site, attendances
from carecadence.operators.relational import bounded_broadcast, live, midnight, null_safe_join
from carecadence.plans.context import Run

#: Days forecast at once; the past is cut into windows of the same length.
HORIZON_DAYS = 28
#: Windows before the run date whose average makes up a facility's usual load.
USUAL_WINDOWS = 3
#: Past windows the weights are learned from.  The latest one is left out, as many of its visits
#: are not entered yet.
LEARNED_WINDOWS = range(2, 8)


def clinic_load_forecast(run: Run) -> DataFrame:
    """Booked patients and expected attendances per facility for the 28 days from the run date.

    The forecast weighs the patients booked for a day against the facility's usual daily load.
    Both weights are fitted per week ahead by least squares, on earlier windows of 28 days as they
    looked on their own first day: what was entered later is left out of both figures there, too.
    """
    t = run.period.as_of
    known = live(run.src.encounters).filter((F.col("visit_date") < midnight(t)) & (F.col("date_created") < midnight(t)))
    known = known.filter(F.col("program_id") == run.codes.program).withColumn("day", calendar_day("visit_date"))
    entered = F.greatest("day", calendar_day("date_created"))

    def window_start(day):
        """The first day of the window that a day lies in; one window starts on the run date."""
        ahead = F.datediff(day, F.lit(t))
        return F.date_add(F.lit(t), (F.floor(ahead / HORIZON_DAYS) * HORIZON_DAYS).cast("int"))

    encounters = known.groupBy("encounter_id").agg(F.min("person_id").alias("person_id"), F.min(entered).alias("entered"))
    due = live(run.src.appointments).filter((F.col("concept_id") == run.codes.next_visit) & F.col("appointment_date").isNotNull())
    due = due.select("encounter_id", calendar_day("appointment_date").alias("day")).filter(F.col("day") < F.lit(t + dt.timedelta(days=HORIZON_DAYS)))
    booked = due.join(encounters, "encounter_id").filter(F.col("entered") < window_start(F.col("day")))
    booked = attach_site(booked.select("person_id", "day").distinct(), run.site_dim()).groupBy(*GEO, "day").agg(F.count(F.lit(1)).alias("booked"))

    visits = known.filter(F.col("encounter_type_id") == run.codes.visit).groupBy("person_id", "day").agg(F.min(entered).alias("entered"))
    visits = attach_site(visits, run.site_dim())
    seen = visits.groupBy(*GEO, "day").agg(F.count(F.lit(1)).alias("seen"))
    following = F.transform(
        F.sequence(F.lit(1), F.lit(USUAL_WINDOWS)), lambda i: F.date_add(window_start(F.col("day")), i * HORIZON_DAYS)
    )
    usual = visits.select(*GEO, "entered", F.explode(following).alias("window")).filter(F.col("entered") < F.col("window"))
    usual = usual.groupBy(*GEO, "window").agg((F.count(F.lit(1)) / (USUAL_WINDOWS * HORIZON_DAYS)).alias("usual"))

    # All attendances before the run date decide which facilities are listed, also later entries.
    listed = attach_site(attendances(run.src, None, run.period.yesterday, run.codes), run.site_dim()).select(*GEO).distinct()
    first = t - dt.timedelta(days=HORIZON_DAYS * max(LEARNED_WINDOWS))
    days = F.sequence(F.lit(first), F.lit(t + dt.timedelta(days=HORIZON_DAYS - 1)))
    grid = listed.select(*GEO, F.explode(days).alias("day")).withColumn("window", window_start(F.col("day")))
    rows = null_safe_join(null_safe_join(null_safe_join(grid, booked, [*GEO, "day"]), seen, [*GEO, "day"]), usual, [*GEO, "window"])
    rows = rows.na.fill(0, ["booked", "seen", "usual"]).withColumn("week", F.floor(F.datediff("day", "window") / 7))

    learned = rows.filter(F.col("window") <= F.lit(t - dt.timedelta(days=HORIZON_DAYS * min(LEARNED_WINDOWS))))
    b, u, y = F.col("booked"), F.col("usual"), F.col("seen")
    sums = learned.groupBy("week").agg(*(F.sum(x).alias(n) for n, x in {"bb": b * b, "uu": u * u, "bu": b * u, "by": b * y, "uy": u * y}.items()))
    # Without enough history to tell the two apart, the usual load is the forecast.
    spread = F.expr("bb * uu - bu * bu")
    weights = sums.select(
        "week",
        F.when(spread > 1e-9, F.expr("by * uu - uy * bu") / spread).otherwise(0.0).alias("per_booked"),
        F.when(spread > 1e-9, F.expr("uy * bb - by * bu") / spread).otherwise(1.0).alias("per_usual"),
    )
    ahead = rows.filter(F.col("window") == F.lit(t)).join(bounded_broadcast(weights), "week", "left")
    expected = F.coalesce("per_booked", F.lit(0.0)) * b + F.coalesce("per_usual", F.lit(1.0)) * u
    return ahead.select(*GEO, "day", b.cast("bigint").alias("booked"), F.greatest(F.lit(0.0), expected).alias("expected_visits"))
