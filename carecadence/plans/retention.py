"""Patients in care over time: status episodes, the quarterly balance, and retention.

A patient's history is cut into episodes.  Each starts with an attendance and lasts until the
day before the next one, and within it the status only moves forward: in care, then lost once
the last appointment is long overdue, or transferred out, or dead.  One row per attendance
therefore answers what the status was on any day, without a row per patient and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.expressions import calendar_day, quarter_start
from carecadence.operators.clinical import GEO, attach_site
from carecadence.operators.relational import live, null_safe_join, union_all
from carecadence.plans.context import Run
from carecadence.session import materialize

IN_CARE = "in care"
LOST = "lost"
TRANSFERRED_OUT = "transferred out"
DIED = "died"

#: Days after the last appointment (or visit) until a patient counts as lost.
LOST_AFTER_DAYS = 28


def death_days(run: Run) -> DataFrame:
    """Days on which a live outcome says that a patient died: (person_id, day)."""
    deaths = live(run.src.outcomes).filter(F.col("concept_id").isin(*run.codes.deaths) & F.col("start_date").isNotNull())
    return deaths.select("person_id", calendar_day("start_date").alias("day"))


def transfer_days(run: Run) -> DataFrame:
    """Days of live transfer-out encounters of any programme: (person_id, day)."""
    transfers = live(run.src.encounters).filter(F.col("encounter_type_id").isin(*run.codes.transfers))
    return transfers.select("person_id", calendar_day("visit_date").alias("day"))


def care_episodes(run: Run) -> DataFrame:
    """One row per located patient and attendance before the run date.

    ``first_day`` and ``last_day`` bound the episode.  ``lost_on``, ``transferred_on`` and
    ``died_on`` are the days from which each status holds, NULL if it never does.  All events
    of a patient are first reduced to one row per day, so a patient with very many rows brings
    at most one per day to the windows, and each window looks only backwards from the latest day.
    """

    def build() -> DataFrame:
        t = run.period.as_of
        seen = run.attendance_days(None, run.period.yesterday).select("person_id", F.col("visit_day").alias("day"))
        booked = run.booking_rows().filter(F.col("booked_on") < F.lit(t))
        booked = booked.select("person_id", F.col("booked_on").alias("day"), "due_on")
        parts = {"seen": seen, "due_on": booked, "transferred": transfer_days(run), "died": death_days(run)}
        marks = {"seen": F.lit(True), "due_on": F.col("due_on"), "transferred": F.lit(True), "died": F.lit(True)}
        kinds = {"seen": "boolean", "due_on": "date", "transferred": "boolean", "died": "boolean"}
        events = union_all(
            [
                df.select("person_id", "day", *((marks[c] if c == name else F.lit(None)).cast(kinds[c]).alias(c) for c in kinds))
                for name, df in parts.items()
            ]
        )
        events = run.src.spread_history(events, "encounters", "person_id", "day")
        days = events.groupBy("person_id", "day").agg(*(F.max(c).alias(c) for c in kinds))
        days = run.src.spread_history(days, "encounters", "person_id")
        latest_first = Window.partitionBy("person_id").orderBy(F.desc("day"))
        onwards = latest_first.rowsBetween(Window.unboundedPreceding, 0)
        later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
        next_seen = F.min(F.when(F.col("seen"), F.col("day"))).over(later)
        episodes = days.select(
            "person_id",
            "seen",
            F.col("day").alias("first_day"),
            F.coalesce(F.date_sub(next_seen, 1), F.lit(run.period.yesterday)).alias("last_day"),
            F.date_add(F.greatest("day", "due_on"), LOST_AFTER_DAYS + 1).alias("lost_on"),
            F.min(F.when(F.col("transferred"), F.col("day"))).over(onwards).alias("transferred_on"),
            F.min(F.when(F.col("died"), F.col("day"))).over(onwards).alias("died_on"),
        )
        return attach_site(episodes.filter("seen").drop("seen"), run.site_dim()).drop("site_id")

    return run._memo("care_episodes", build)


def status_on(day: Column | str) -> Column:
    """The status in an episode on one of its days."""
    day = F.col(day) if isinstance(day, str) else day
    return (
        F.when(F.col("died_on") <= day, F.lit(DIED))
        .when(F.col("transferred_on") <= day, F.lit(TRANSFERRED_OUT))
        .when(F.col("lost_on") <= day, F.lit(LOST))
        .otherwise(F.lit(IN_CARE))
    )


def _within_episode(days: Column) -> Column:
    return F.filter(days, lambda d: (d >= F.col("first_day")) & (d <= F.col("last_day")))


def treatment_cohort_flow(run: Run) -> DataFrame:
    """Per facility and finished quarter, the patients in care at both ends and who came or went.

    Each patient's status is read at quarter ends only.  One of them closes a quarter and opens
    the next, so a patient is one row per quarter, and no history is joined with itself.  In the
    unfinished quarter the status of the latest day stands for that of its end, so every facility
    and every quarter since the first attendance is among the counts.  These are few and are
    written once; all else is worked out from them.
    """
    quarter = lambda day: quarter_start(F.lit(day) if isinstance(day, dt.date) else day)
    quarter_ends = F.transform(
        F.sequence(quarter("first_day"), F.col("last_day"), F.expr("INTERVAL 3 MONTH")),
        lambda start: F.least(F.date_sub(F.add_months(start, 3), 1), F.lit(run.period.yesterday)),
    )
    at_end = care_episodes(run).select("*", F.explode(_within_episode(quarter_ends)).alias("day"))
    # As numbers, the statuses of very many patients and quarters are compared without sorting.
    numbers = {status: i for i, status in enumerate((IN_CARE, LOST, TRANSFERRED_OUT, DIED), 1)}
    status = F.array_position(F.array(*map(F.lit, numbers)), status_on("day"))
    at_end = at_end.select("person_id", *GEO, "day", status.alias("status"))
    closes = F.struct(quarter("day").alias("quarter_start"), F.lit(None).cast("bigint").alias("before"), F.col("status").alias("after"))
    opens = F.struct(F.date_add("day", 1).alias("quarter_start"), F.col("status").alias("before"), F.lit(None).cast("bigint").alias("after"))
    patients = at_end.select("person_id", *GEO, F.inline(F.array(closes, opens)))
    patients = patients.groupBy("person_id", *GEO, "quarter_start").agg(F.max("before").alias("before"), F.max("after").alias("after"))

    was, is_now = F.col("before") == numbers[IN_CARE], F.col("after") == numbers[IN_CARE]
    names = {
        "opening": was,
        "started": is_now & F.col("before").isNull(),
        "returned": is_now & (F.col("before") != numbers[IN_CARE]),
        "lost": was & (F.col("after") == numbers[LOST]),
        "transferred_out": was & (F.col("after") == numbers[TRANSFERRED_OUT]),
        "died": was & (F.col("after") == numbers[DIED]),
        "closing": is_now,
    }
    counts = patients.groupBy(*GEO, "quarter_start").agg(*(F.count_if(cond).alias(name) for name, cond in names.items()))
    counts = materialize(run.spark, counts, "quarter-counts")

    # Every facility has a row for every quarter since the first attendance anywhere.
    first = counts.agg(F.min("quarter_start")).first()[0]
    facilities = counts.select(*GEO).distinct()
    finished = F.filter(
        F.sequence(quarter(first or run.period.as_of), quarter(run.period.as_of), F.expr("INTERVAL 3 MONTH")),
        lambda start: start < F.lit(run.period.quarter_start),
    )
    grid = facilities.select(*GEO, F.explode(finished).alias("quarter_start"))
    joined = null_safe_join(grid, counts, [*GEO, "quarter_start"])
    return joined.select(*GEO, "quarter_start", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in names))


def retention_cohorts(run: Run, months: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Status of the patients who started in one month, so many months after each one's start.

    A start month counts once the last patient who could have started in it has come that far.
    """
    started = F.min("first_day").over(Window.partitionBy("person_id"))
    episodes = care_episodes(run).withColumn("started_on", started)
    marks = F.array(*(F.struct(F.lit(k).alias("months_after"), F.add_months("started_on", k).alias("day")) for k in months))
    marks = F.filter(marks, lambda m: (m["day"] >= F.col("first_day")) & (m["day"] <= F.col("last_day")))
    reached = episodes.select("*", F.inline(marks)).filter(
        F.add_months(F.last_day("started_on"), F.col("months_after")) < F.lit(run.period.as_of)
    )
    statuses = {"in_care": IN_CARE, "lost": LOST, "transferred_out": TRANSFERRED_OUT, "died": DIED}
    return (
        reached.withColumn("status", status_on("day"))
        .groupBy("district", "prime_partner", F.trunc("started_on", "month").alias("start_month"), "months_after")
        .agg(F.count(F.lit(1)).alias("started"), *(F.count_if(F.col("status") == s).alias(name) for name, s in statuses.items()))
        .withColumn("retention", F.col("in_care") / F.col("started"))
    )


def return_after_missing(run: Run) -> DataFrame:
    """How likely a patient who missed an appointment is still away after so many days.

    The estimate multiplies, over all days on which someone returned, the share of those still
    away that did not.  Patients who have not returned yet count until the records end.
    """
    from carecadence.plans.insights import booking_outcomes

    absences = booking_outcomes(run).filter((F.col("booked_on") < F.col("due_on")) & (F.col("days_late") >= 1))
    absences = attach_site(absences.select("person_id", "due_on", "next_visit", "days_late").distinct(), run.site_dim())
    group = ["district", "prime_partner"]
    ended = absences.groupBy(*group, F.col("days_late").alias("days_since_due")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("next_visit").alias("returned")
    )
    longest_first = Window.partitionBy(*group).orderBy(F.desc("days_since_due")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(*group).orderBy("days_since_due").rowsBetween(Window.unboundedPreceding, 0)
    days = ended.withColumn("at_risk", F.sum("ended").over(longest_first)).filter(F.col("returned") > 0)
    return days.withColumn("still_away", F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).select(
        *group, "days_since_due", "at_risk", "returned", "still_away"
    )
