"""Evening out clinic days: coming appointments move a few days earlier where days are crowded.

All appointments of a facility that are due on one day may move to the same days.  So the days
are planned from the number of appointments per facility and due day, which the calendar bounds,
and each appointment then finds its day by its number among those.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.operators.clinical import attach_site
from carecadence.plans.context import Run


def lowest_peak(counts: dict[int, int], days: int) -> int:
    """The fewest appointments on the busiest day that any plan can reach.

    ``counts`` has the appointments per due day, counted from the first day that can be used.
    Those that can only go to some range of days have to share it, so the fullest range decides.
    """
    due = sorted(counts)
    peak = 0
    for i, first in enumerate(due):
        start, inside = max(0, first - days), 0
        for last in due[i:]:
            inside += counts[last]
            peak = max(peak, -(-inside // (last - start + 1)))
    return peak


def level(counts: dict[int, int], days: int) -> list[tuple[int, int, int, int]]:
    """A plan with the lowest peak: (due day, new day, first number, how many) of appointments.

    Days are filled from the last one back, with the latest appointments first, so nobody moves
    further than it takes.  Nothing moves if the peak can't be lowered.
    """
    peak = lowest_peak(counts, days)
    if peak == max(counts.values()):
        return [(day, day, 0, n) for day, n in counts.items()]
    plan, waiting, due = [], [], sorted(counts)
    day = due[-1]
    while due or waiting:
        if not waiting:
            day = due[-1]
        if due and due[-1] == day:
            waiting.append([due.pop(), 0])
        room = peak
        while room and waiting:
            planned, done = waiting[0]
            n = min(room, counts[planned] - done)
            plan.append((planned, day, done, n))
            room -= n
            waiting[0][1] += n
            if waiting[0][1] == counts[planned]:
                waiting.pop(0)
        day -= 1
    return plan


def level_clinic_days(run: Run, days: int = 7) -> DataFrame:
    """A proposed day for every coming appointment, at most ``days`` earlier and never later."""
    t = run.period.as_of
    coming = run.booking_rows().filter((F.col("booked_on") < F.lit(t)) & (F.col("due_on") >= F.lit(t)))
    coming = attach_site(coming.select("person_id", "due_on").distinct(), run.site_dim()).select("site_id", "facility_name", "person_id", "due_on")

    def plan_site(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {(due - t).days: n for due, n in zip(rows["due_on"], rows["n"])}
        plan = [(t + dt.timedelta(due), t + dt.timedelta(new), first, first + n) for due, new, first, n in level(counts, days)]
        out = pd.DataFrame(plan, columns=["due_on", "new_due_on", "first", "end"])
        out.insert(0, "site_id", rows["site_id"].iloc[0])
        return out

    counts = coming.groupBy("site_id", "due_on").agg(F.count(F.lit(1)).alias("n"))
    plan = counts.groupBy("site_id").applyInPandas(plan_site, "site_id int, due_on date, new_due_on date, first long, end long")
    number = F.row_number().over(Window.partitionBy("site_id", "due_on").orderBy("person_id")) - 1
    numbered = coming.withColumn("number", number)
    return (
        numbered.join(plan, ["site_id", "due_on"])
        .filter((F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
        .select("site_id", "facility_name", "person_id", "due_on", "new_due_on")
    )
