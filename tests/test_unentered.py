"""The chance of an unentered visit: lists as known on each run date, and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carecadence import jobs
from carecadence.config import Period
from carecadence.operators.relational import midnight
from carecadence.plans.cohorts import missed_patients, visits
from carecadence.plans.context import Run
from carecadence.plans.unentered import chances_by_days_overdue, months_before
from carecadence.sources.reader import Sources
from tests.conftest import bag

D = dt.date


def test_months_before():
    assert [months_before(D(2024, 3, 31), n) for n in (0, 1, 3, 15)] == [
        D(2024, 3, 31), D(2024, 2, 29), D(2023, 12, 31), D(2022, 12, 31),
    ]


@pytest.mark.parametrize("day", [D(2024, 1, 1), D(2024, 2, 20), D(2024, 5, 31)])
def test_lists_hold_what_was_known(spark, sf_small, day):
    src = Sources(spark, sf_small)
    known = Sources(spark, sf_small, {"encounters": src.encounters.filter(F.col("date_created") < midnight(day))})
    expected = missed_patients(Run(known, Period.of(day)))
    columns = ["district", "facility_name", "prime_partner", "person_id", "recent_appointment"]
    found = jobs.unentered_visit_chance(spark, sf_small, [day])
    assert bag(found.select(columns).collect()) == bag(expected.select(columns).collect())


def test_chances_tell_who_came(spark, sf_mid):
    found = jobs.unentered_visit_chance(spark, sf_mid).toPandas()
    assert found.chance.between(0, 1).all() and not found.duplicated(["run_date", "person_id"]).any()
    run = Run.open(spark, sf_mid)
    found["came"] = False
    for day, rows in found.groupby("run_date"):
        seen = {r.person_id for r in visits(run.at(day)).select("person_id").distinct().collect()}
        found.loc[rows.index, "came"] = rows.person_id.isin(seen)
    ranks, came = found.chance.rank(), found.came
    n = came.sum()
    area = (ranks[came].sum() - n * (n + 1) / 2) / (n * (len(found) - n))
    assert n >= 100 and area >= 0.58
    assert abs(found.chance.mean() - came.mean()) <= 0.05


def test_only_periods_that_are_over_count(spark):
    """Made-up lists: 100 patients each on two days; late entries after 10 and after 40 days."""
    lists = []
    for listed_on in (D(2024, 1, 1), D(2024, 2, 10)):
        for i in range(100):
            late = 10 if i < 20 else 40 if i < 60 else None
            lists.append((listed_on, 0, late and listed_on + dt.timedelta(days=late)))
    frame = spark.createDataFrame(lists, "run_date date, overdue_group int, entered_on date")
    days = [D(2024, 1, 28), D(2024, 1, 29), D(2024, 3, 10)]
    chances = {(r.run_date, r.overdue_group): r.chance for r in chances_by_days_overdue(frame, days).collect()}
    # On 28 January no period is over.  In March the first list has two, the second list one.
    assert (D(2024, 1, 28), 0) not in chances
    assert chances[D(2024, 1, 29), 0] == pytest.approx(0.2)
    assert chances[D(2024, 3, 10), 0] == chances[D(2024, 3, 10), 5] == pytest.approx(1 - 0.8 * 0.5)
