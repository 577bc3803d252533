"""The reusable operators against brute-force Python over small rows built here.

Every input is made up for the test and includes the awkward cases: NULL keys and values,
repeated rows, ties on the ordering column and empty sides.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from carecadence.functions import expressions as X
from carecadence.operators import relational as R
from carecadence.sources.reader import column_profile

D = dt.date
TS = dt.datetime


def bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _keyed(spark, rows):
    return spark.createDataFrame(rows, "k int, v int")


def test_flag_exists(spark):
    left = _keyed(spark, [(1, 10), (2, 20), (None, 30), (3, 40), (3, 41)])
    other = _keyed(spark, [(1, 0), (1, 0), (4, 0), (None, 0)])
    flagged = bag(R.flag_exists(left, other, "k", "seen"), ["v", "seen"])
    assert flagged == Counter([(10, True), (20, False), (30, False), (40, False), (41, False)])


def test_asof_max_matches_brute_force(spark):
    left = [(1, D(2024, 1, 5)), (1, D(2024, 1, 10)), (1, D(2024, 1, 10)), (2, D(2024, 1, 1)),
            (2, None), (3, D(2024, 2, 1))]
    right = [(1, D(2024, 1, 1), 7), (1, D(2024, 1, 5), 9), (1, D(2024, 1, 9), 3),
             (1, D(2024, 1, 10), 99), (2, D(2024, 1, 1), 5), (2, None, 50), (1, D(2024, 1, 2), None)]
    ldf = spark.createDataFrame(left, "k int, day date")
    rdf = spark.createDataFrame(right, "k int, day date, v int")
    got = bag(R.asof_max(ldf, rdf, "k", "day", "v", out="before"))

    def brute(k, day):
        if day is None:
            return None
        vals = [v for rk, rd, v in right if rk == k and rd is not None and rd < day and v is not None]
        return max(vals) if vals else None

    assert got == Counter((k, d, brute(k, d)) for k, d in left)

    def brute_later(k, day):
        vals = [v for rk, rd, v in right if rk == k and None not in (day, rd, v) and rd > day]
        return min(vals, default=None)

    later = bag(R.asof_min(ldf, rdf, "k", "day", "v", out="after"))
    assert later == Counter((k, d, brute_later(k, d)) for k, d in left)


def test_date_spine_and_union(spark):
    spine = [r["day"] for r in R.date_spine(spark, D(2024, 2, 27), D(2024, 3, 1)).collect()]
    assert spine == [D(2024, 2, 27), D(2024, 2, 28), D(2024, 2, 29), D(2024, 3, 1)]
    assert R.date_spine(spark, D(2024, 3, 2), D(2024, 3, 1)).count() == 0
    df = _keyed(spark, [(1, 10), (1, 10), (None, None)])
    assert bag(R.union_distinct([df, df])) == Counter([(1, 10), (None, None)])


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(D(2024, 2, 29), D(2024, 1, 31), 10, 3, 4), (D(2024, 12, 31), None, None, 1, 1)],
        "d date, due date, total int, a int, b int",
    )
    out = df.select(
        X.shift_days("d", -30).alias("back"),
        X.shift_days(D(2024, 1, 1), 1).alias("lit_next"),
        X.quarter_start("d").alias("qs"),
        X.quarter_end("d").alias("qe"),
        X.days_overdue("d", "due").alias("late"),
        X.default_if_null("due", D(1900, 12, 31)).alias("due_or"),
        X.residual("total", ["a", "b"]).alias("rest"),
        X.residual("total", ["a", "b"], floor=False).alias("raw"),
        X.residual(F.lit(1), ["a", "b"]).alias("floored"),
    ).collect()
    assert tuple(out[0]) == (D(2024, 1, 30), D(2024, 1, 2), D(2024, 1, 1), D(2024, 3, 31), 29,
                             D(2024, 1, 31), 3, 3, 0)
    # greatest() skips a NULL as PostgreSQL's GREATEST does, so a floored NULL is 0.
    assert tuple(out[1]) == (D(2024, 12, 1), D(2024, 1, 2), D(2024, 10, 1), D(2024, 12, 31), None,
                             D(1900, 12, 31), 0, None, 0)


def test_encounter_copies_do_not_multiply_bookings(spark):
    from carecadence.operators.clinical import booking_rows, bookings
    from carecadence.sources.reader import Sources
    from carecadence.sources.schemas import SOURCE_SCHEMAS

    # Made-up rows: encounter 10 is stored three times, its appointment 100 twice, and a
    # second appointment 101 of the same encounter once.
    visit = TS(2024, 1, 10, 9, 0)
    encounters = spark.createDataFrame(
        [(10, 7, 1, 1, visit, visit, 0)] * 3 + [(11, 8, 1, 1, visit, visit, 1)],
        SOURCE_SCHEMAS["encounters"],
    )
    appointments = spark.createDataFrame(
        [(100, 10, TS(2024, 2, 10), 5373, 0)] * 2
        + [(101, 10, TS(2024, 3, 1), 5373, 0), (102, 11, TS(2024, 2, 1), 5373, 0)],
        SOURCE_SCHEMAS["appointments"],
    )
    src = Sources(spark, None, {"encounters": encounters, "appointments": appointments})
    # One row per appointment row: the copies of the encounter add nothing; the voided
    # encounter 11 drops its appointment.
    assert booking_rows(src).count() == 3
    assert bag(bookings(src)) == Counter(
        [(7, 10, D(2024, 1, 10), D(2024, 2, 10)), (7, 10, D(2024, 1, 10), D(2024, 3, 1))]
    )


def test_profile_counts_each_column_on_its_own(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "A "), (2, None), (None, "a")], "n long, word string")
    profile = column_profile(rows, "t")
    assert sorted(tuple(r) for r in profile.collect()) == [("t", "n", 4, 3, 2, None), ("t", "word", 4, 3, 2, 4)]
    # Counting the different values of several columns together would multiply the rows.
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(tuple(r) for r in column_profile(rows.limit(0), "t").collect()) == [("t", "n", 0, 0, 0, None), ("t", "word", 0, 0, 0, 0)]
