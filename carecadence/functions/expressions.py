"""Column expressions of the reporting rules.

Every function returns a Spark ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation and can be pushed into scans where Spark allows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecadence.config import CODES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_key(person_id: Column | str, digits: int = CODES.site_digits) -> Column:
    """The facility code a patient id carries: the integer value of its last ``digits``
    decimal digits (1234500020 -> 20; a suffix of zeros -> 0; short ids use all digits)."""
    return (F.abs(_col(person_id)) % F.lit(10**digits)).cast("int")


def facility_key(name: Column | str) -> Column:
    """Facility names compare without trailing blanks; leading blanks and case are kept."""
    return F.rtrim(_col(name))


def sync_name_key(name: Column | str) -> Column:
    """Names of the pull service compare ignoring case and trailing blanks."""
    return F.lower(F.rtrim(_col(name)))


def status_succeeded(status: Column | str, marker: str = CODES.sync_marker) -> Column:
    """A pull succeeded when its status contains the marker, ignoring case; NULL is not."""
    return F.coalesce(F.lower(_col(status)).contains(marker.lower()), F.lit(False))


def calendar_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp without zone."""
    return _col(ts).cast("date")


def gender_label(code: Column | str, other: str = "NA") -> Column:
    """'0' -> F, '1' -> M, NULL -> NA, anything else (including '' and '9') -> ``other``."""
    c = _col(code)
    return (
        F.when(c.isNull(), F.lit("NA"))
        .when(c == "0", F.lit("F"))
        .when(c == "1", F.lit("M"))
        .otherwise(F.lit(other))
    )


def age_years(birthdate: Column | str, as_of: dt.date) -> Column:
    """Whole years completed between birthdate and ``as_of``.

    A birthday on ``as_of`` counts, 29 February birthdays complete on 1 March in common years,
    a future birthdate gives minus the whole years to it (0 when less than a year ahead), and a
    NULL birthdate gives 0.
    """
    years = F.timestamp_diff("YEAR", _col(birthdate), F.lit(as_of))
    return F.coalesce(years.cast("int"), F.lit(0))


def age_bracket(birthdate: Column | str, age: Column) -> Column:
    """Five-year age bands up to 20; 'unknown' for a NULL birthdate or a negative age."""
    return (
        F.when(_col(birthdate).isNull() | (age < 0), F.lit("unknown"))
        .when(age <= 4, F.lit("0_to_4"))
        .when(age <= 9, F.lit("5_to_9"))
        .when(age <= 14, F.lit("10_to_14"))
        .when(age <= 19, F.lit("15_to_19"))
        .otherwise(F.lit("20_and_above"))
    )


# Overdue bucket labels, by days overdue, as the dashboard spells them.
BUCKET_LABELS = (
    "overdue_less_than_14_days",  # 0-13
    "overdue_14_days",  # 14
    "overdue_15_to_27_days",  # 15-27
    "overdue_28_days",  # 28
    "overdue_29_to_59_days",  # 29-59
    "overdue_60_days",  # 60
    "overdue_Over_60_days",  # 61 and more
)


def overdue_bucket(days: Column | str, gaps: bool = False) -> Column:
    """The overdue bucket label of a number of days overdue.

    With ``gaps=True`` the snapshot's labelling is used, in which 27 and 59 days fall between
    two ranges and get an empty label.
    """
    d = _col(days)
    lt14, d14, d15_27, d28, d29_59, d60, over60 = (F.lit(x) for x in BUCKET_LABELS)
    top_15_27 = 26 if gaps else 27
    top_29_59 = 58 if gaps else 59
    return (
        F.when(d <= 13, lt14)
        .when(d == 14, d14)
        .when(d <= top_15_27, d15_27)
        .when(d == 28, d28)
        .when((d >= 29) & (d <= top_29_59), d29_59)
        .when(d == 60, d60)
        .when(d > 60, over60)
        .otherwise(F.lit(""))
    )


def shift_days(day: Column | str | dt.date, n: int) -> Column:
    """The day ``n`` days after ``day`` (before, for negative ``n``); a literal date stands in
    for the clock, so reruns for a past run date give the same answer."""
    d = F.lit(day) if isinstance(day, dt.date) else _col(day)
    return F.date_add(d, n)


def quarter_start(day: Column | str) -> Column:
    """First day of the calendar quarter of ``day``."""
    return F.trunc(_col(day), "quarter")


def quarter_end(day: Column | str) -> Column:
    """Last day of the calendar quarter of ``day``."""
    return F.date_sub(F.add_months(quarter_start(day), 3), 1)


def days_overdue(report_date: Column | str, due_date: Column | str) -> Column:
    """Whole days from the due day to the report date (negative before the due day)."""
    return F.datediff(_col(report_date), _col(due_date))


def default_if_null(c: Column | str, default: object) -> Column:
    """``c``, or ``default`` where it is NULL (0 for counts, a sentinel day for dates)."""
    return F.coalesce(_col(c), F.lit(default))


def residual(total: Column | str, parts: list[Column | str], floor: bool = True) -> Column:
    """``total`` minus the sum of ``parts``.

    With ``floor`` the result is never below 0 (and a NULL difference becomes 0, since
    ``greatest`` skips NULLs); without it a NULL anywhere gives NULL, as plain SQL arithmetic
    does.
    """
    diff = _col(total)
    for p in parts:
        diff = diff - _col(p)
    return F.greatest(F.lit(0), diff) if floor else diff
