"""Clinical codes and the reporting period of one run date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The run date the reports default to when none is given: late enough in a quarter to reach
# every overdue bucket in the sample data.
DEFAULT_AS_OF = dt.date(2024, 3, 20)


@dataclass(frozen=True)
class Codes:
    """Codes and limits of the treatment programme, as the source system records them."""

    program: int = 1  # the treatment programme reported on
    next_visit: int = 5373  # appointment concept of a scheduled return visit
    visit: int = 81  # encounter type that counts as attendance
    incomplete: int = 78  # encounter type of an incomplete visit
    transfers: tuple[int, ...] = (138, 92)  # encounter types of a transfer out
    deaths: tuple[int, ...] = (3348, 3349)  # outcome concepts of a death
    early_grace_days: int = 31  # a visit up to this many days before the quarter still counts
    death_lookback_days: int = 365  # deaths older than this before the quarter are ignored
    history_days: int = 30  # report dates in the overdue history
    site_digits: int = 5  # the last digits of person_id name the facility
    sync_marker: str = "exit 0"  # text in a sync log status that marks a successful pull
    sentinel_date: dt.date = dt.date(1900, 12, 31)  # stands for "no appointment"


CODES = Codes()


@dataclass(frozen=True)
class Period:
    """The dates a run date ``as_of`` (T) implies.

    ``yesterday`` (Y) is T - 1, ``quarter_start`` (Q) and ``quarter_end`` (QE) are the first
    and last day of T's calendar quarter.  All reports of one run share one Period.
    """

    as_of: dt.date

    @classmethod
    def of(cls, as_of: dt.date | str | None = None) -> "Period":
        if as_of is None:
            return cls(DEFAULT_AS_OF)
        if isinstance(as_of, str):
            return cls(dt.date.fromisoformat(as_of))
        if isinstance(as_of, dt.datetime):
            return cls(as_of.date())
        return cls(as_of)

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    @property
    def quarter_start(self) -> dt.date:
        month = 3 * ((self.as_of.month - 1) // 3) + 1
        return dt.date(self.as_of.year, month, 1)

    @property
    def quarter_end(self) -> dt.date:
        q = self.quarter_start
        month = q.month + 3
        year = q.year + (month > 12)
        month = month - 12 if month > 12 else month
        return dt.date(year, month, 1) - dt.timedelta(days=1)

    def days_before(self, n: int) -> dt.date:
        return self.as_of - dt.timedelta(days=n)

    def quarter_minus(self, n: int) -> dt.date:
        return self.quarter_start - dt.timedelta(days=n)
