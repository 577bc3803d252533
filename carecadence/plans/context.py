"""The context of one reporting run: sources, run date and the shared small frames."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.config import CODES, Codes, Period
from carecadence.operators import clinical
from carecadence.operators.relational import bounded_broadcast
from carecadence.session import materialize
from carecadence.sources.reader import Sources


@dataclass
class Run:
    """Sources and period of one run, with the facility frames every report shares.

    The site dimension and the synced-site list are facility-sized; they are computed once
    per run, size-checked and marked for broadcast.  ``booking_rows`` and ``attendance_days``
    may be replaced by frames the refresh has already written, so that every report of the
    refresh reads the one shuffle of encounters and appointments instead of repeating it.
    """

    src: Sources
    period: Period
    codes: Codes = CODES
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None
    ) -> "Run":
        return cls(Sources(spark, source_dir), Period.of(as_of))

    @property
    def spark(self) -> SparkSession:
        return self.src.spark

    def at(self, as_of: dt.date | str) -> "Run":
        """The same sources seen from another run date."""
        return Run(self.src, Period.of(as_of), self.codes)

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # -- facility frames ---------------------------------------------------------------
    def site_dim(self) -> DataFrame:
        return self._memo("dim", lambda: bounded_broadcast(clinical.site_dimension(self.src)))

    def synced(self) -> DataFrame:
        return self._memo(
            "synced", lambda: bounded_broadcast(clinical.synced_sites(self.src, self.period, self.codes))
        )

    def synced_dim(self) -> DataFrame:
        """Facilities of the dimension whose name is on the synced list.

        Its own size is checked before it is marked for broadcast.
        """
        return self._memo(
            "synced_dim",
            lambda: bounded_broadcast(clinical.keep_synced(self.site_dim(), self.synced())),
        )

    # -- patient-sized inputs ----------------------------------------------------------
    def booking_rows(self) -> DataFrame:
        """All bookings with the raw due timestamp: person_id, encounter_id, booked_on,
        due_on, due_at.  Not de-duplicated; consumers aggregate."""
        if "booking_rows" in self._cache:
            return self._cache["booking_rows"]
        return clinical.booking_rows(self.src, codes=self.codes)

    def _within(self, first: dt.date | None, last: dt.date | None, lo: dt.date, hi: dt.date) -> bool:
        return first is not None and last is not None and lo <= first and last <= hi

    def bookings_due(self, first: dt.date | None, last: dt.date | None) -> DataFrame:
        """Booking rows with due day in [first, last].

        Windows inside the quarter are cut from one materialised frame of the quarter's
        bookings, so a report that needs several windows joins appointments with encounters
        once; other windows are planned directly with the window pushed into the scan.
        """
        p = self.period
        if "booking_rows" in self._cache:
            base = self._cache["booking_rows"]
        elif self._within(first, last, p.quarter_start, p.quarter_end):
            base = self._memo(
                "quarter_bookings",
                lambda: self._checkpoint(
                    clinical.booking_rows(self.src, p.quarter_start, p.quarter_end, self.codes),
                    "quarter-bookings",
                ),
            )
        else:
            return clinical.booking_rows(self.src, first, last, self.codes)
        cond = F.col("due_on").isNotNull()
        if first is not None:
            cond = cond & (F.col("due_on") >= F.lit(first))
        if last is not None:
            cond = cond & (F.col("due_on") <= F.lit(last))
        return base.filter(cond)

    def attendance_days(self, first: dt.date | None, last: dt.date | None) -> DataFrame:
        """Distinct (person_id, visit_day) attendances with the day in [first, last]."""
        p = self.period
        early = p.quarter_minus(self.codes.early_grace_days)
        if "attendance_days" in self._cache:
            base = self._cache["attendance_days"]
        elif self._within(first, last, early, p.quarter_end):
            base = self._memo(
                "window_attendance",
                lambda: self._checkpoint(
                    clinical.attendances(self.src, early, p.quarter_end, self.codes),
                    "window-attendance",
                ),
            )
        else:
            return clinical.attendances(self.src, first, last, self.codes)
        cond = F.lit(True)
        if first is not None:
            cond = cond & (F.col("visit_day") >= F.lit(first))
        if last is not None:
            cond = cond & (F.col("visit_day") <= F.lit(last))
        return base.filter(cond)

    def _checkpoint(self, df: DataFrame, purpose: str) -> DataFrame:
        """Materialise ``df`` as a Parquet table in the shared folder and cut its lineage."""
        return materialize(self.spark, df, purpose)

    def use(self, **frames: DataFrame) -> "Run":
        """Pin already materialised frames (``booking_rows``, ``attendance_days``, reports)."""
        self._cache.update(frames)
        return self

