"""Operators over the clinical sources: facilities, bookings, attendances, demographics.

Joins keyed by patient or encounter shuffle on that key; facility-sized tables are
broadcast behind a size check (``bounded_broadcast``).  Everything is lazy: the functions
build plans and run nothing, except the small row counts of those size checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.config import CODES, Codes, Period
from carecadence.functions.expressions import (
    age_bracket,
    age_years,
    calendar_day,
    facility_key,
    gender_label,
    site_key,
    status_succeeded,
    sync_name_key,
)
from carecadence.operators.relational import bounded_broadcast, day_between, live
from carecadence.sources.reader import Sources

GEO = ["district", "facility_name", "prime_partner"]


def site_dimension(src: Sources) -> DataFrame:
    """Facilities with their district and partner; sites lacking either drop out.

    All three inputs are facility-sized scans whose file statistics let Spark choose
    broadcast joins on its own; callers that ship the result to a patient-sized join mark
    it with ``bounded_broadcast`` after a row-count check.
    """
    sites = src.sites.select("site_id", "site_name", "parent_district", "partner_code")
    districts = src.locations.select(F.col("location_id"), F.col("name").alias("district"))
    partners = src.prime_partners.select("partner_code", "prime_partner")
    return (
        sites.join(districts, sites.parent_district == districts.location_id, "inner")
        .join(partners, "partner_code", "inner")
        .select(
            "site_id",
            facility_key("site_name").alias("facility_name"),
            "district",
            "prime_partner",
        )
    )


def attach_site(df: DataFrame, dim: DataFrame, person: str = "person_id") -> DataFrame:
    """Add the facility and geo of each row's patient; rows of unlocated patients drop out.

    The key is computed from the patient id, so no patient table is read.  ``dim`` should
    come from ``bounded_broadcast`` so that the join runs map-side with no shuffle of ``df``.
    """
    d = dim.select(F.col("site_id").alias("__site"), "site_id", *GEO)
    return df.join(d, site_key(F.col(person)) == d["__site"], "inner").drop("__site")


def located_patients(src: Sources, dim: DataFrame | None = None) -> DataFrame:
    """Each distinct patient of the encounters with the facility its id encodes."""
    dim = bounded_broadcast(site_dimension(src)) if dim is None else dim
    people = src.encounters.select("person_id").distinct()
    return attach_site(people, dim).select("person_id", "site_id", *GEO)


def booking_rows(
    src: Sources,
    due_from: dt.date | None = None,
    due_to: dt.date | None = None,
    codes: Codes = CODES,
) -> DataFrame:
    """Appointment-encounter join rows of the next-visit concept, with the raw due time.

    Columns person_id, encounter_id, booked_on, due_on, due_at; not de-duplicated, so that
    consumers that aggregate anyway skip a separate distinct.  ``due_from``/``due_to``
    restrict the due day and are pushed into the appointment scan.
    """
    appts = live(src.appointments).filter(F.col("concept_id") == codes.next_visit)
    if due_from is not None or due_to is not None:
        appts = appts.filter(day_between("appointment_date", due_from, due_to))
    appts = appts.select(
        "encounter_id",
        calendar_day("appointment_date").alias("due_on"),
        F.col("appointment_date").alias("due_at"),
    )
    encounters = live(src.encounters).filter(F.col("program_id") == codes.program)
    if due_from is None and due_to is None:
        encounters = encounters.select("encounter_id", "person_id", "visit_date")
        encounters = src.spread_history(encounters, "encounters", "encounter_id")
    else:
        # Few encounters booked an appointment in the window.  As a semi join, the others can be
        # left out before the shuffle: by a broadcast of the ids or by Spark's runtime filters.
        encounters = encounters.join(appts.select("encounter_id"), "encounter_id", "left_semi")
        appts = src.spread(appts, "encounters", "encounter_id")
    # Rows with the same encounter_id are copies, so one row per encounter loses nothing.
    # Collapsing them first keeps a much-copied encounter from multiplying with each copy of its
    # appointments in the join, and the aggregate is keyed like the join, so this side is
    # shuffled once.
    encs = encounters.groupBy("encounter_id").agg(
        F.min("person_id").alias("person_id"),
        F.min(calendar_day("visit_date")).alias("booked_on"),
    )
    return appts.join(encs, "encounter_id", "inner").select(
        "person_id", "encounter_id", "booked_on", "due_on", "due_at"
    )


def bookings(
    src: Sources,
    due_from: dt.date | None = None,
    due_to: dt.date | None = None,
    codes: Codes = CODES,
) -> DataFrame:
    """Scheduled next-visit appointments: (person_id, encounter_id, booked_on, due_on).

    A live appointment of the next-visit concept on a live encounter of the programme, any
    encounter type, one row per distinct combination.  Without a due window all bookings of
    all time are returned, NULL due dates included.
    """
    return (
        booking_rows(src, due_from, due_to, codes)
        .select("person_id", "encounter_id", "booked_on", "due_on")
        .distinct()
    )


def attendances(
    src: Sources,
    first: dt.date | None = None,
    last: dt.date | None = None,
    codes: Codes = CODES,
) -> DataFrame:
    """Patient-days with a live clinical visit of the programme: (person_id, visit_day).

    Repeated rows and several visits on one day collapse to one row; the distinct runs as a
    partial aggregate on each scan partition first, so a patient with very many rows sends
    at most one row per day and partition through the shuffle.  Only the whole history of a
    large table is dealt by patient and day before that, so that each task holds a small,
    even share of the patient-days.
    """
    encs = live(src.encounters).filter(
        (F.col("program_id") == codes.program) & (F.col("encounter_type_id") == codes.visit)
    )
    if first is not None or last is not None:
        encs = encs.filter(day_between("visit_date", first, last))
    days = encs.select("person_id", calendar_day("visit_date").alias("visit_day"))
    if first is None:
        days = src.spread_history(days, "encounters", "person_id", "visit_day")
    return days.distinct()


def demographics(src: Sources, as_of: dt.date, other_label: str = "NA") -> DataFrame:
    """Gender label, completed age at ``as_of`` and age band of every people row."""
    p = src.people
    age = age_years("birthdate", as_of)
    return p.select(
        "person_id",
        gender_label("gender", other_label).alias("gender"),
        age.alias("patient_age"),
        age_bracket("birthdate", age).alias("age_bracket"),
        "voided",
    )


def sync_successes(src: Sources, period: Period, codes: Codes = CODES) -> DataFrame:
    """Registered site ids whose pull succeeded on the day before the run date.

    The day filter reaches the log scan as a timestamp range; the register of sync sites is
    facility-sized and joined by name ignoring case and trailing blanks.
    """
    logs = src.sync_logs.filter(
        day_between("created_at", period.yesterday, period.yesterday)
        & status_succeeded("status", codes.sync_marker)
    ).select(sync_name_key("site_name").alias("name_key"))
    registered = src.sync_sites.select("site_id", sync_name_key("name").alias("name_key"))
    return logs.join(registered, "name_key", "inner").select("site_id").distinct()


def synced_sites(src: Sources, period: Period, codes: Codes = CODES) -> DataFrame:
    """Facility names whose nightly pull succeeded yesterday, trailing blanks removed."""
    ok = sync_successes(src, period, codes)
    sites = src.sites.select("site_id", "site_name")
    return (
        ok.join(sites, "site_id", "inner")
        .select(facility_key("site_name").alias("site_name"))
        .distinct()
    )


def synced_facilities(src: Sources, days: Iterable[dt.date], codes: Codes = CODES) -> DataFrame:
    """The synced facilities of several run dates in one pass: run_date, facility_name."""
    days = sorted(days)
    logs = src.sync_logs.filter(
        day_between("created_at", Period.of(days[0]).yesterday, Period.of(days[-1]).yesterday)
        & status_succeeded("status", codes.sync_marker)
    )
    logs = logs.select(sync_name_key("site_name").alias("name_key"), F.date_add(calendar_day("created_at"), 1).alias("run_date"))
    registered = src.sync_sites.select("site_id", sync_name_key("name").alias("name_key"))
    return (
        logs.filter(F.col("run_date").isin(days))
        .join(registered, "name_key")
        .join(src.sites.select("site_id", facility_key("site_name").alias("facility_name")), "site_id")
        .select("run_date", "facility_name")
        .distinct()
    )


def keep_synced(df: DataFrame, synced: DataFrame, column: str = "facility_name") -> DataFrame:
    """Rows whose facility name is in the synced list (a semi join; NULL names ignored).

    ``synced`` should come from ``bounded_broadcast`` so the semi join runs map-side.
    """
    names = synced.filter(F.col("site_name").isNotNull()).select(F.col("site_name").alias("__n"))
    return df.join(names, F.col(column) == names["__n"], "left_semi")
