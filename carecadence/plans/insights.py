"""Further reports over the same sources: exits, tracing gaps, sync health, data quality,
follow-up outcomes, dashboard roll-ups and approximate summaries.

The same rules hold as in the core reports: patient-keyed inputs are reduced to one row per
patient and day before they join, facility-sized frames are broadcast after a size check,
and only calendar- or facility-bounded groups are ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.expressions import (
    calendar_day,
    facility_key,
    site_key,
    status_succeeded,
    sync_name_key,
)
from carecadence.operators.clinical import GEO, attach_site, bookings
from carecadence.operators.components import connected_components
from carecadence.operators.relational import asof_min, bounded_broadcast, live, null_safe_join, union_all
from carecadence.plans import cohorts, overdue, summaries
from carecadence.plans.context import Run
from carecadence.sources.reader import Sources
from carecadence.sources.store import ReportStore

DIED = "patient died"
TRANSFERRED = "transferred out"


# -- exits and tracing -------------------------------------------------------------------
def care_exits(run: Run) -> DataFrame:
    """Located patients who died or transferred out in [Q, Y], with the first such day."""
    p, c = run.period, run.codes
    deaths = live(run.src.outcomes).filter(F.col("concept_id").isin(*c.deaths)).select(
        "person_id", calendar_day("start_date").alias("day"), F.lit(DIED).alias("exit_type")
    )
    transfers = live(run.src.encounters).filter(
        F.col("encounter_type_id").isin(*c.transfers)
    ).select(
        "person_id", calendar_day("visit_date").alias("day"), F.lit(TRANSFERRED).alias("exit_type")
    )
    exits = (
        deaths.unionByName(transfers)
        .filter(F.col("day").between(F.lit(p.quarter_start), F.lit(p.yesterday)))
        .groupBy("person_id", "exit_type")
        .agg(F.min("day").alias("exit_day"))
    )
    return attach_site(exits, run.site_dim()).select(*GEO, "person_id", "exit_type", "exit_day")


def identifier_gaps(run: Run) -> DataFrame:
    """Missed patients per facility without, or with several, live pseudonyms."""
    per_person = (
        overdue.live_identifiers(run)
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("__ids"))
    )
    n = F.coalesce(F.col("__ids"), F.lit(0))
    return (
        cohorts.missed_patients(run)
        .join(per_person, "person_id", "left")
        .groupBy(*GEO)
        .agg(
            F.count(F.lit(1)).alias("missed_patients"),
            F.count_if(n == 0).alias("without_identifier"),
            F.count_if(n >= 2).alias("with_several"),
        )
    )


def patient_timeline(run: Run) -> DataFrame:
    """One row per located patient: sorted attendance days and sorted bookings.

    Both lists are built from rows already reduced to distinct days and (booking, due)
    pairs, so even a patient with a huge number of source rows yields calendar-sized lists.
    """
    att = run.attendance_days(None, None)
    visits = att.groupBy("person_id").agg(F.sort_array(F.collect_list("visit_day")).alias("visits"))
    pairs = run.booking_rows().select("person_id", "booked_on", "due_on").distinct()
    booked = pairs.groupBy("person_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("booked_on", F.col("due_on").isNull().alias("__late"), "due_on")
            )
        ).alias("__b")
    )
    empty_dates = F.array().cast("array<date>")
    empty_pairs = F.array().cast("array<struct<booked_on:date,due_on:date>>")
    both = visits.join(booked, "person_id", "full_outer")
    return attach_site(both, run.site_dim()).select(
        "person_id",
        "facility_name",
        F.coalesce("visits", empty_dates).alias("visits"),
        F.coalesce(
            F.transform(
                "__b",
                lambda x: F.struct(x["booked_on"].alias("booked_on"), x["due_on"].alias("due_on")),
            ),
            empty_pairs,
        ).alias("bookings"),
    )


# -- sync health -------------------------------------------------------------------------
def sync_reliability(run: Run) -> DataFrame:
    """Pull attempts and successes per registered site and log day."""
    registered = bounded_broadcast(
        run.src.sync_sites.select("site_id", sync_name_key("name").alias("__k"))
    )
    logs = run.src.sync_logs.select(
        sync_name_key("site_name").alias("__k"),
        calendar_day("created_at").alias("log_day"),
        status_succeeded("status", run.codes.sync_marker).alias("__ok"),
    )
    return (
        logs.join(registered, "__k", "inner")
        .groupBy("site_id", "log_day")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("__ok").alias("successes"))
        .withColumn("succeeded", F.col("successes") > 0)
    )


def unsynced_site_streaks(run: Run) -> DataFrame:
    """Per facility, the last successful pull on or before Y and the days since."""
    y = F.lit(run.period.yesterday)
    last = (
        sync_reliability(run)
        .filter(F.col("succeeded") & (F.col("log_day") <= y))
        .groupBy("site_id")
        .agg(F.max("log_day").alias("last_success_day"))
    )
    registered = run.src.sync_sites.select("site_id").distinct().withColumn("registered", F.lit(True))
    return (
        run.src.sites.select("site_id", facility_key("site_name").alias("site_name"))
        .join(registered, "site_id", "left")
        .join(last, "site_id", "left")
        .select(
            "site_id",
            "site_name",
            F.coalesce("registered", F.lit(False)).alias("registered"),
            "last_success_day",
            F.datediff(y, F.col("last_success_day")).alias("days_stale"),
        )
    )


def sync_outage_periods(run: Run, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive nights without a successful pull.

    Failed runs are the gaps between consecutive successful days of a site, found with a
    lag over the site's success days (calendar-bounded), so no day-by-site grid is built.
    """
    y = run.period.yesterday
    # The first logged night of any site: one value, computed by a distributed aggregate.
    d0 = run.src.sync_logs.agg(F.min(calendar_day("created_at"))).first()[0]
    ok_days = (
        sync_reliability(run)
        .filter(F.col("succeeded") & (F.col("log_day") <= F.lit(y)))
        .select("site_id", "log_day")
    )
    sites = run.src.sync_sites.select("site_id").distinct()
    # Each site's success days plus a sentinel day after Y closes the last gap.
    marks = ok_days.unionByName(
        sites.select("site_id", F.lit(y + dt.timedelta(days=1)).alias("log_day"))
    )
    w = Window.partitionBy("site_id").orderBy("log_day")
    gaps = (
        marks.withColumn("__prev", F.lag("log_day").over(w))
        .select(
            "site_id",
            F.coalesce(F.date_add("__prev", 1), F.lit(d0)).alias("outage_start"),
            F.date_sub("log_day", 1).alias("outage_end"),
        )
    )
    return gaps.withColumn(
        "days", F.datediff("outage_end", "outage_start") + 1
    ).filter(F.col("days") >= min_days)


# -- data entry and follow-up -------------------------------------------------------------
def late_entry_audit(run: Run) -> DataFrame:
    """How many days after the visit clinical visits are entered, per facility and month."""
    c = run.codes
    enc = (
        live(run.src.encounters)
        .filter((F.col("program_id") == c.program) & (F.col("encounter_type_id") == c.visit))
        .select(
            "encounter_id",
            "person_id",
            calendar_day("visit_date").alias("__day"),
            calendar_day("date_created").alias("__entered"),
        )
        .distinct()
    )
    lag = F.datediff("__entered", "__day")
    return (
        attach_site(enc, run.site_dim())
        .withColumn("__lag", lag)
        .groupBy(*GEO, F.trunc("__day", "month").alias("visit_month"))
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_if(F.col("__lag") <= 0).alias("same_day"),
            F.count_if(F.col("__lag").between(1, 7)).alias("within_week"),
            F.count_if(F.col("__lag").between(8, 30)).alias("within_month"),
            F.count_if(F.col("__lag") > 30).alias("later"),
            F.max("__lag").cast("int").alias("max_lag_days"),
        )
    )


def booking_outcomes(run: Run) -> DataFrame:
    """For each booking before T, the next attendance after it and how late it came.

    The next attendance is found with an as-of join: one pass over each patient's days, latest
    first.
    """
    t = run.period.as_of
    bk = bookings(run.src, codes=run.codes).filter(
        F.col("due_on").isNotNull() & (F.col("booked_on") < F.lit(t))
    )
    att = run.attendance_days(None, t - dt.timedelta(days=1)).withColumn("booked_on", F.col("visit_day"))
    out = asof_min(bk, att, "person_id", "booked_on", "visit_day", "next_visit")
    days_late = F.when(
        F.col("next_visit").isNotNull(), F.datediff("next_visit", "due_on")
    ).when(F.col("due_on") < F.lit(t), F.datediff(F.lit(t - dt.timedelta(days=1)), "due_on"))
    return out.withColumn("days_late", days_late.cast("int")).select(
        "person_id",
        "encounter_id",
        "booked_on",
        "due_on",
        "next_visit",
        "days_late",
        (F.col("next_visit").isNotNull() & (F.col("days_late") <= 0)).alias("kept"),
        (F.col("days_late") > 28).alias("lost"),
    )


def appointment_interval_mix(run: Run) -> DataFrame:
    """Booking lead times per facility and booking month, with the lower median."""
    bk = attach_site(bookings(run.src, codes=run.codes), run.site_dim())
    lead = F.datediff("due_on", "booked_on")
    return (
        bk.withColumn("__lead", lead)
        .groupBy(*GEO, F.trunc("booked_on", "month").alias("booked_month"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count_if(F.col("due_on").isNull()).alias("null_due"),
            F.count_if(F.col("__lead") < 0).alias("negative"),
            F.count_if(F.col("__lead").between(0, 35)).alias("up_to_35"),
            F.count_if(F.col("__lead").between(36, 63)).alias("up_to_63"),
            F.count_if(F.col("__lead").between(64, 98)).alias("up_to_98"),
            F.count_if(F.col("__lead") > 98).alias("over_98"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY __lead)").cast("int").alias("median_lead"),
        )
    )


def patient_record_linkage(run: Run) -> DataFrame:
    """Groups of patient ids that share a normalised live pseudonym, directly or in steps.

    Each id is linked to the smallest id with the same pseudonym, so a pseudonym shared by
    many ids yields one link per id; the groups are the connected components.
    """
    held = (
        live(run.src.de_identified_identifiers)
        .select("person_id", F.upper(F.trim("identifier")).alias("ident"))
        .filter(F.col("ident").isNotNull())
        .distinct()
    )
    least = held.groupBy("ident").agg(F.min("person_id").alias("least"))
    groups = connected_components(run.spark, held.join(least, "ident").select("person_id", "least"))
    labels = (
        held.select("person_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "person_id"), "person_id", "left")
        .select("person_id", F.coalesce("component", "person_id").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("person_id", "group_id", "group_size")


# -- dashboard roll-ups ------------------------------------------------------------------
def facility_overdue_ranking(run: Run, k: int = 10) -> DataFrame:
    """Facilities ranked by identifiers overdue more than 28 days yesterday (ties kept).

    The ranking window runs over one row per facility, a facility-bounded input.
    """
    keys = ["district", "facility_name", "partner"]
    per = overdue.overdue_snapshot(run).groupBy(*keys).agg(
        F.count_if(F.col("number_of_days_overdue") > 28).alias("long_overdue"),
        F.count(F.lit(1)).alias("overdue"),
    ).filter(F.col("long_overdue") > 0)
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("long_overdue"))))
    return ranked.filter(F.col("rank") <= k).select(*keys, "long_overdue", "overdue", F.col("rank").cast("int"))


def facility_day_scorecard(run: Run) -> DataFrame:
    """Due, missed, unscheduled and reason counts per day and facility, 0 where absent.

    The three summaries are stacked with zero-filled columns and summed per key, which
    matches NULL partners with each other without a chain of outer joins.
    """
    cols = [
        "appointments_due",
        "appointments_done",
        "missed_appointments",
        "visits_with_no_appt_in_q",
        "total_vwa",
        "incomplete_visits",
        "transferred_out",
        "deceased",
    ]

    def frame(df: DataFrame, day: str) -> DataFrame:
        return df.select(
            F.col(day).alias("day"),
            *GEO,
            *[(F.col(c) if c in df.columns else F.lit(0)).cast("bigint").alias(c) for c in cols],
            F.lit(1).alias("__n"),
        )

    stacked = union_all(
        [
            frame(summaries.attendance_summary(run), "appointment_date"),
            frame(cohorts.unscheduled_visit_counts(run), "visit_date"),
            frame(summaries.missed_reason_summary(run), "date_of_incident"),
        ]
    )
    return stacked.groupBy("day", *GEO).agg(*[F.sum(c).alias(c) for c in cols])


def partner_district_rollup(run: Run) -> DataFrame:
    """Quarter-to-date totals per partner and district, with overdue identifiers."""
    att = summaries.attendance_summary(run).select(
        "prime_partner",
        "district",
        "appointments_due",
        "appointments_done",
        "missed_appointments",
        F.col("facility_name").alias("__facility"),
        F.lit(0).cast("bigint").alias("__overdue"),
    )
    over = overdue.overdue_snapshot(run).select(
        F.col("partner").alias("prime_partner"),
        "district",
        *[F.lit(0).cast("bigint").alias(c) for c in ("appointments_due", "appointments_done", "missed_appointments")],
        F.lit(None).cast("string").alias("__facility"),
        F.lit(1).cast("bigint").alias("__overdue"),
    )
    return att.unionByName(over).groupBy("prime_partner", "district").agg(
        F.sum("appointments_due").alias("appointments_due"),
        F.sum("appointments_done").alias("appointments_done"),
        F.sum("missed_appointments").alias("missed_appointments"),
        F.count_distinct("__facility").alias("facilities"),
        F.sum("__overdue").alias("overdue_identifiers"),
    )


def missed_rate_by_demographics(run: Run) -> DataFrame:
    """Share of due patients who missed, by age band and gender."""
    due = cohorts.appointments_due(run).select("person_id", "age_bracket", "gender").distinct()
    missed = cohorts.missed_patients(run).select("person_id").withColumn("__m", F.lit(1))
    return (
        due.join(missed, "person_id", "left")
        .groupBy("age_bracket", "gender")
        .agg(
            F.count(F.lit(1)).alias("patients_due"),
            F.count("__m").alias("patients_missed"),
        )
        .withColumn("missed_rate", F.col("patients_missed") / F.col("patients_due"))
    )


def history_restatement(run: Run, cutoff: dt.datetime, days: int | None = None) -> DataFrame:
    """Per report date, how the overdue history changes when encounters entered after
    ``cutoff`` are included, compared as multisets of whole rows."""
    earlier_src = run.src.replace(
        encounters=run.src.encounters.filter(
            F.col("date_created") <= F.lit(cutoff).cast("timestamp_ntz")
        )
    )
    before = overdue.overdue_history(Run(earlier_src, run.period, run.codes), days)
    after = overdue.overdue_history(run, days)
    cols = before.columns
    tagged = before.select(*cols, F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select(*cols, F.lit(0).alias("__b"), F.lit(1).alias("__a"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__b").alias("b"), F.sum("__a").alias("a"))
    return per_row.groupBy("report_date").agg(
        F.sum("b").cast("bigint").alias("rows_before"),
        F.sum("a").cast("bigint").alias("rows_after"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).cast("bigint").alias("removed"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).cast("bigint").alias("added"),
    )


# -- approximate summaries ---------------------------------------------------------------
def approx_patients_per_facility_month(run: Run, lg_k: int = 14) -> DataFrame:
    """Exact encounters and estimated distinct patients per facility and month.

    Copies of an encounter are removed first, so a plain count runs beside the sketch and both
    are partial aggregates.  Patients are counted with a DataSketches HLL sketch (``hll_sketch_agg``): small groups
    are counted exactly from the sketch's coupon list, large ones with about 0.8 % relative
    error at ``lg_k`` 14, in a few kilobytes of state per group.
    """
    enc = live(run.src.encounters).filter(F.col("program_id") == run.codes.program).select(
        "encounter_id", "person_id", F.trunc(calendar_day("visit_date"), "month").alias("month")
    ).distinct()
    return (
        attach_site(enc, run.site_dim())
        .groupBy(*GEO, "month")
        .agg(
            F.count("encounter_id").alias("encounters"),
            F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k))
            .cast("double")
            .alias("patients_estimate"),
        )
    )


def approx_overdue_quantiles(run: Run, days: int | None = None, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of days overdue per report date (rank error 1/accuracy)."""
    return overdue.prune_unsynced_history(run, days).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("number_of_days_overdue", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("number_of_days_overdue", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def overdue_review_sample(run: Run, fraction: float = 0.05, seed: int = 17) -> DataFrame:
    """A uniform sample without replacement of yesterday's overdue rows per facility.

    Each row gets a seeded hash as a random key; the sample of a facility is its ``s``
    smallest keys.  An approximate quantile of the keys (partial aggregates, no group is
    gathered) gives a threshold that keeps at least ``s`` and about ``s`` rows per facility,
    and only those candidates are ranked exactly, so the ranking holds a sample-sized set.
    """
    keys = ["district", "facility_name", "partner"]
    accuracy = 10_000
    snap = overdue.overdue_snapshot(run)
    rows = snap.withColumn(
        "__u", F.xxhash64(F.lit(seed), *[F.col(c) for c in snap.columns])
    )
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__m"))
    stats = stats.withColumn(
        "__s", F.greatest(F.lit(1), F.ceil(F.col("__m") * F.lit(fraction))).cast("long")
    ).withColumn(
        "__q", F.least(F.lit(1.0), (F.col("__s") + F.col("__m") / accuracy + 1) / F.col("__m"))
    )
    # Per-facility quantile levels differ, so the keys' quantiles are taken on a fixed grid
    # and each facility reads the first grid point at or above its level.
    grid = [i / 200 for i in range(1, 201)]
    quant = rows.groupBy(*keys).agg(F.percentile_approx("__u", grid, accuracy).alias("__grid"))
    cut = null_safe_join(quant, stats, keys, "inner").select(
        *keys,
        "__s",
        F.element_at(
            "__grid",
            F.least(F.lit(len(grid)), F.ceil(F.col("__q") * len(grid)).cast("int") + 1),
        ).alias("__t"),
    )
    candidates = null_safe_join(rows, cut, keys, "inner").filter(F.col("__u") <= F.col("__t"))
    w = Window.partitionBy(*keys).orderBy("__u", *snap.columns)
    return (
        candidates.withColumn("__r", F.row_number().over(w))
        .filter(F.col("__r") <= F.col("__s"))
        .select(*snap.columns)
    )


# -- data quality ------------------------------------------------------------------------
QUARANTINE_TABLES = ("encounters", "appointments", "people", "de_identified_identifiers")


def quarantined_rows(run: Run) -> DataFrame:
    """Source rows that can never enter a report: table_name, reason, row (as JSON), copies.

    ``copies`` is how many stored rows the line stands for (extra copies of a repeated row
    are one line).  Repeats are found by grouping on all columns, so no group is gathered.
    """
    src = run.src
    parts = []
    for name in QUARANTINE_TABLES:
        df = src.table(name)
        cols = df.columns
        reps = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
        parts.append(
            reps.select(
                F.lit(name).alias("table_name"),
                F.lit("repeated_row").alias("reason"),
                F.to_json(F.struct(*cols)).alias("row"),
                (F.col("__n") - 1).alias("copies"),
            )
        )

    def tag(name: str, df: DataFrame, reason: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("table_name"),
            F.lit(reason).alias("reason"),
            F.to_json(F.struct(*src.table(name).columns)).alias("row"),
            F.lit(1).cast("bigint").alias("copies"),
        )

    for name in ("encounters", "appointments", "people"):
        parts.append(tag(name, src.table(name).filter(F.col("voided").isNull()), "null_voided"))
    appts = src.appointments
    parts.append(tag("appointments", appts.filter(F.col("appointment_date").isNull()), "null_due_date"))
    enc_ids = src.encounters.select("encounter_id").distinct()
    parts.append(tag("appointments", appts.join(enc_ids, "encounter_id", "left_anti"), "orphan_appointment"))
    # Copies of an encounter are identical, so one booking day per encounter id; every
    # stored appointment row (copies included) is tested on its own.
    enc_days = src.encounters.select(
        "encounter_id", calendar_day("visit_date").alias("__booked")
    ).distinct()
    early = appts.join(enc_days, "encounter_id").filter(
        F.col("appointment_date").isNotNull()
        & (calendar_day("appointment_date") < F.col("__booked"))
    ).select(*appts.columns)
    parts.append(tag("appointments", early, "due_before_booking"))
    sites = bounded_broadcast(src.sites.select(F.col("site_id").alias("__site")))
    enc = src.encounters
    unknown = enc.join(sites, site_key("person_id") == F.col("__site"), "left_anti")
    parts.append(tag("encounters", unknown, "unknown_site"))
    return union_all(parts)


def clean_sources(run: Run) -> Sources:
    """The run's sources without the rows that ``quarantined_rows`` lists."""
    src = run.src
    enc, appts = src.encounters.distinct(), src.appointments.distinct()
    sites = bounded_broadcast(src.sites.select(F.col("site_id").alias("__site")).distinct())
    booked = src.encounters.groupBy("encounter_id").agg(F.max(calendar_day("visit_date")).alias("__booked"))
    due = calendar_day("appointment_date")
    return src.replace(
        encounters=enc.filter(F.col("voided").isNotNull()).join(sites, site_key("person_id") == F.col("__site"), "left_semi"),
        appointments=appts.filter(F.col("voided").isNotNull() & F.col("appointment_date").isNotNull())
        .join(booked, "encounter_id")
        .filter(F.coalesce(due >= F.col("__booked"), F.lit(True)))
        .select(*appts.columns),
        people=src.people.distinct().filter(F.col("voided").isNotNull()),
        de_identified_identifiers=src.de_identified_identifiers.distinct(),
    )


def quarantine(run: Run, target: str) -> DataFrame:
    """Write the quarantined rows as table ``quarantined_rows`` of the store at ``target``;
    returns how many there are per table and reason."""
    store = ReportStore(run.spark, target)
    written = store.read_entry(store.publish("quarantined_rows", quarantined_rows(run), run.period.as_of))
    return written.groupBy("table_name", "reason").agg(
        F.sum("copies").cast("bigint").alias("row_count")
    )
