"""Runnable reports: each function reads the source tables in ``source_dir`` and returns
the report's DataFrame for one run date.

``source_dir`` is a folder holding one Parquet table per source (``encounters.parquet``,
``appointments.parquet``, ...).  Dates may be ``datetime.date`` or ISO strings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carecadence.config import DEFAULT_AS_OF, Period
from carecadence.operators import clinical
from carecadence.plans import cohorts, overdue, summaries
from carecadence.plans.context import Run
from carecadence.sources.reader import Sources, source_summary

DateLike = dt.date | str


def _run(spark: SparkSession, source_dir: str, as_of: DateLike) -> Run:
    return Run.open(spark, source_dir, as_of)


# -- building blocks ----------------------------------------------------------------------
def load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored and live per source table, read with the declared schemas."""
    return source_summary(Sources(spark, source_dir))


def site_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.site_dimension(Sources(spark, source_dir)).select(
        "site_id", "facility_name", "district", "prime_partner"
    )


def located_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.located_patients(Sources(spark, source_dir))


def bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.bookings(Sources(spark, source_dir))


def attendances(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.attendances(Sources(spark, source_dir))


def patient_demographics(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, other_label: str = "NA"
) -> DataFrame:
    return clinical.demographics(Sources(spark, source_dir), Period.of(as_of).as_of, other_label)


def synced_sites(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return clinical.synced_sites(Sources(spark, source_dir), Period.of(as_of))


def report_calendar(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.report_calendar(_run(spark, source_dir, as_of))


# -- cohorts ------------------------------------------------------------------------------
def appointments_due(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.appointments_due(_run(spark, source_dir, as_of))


def visits_in_quarter(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.visits_in_quarter(_run(spark, source_dir, as_of))


def early_visits(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.early_visits(_run(spark, source_dir, as_of))


def visits(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.visits(_run(spark, source_dir, as_of))


def unscheduled_visits(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.unscheduled_visits(_run(spark, source_dir, as_of))


def unscheduled_visit_counts(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.unscheduled_visit_counts(_run(spark, source_dir, as_of))


def reporting_facilities(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.reporting_facilities(_run(spark, source_dir, as_of))


def missed_patients(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.missed_patients(_run(spark, source_dir, as_of))


def missed_appointment_counts(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return cohorts.missed_appointment_counts(_run(spark, source_dir, as_of))


# -- overdue lists ------------------------------------------------------------------------
def overdue_snapshot(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return overdue.overdue_snapshot(_run(spark, source_dir, as_of))


def overdue_on_date(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    report_date: DateLike | None = None,
) -> DataFrame:
    """The overdue list on ``report_date`` (default: 14 days before the run date)."""
    run = _run(spark, source_dir, as_of)
    r = run.period.days_before(14) if report_date is None else Period.of(report_date).as_of
    return overdue.overdue_on_date(run, r)


def overdue_history(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    return overdue.overdue_history(_run(spark, source_dir, as_of), days)


def overdue_intervals(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    return overdue.overdue_intervals(_run(spark, source_dir, as_of), days)


def prune_unsynced_history(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    return overdue.prune_unsynced_history(_run(spark, source_dir, as_of), days)


# -- summaries ----------------------------------------------------------------------------
def attendance_summary(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return summaries.attendance_summary(_run(spark, source_dir, as_of))


def missed_reason_events(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return summaries.missed_reason_events(_run(spark, source_dir, as_of))


def missed_reason_summary(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return summaries.missed_reason_summary(_run(spark, source_dir, as_of))


def overdue_bucket_summary(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    return summaries.overdue_bucket_summary(_run(spark, source_dir, as_of), days)


def appointment_demographics(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return summaries.appointment_demographics(_run(spark, source_dir, as_of))


def visit_demographics(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    return summaries.visit_demographics(_run(spark, source_dir, as_of))


# -- jobs that write ----------------------------------------------------------------------
def _target(spark: SparkSession, target: str | None, purpose: str) -> str:
    from carecadence.session import default_store_root, scratch_path

    if target is not None:
        return target
    return default_store_root(spark) if purpose == "reports" else scratch_path(spark, purpose)


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    days: int = 30,
    target: str | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Rebuild the fourteen reporting tables for ``as_of`` into the store
    at ``target`` (default: ``reports`` under the shared folder) and return their sizes.

    With ``quarantine``, bad source rows are first written to table ``quarantined_rows`` there
    and the reports are built from the others.
    """
    from carecadence.plans import insights
    from carecadence.plans.refresh import refresh

    run = _run(spark, source_dir, as_of)
    root = _target(spark, target, "reports")
    if quarantine:
        insights.quarantine(run, root)
        run = Run(insights.clean_sources(run), run.period, run.codes)
    return refresh(run, root, days)


def resume_refresh(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    days: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Finish an interrupted refresh: tables already published for the same run date,
    depth and input files are kept, the rest are rebuilt."""
    from carecadence.plans.refresh import refresh

    return refresh(_run(spark, source_dir, as_of), _target(spark, target, "reports"), days, reuse=True)


def catalog_refresh(
    spark: SparkSession, source: str, reporting: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """The daily refresh between two databases of the catalog.

    The source tables are read by name from database ``source``.  The fourteen reporting tables
    become plain tables of database ``reporting``, which any reader can select from at any time.
    Returns, for each column published, how many rows have a value and how many values differ.
    """
    from carecadence.operators.relational import union_all
    from carecadence.plans.refresh import PUBLISHED, refresh
    from carecadence.session import materialize
    from carecadence.sources.reader import column_profile
    from carecadence.sources.store import NamedTables

    store = NamedTables(spark, reporting)
    refresh(Run(Sources.named(spark, source), Period.of(as_of)), store, days, full_history=False)
    profiles = union_all([column_profile(store.read(name), name) for name in PUBLISHED])
    return materialize(spark, profiles.drop("characters"), "published-columns")


def copy_synced_sites(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Publish the synced-site list as table ``synced_sites`` of the store at ``target``,
    replacing the previous copy, and return the rows now current there."""
    from carecadence.sources.store import ReportStore

    run = _run(spark, source_dir, as_of)
    store = ReportStore(spark, _target(spark, target, "reports"))
    entry = store.publish("synced_sites", clinical.synced_sites(run.src, run.period), run.period.as_of)
    return store.read_entry(entry)


def dashboard_export(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """The attendance summary in dashboard order, also written as one ordered CSV file.

    The summary is bounded by days of a quarter times facilities, so one writer task is
    enough for the single file the dashboard loads.
    """
    summary = summaries.attendance_summary(_run(spark, source_dir, as_of))
    ordered = summaries.dashboard_order(summary.repartition(1))
    path = _target(spark, target, "dashboard-export")
    ordered.write.mode("overwrite").option("header", True).csv(path)
    return ordered


def history_archive_merge(
    spark: SparkSession,
    source_dir: str,
    run_dates: tuple[DateLike, ...] = ("2024-03-10", "2024-03-20", "2024-04-05"),
    days: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Apply runs ``run_dates`` in order to the overdue archive at ``target`` (default: a
    new empty archive) and return the archive after the last run."""
    from carecadence.plans.refresh import archive_merge, read_archive

    root = _target(spark, target, "overdue-archive")
    for day in run_dates:
        archive_merge(_run(spark, source_dir, day), root, days)
    return read_archive(spark, root)


# -- further reports ----------------------------------------------------------------------
def care_exits(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.care_exits(_run(spark, source_dir, as_of))


def identifier_gaps(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.identifier_gaps(_run(spark, source_dir, as_of))


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.patient_timeline(_run(spark, source_dir, DEFAULT_AS_OF))


def sync_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.sync_reliability(_run(spark, source_dir, DEFAULT_AS_OF))


def unsynced_site_streaks(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.unsynced_site_streaks(_run(spark, source_dir, as_of))


def sync_outage_periods(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.sync_outage_periods(_run(spark, source_dir, as_of))


def late_entry_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.late_entry_audit(_run(spark, source_dir, DEFAULT_AS_OF))


def booking_outcomes(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.booking_outcomes(_run(spark, source_dir, as_of))


def appointment_interval_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.appointment_interval_mix(_run(spark, source_dir, DEFAULT_AS_OF))


def patient_record_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.patient_record_linkage(_run(spark, source_dir, DEFAULT_AS_OF))


def facility_overdue_ranking(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    from carecadence.plans import insights

    return insights.facility_overdue_ranking(_run(spark, source_dir, as_of), k)


def facility_day_scorecard(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.facility_day_scorecard(_run(spark, source_dir, as_of))


def partner_district_rollup(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import insights

    return insights.partner_district_rollup(_run(spark, source_dir, as_of))


def missed_rate_by_demographics(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF
) -> DataFrame:
    from carecadence.plans import insights

    return insights.missed_rate_by_demographics(_run(spark, source_dir, as_of))


def retention_trend_backfill(
    spark: SparkSession,
    source_dir: str,
    start: DateLike = "2024-03-14",
    end: DateLike = "2024-03-20",
) -> DataFrame:
    from carecadence.plans import trends

    run = _run(spark, source_dir, start)
    return trends.retention_trend_backfill(run, Period.of(start).as_of, Period.of(end).as_of)


def history_restatement(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    days: int = 30,
    cutoff: dt.datetime | str | None = None,
) -> DataFrame:
    """Changes to the overdue history from encounters entered after ``cutoff`` (default:
    midnight seven days before the run date)."""
    from carecadence.plans import insights

    run = _run(spark, source_dir, as_of)
    if cutoff is None:
        c = dt.datetime.combine(run.period.days_before(7), dt.time())
    elif isinstance(cutoff, str):
        c = dt.datetime.fromisoformat(cutoff)
    else:
        c = cutoff
    return insights.history_restatement(run, c, days)


def quarantine_bad_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write rows that can never enter a report to table ``quarantined_rows`` of the store at
    ``target`` and count them; ``daily_refresh(..., quarantine=True)`` goes on without them."""
    from carecadence.plans import insights

    return insights.quarantine(_run(spark, source_dir, DEFAULT_AS_OF), _target(spark, target, "quarantine"))


def approx_patients_per_facility_month(spark: SparkSession, source_dir: str) -> DataFrame:
    from carecadence.plans import insights

    return insights.approx_patients_per_facility_month(_run(spark, source_dir, DEFAULT_AS_OF))


def approx_overdue_quantiles(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    from carecadence.plans import insights

    return insights.approx_overdue_quantiles(_run(spark, source_dir, as_of), days)


def overdue_review_sample(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    fraction: float = 0.05,
    seed: int = 17,
) -> DataFrame:
    from carecadence.plans import insights

    return insights.overdue_review_sample(_run(spark, source_dir, as_of), fraction, seed)


# -- patients in care over time -------------------------------------------------------------
def treatment_cohort_flow(spark: SparkSession, source_dir: str, as_of: DateLike = "2024-10-01") -> DataFrame:
    from carecadence.plans import retention

    return retention.treatment_cohort_flow(_run(spark, source_dir, as_of))


def retention_cohorts(spark: SparkSession, source_dir: str, as_of: DateLike = "2024-10-01") -> DataFrame:
    from carecadence.plans import retention

    return retention.retention_cohorts(_run(spark, source_dir, as_of))


def return_after_missing(spark: SparkSession, source_dir: str, as_of: DateLike = "2024-10-01") -> DataFrame:
    from carecadence.plans import retention

    return retention.return_after_missing(_run(spark, source_dir, as_of))


def tracing_worklist(
    spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF, target: str | None = None
) -> DataFrame:
    """Missed patients and what became of them, published as table ``tracing_worklist`` of the
    store at ``target``; returns the rows now current there."""
    from carecadence.plans import tracing
    from carecadence.sources.store import ReportStore, replace_table

    run = _run(spark, source_dir, as_of)
    store = ReportStore(spark, _target(spark, target, "reports"))
    return replace_table(store, "tracing_worklist", tracing.tracing_worklist(run), run.period.as_of)


def level_clinic_days(
    spark: SparkSession, source_dir: str, as_of: DateLike = "2024-07-01", days: int = 7
) -> DataFrame:
    from carecadence.plans import levelling

    return levelling.level_clinic_days(_run(spark, source_dir, as_of), days)


def public_attendance_figures(
    spark: SparkSession, source_dir: str, as_of: DateLike = "2024-10-01", target: str | None = None
) -> DataFrame:
    """Rounded patient figures, published as table ``public_attendance_figures`` of the store at
    ``target``; returns the rows now current there."""
    from carecadence.plans import publication
    from carecadence.sources.store import ReportStore, replace_table

    run = _run(spark, source_dir, as_of)
    store = ReportStore(spark, _target(spark, target, "reports"))
    return replace_table(store, "public_attendance_figures", publication.public_attendance_figures(run), run.period.as_of)


def clinic_load_forecast(spark: SparkSession, source_dir: str, as_of: DateLike = "2024-07-01") -> DataFrame:
    from carecadence.plans import forecast

    return forecast.clinic_load_forecast(_run(spark, source_dir, as_of))


def unentered_visit_chance(
    spark: SparkSession, source_dir: str, run_dates: Iterable[DateLike] | None = None
) -> DataFrame:
    """Missed patients with the chance that their visit just isn't entered yet, for each run date
    (default: the 20th of each month from October 2023 to September 2024)."""
    from carecadence.plans import unentered

    if run_dates is None:
        run_dates = [unentered.months_before(dt.date(2024, 9, 20), n) for n in range(12)]
    days = [Period.of(day).as_of for day in run_dates]
    return unentered.unentered_visit_chance(_run(spark, source_dir, max(days)), days)


# -- streaming ----------------------------------------------------------------------------
def _stream_paths(spark: SparkSession, target: str | None, purpose: str) -> tuple[str, str]:
    root = _target(spark, target, purpose)
    return f"{root}/table", f"{root}/_checkpoint"


def encounter_stream_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from carecadence.streaming import jobs as streaming

    table, checkpoint = _stream_paths(spark, target, "encounter-landing")
    return streaming.encounter_landing(spark, source_dir, table, checkpoint)


def appointment_stream_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from carecadence.streaming import jobs as streaming

    table, checkpoint = _stream_paths(spark, target, "appointment-landing")
    return streaming.appointment_landing(spark, source_dir, table, checkpoint)


def sync_log_stream_status(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from carecadence.streaming import jobs as streaming

    root, checkpoint = _stream_paths(spark, target, "sync-log-status")
    return streaming.sync_log_status(spark, source_dir, root, checkpoint)


def attendance_stream_counts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from carecadence.streaming import jobs as streaming

    root, checkpoint = _stream_paths(spark, target, "attendance-counts")
    return streaming.attendance_counts(spark, source_dir, root, checkpoint)


def late_arrival_watch(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    from carecadence.streaming import jobs as streaming

    root, checkpoint = _stream_paths(spark, target, "late-arrivals")
    return streaming.late_arrivals(spark, source_dir, root, checkpoint)


# -- models -------------------------------------------------------------------------------
def missed_appointment_risk(spark: SparkSession, source_dir: str, as_of: DateLike = "2024-09-01") -> DataFrame:
    from carecadence.plans import models

    return models.missed_appointment_risk(_run(spark, source_dir, as_of))


def sync_failure_forecast(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import models

    return models.sync_failure_forecast(_run(spark, source_dir, as_of))


def patient_visit_segments(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    from carecadence.plans import models

    return models.patient_visit_segments(_run(spark, source_dir, as_of))


def overdue_alert_stream(
    spark: SparkSession,
    source_dir: str,
    as_of: DateLike = DEFAULT_AS_OF,
    target: str | None = None,
) -> DataFrame:
    """Alerts raised as patients cross 14, 28 and 60 days overdue (see streaming.jobs)."""
    from carecadence.streaming import jobs as streaming

    return streaming.overdue_alerts(spark, source_dir, as_of, _target(spark, target, "overdue-alerts"))
