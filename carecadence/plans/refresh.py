"""The daily refresh: rebuild every reporting table for a run date.

One Spark application replaces the five sequential client calls of a classic nightly
batch.  The work is shared rather than repeated:

* bookings (the appointment-encounter join) and attendance days are computed once, written
  to a scratch folder of the run, and read back by every report, which also cuts the
  lineage of the later steps;
* each reporting table that other tables read (due list, visit list, missed patients,
  missed counts, published history) is read back from what was written;
* every table is published through a ``ReportStore``, so readers switch from the old version
  to the new one in one step; what the old ones held is cleared when all are published.

With ``reuse=True`` (``resume``) a table already published for the same run date, history
depth and input files is kept, so an interrupted refresh finishes where it stopped and ends
with exactly the tables of an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecadence.operators.clinical import attendances
from carecadence.plans import cohorts, overdue, summaries
from carecadence.plans.context import Run
from carecadence.session import materialize
from carecadence.sources.schemas import SOURCE_SCHEMAS
from carecadence.sources.store import ReportStore

# The fourteen dashboard tables, in the order the refresh builds them.  The full history, with
# unsynced facilities, can be published beside them as overdue_history.
PUBLISHED = (
    "synced_sites",
    "report_calendar",
    "appointments_due",
    "visits",
    "unscheduled_visits",
    "unscheduled_visit_counts",
    "missed_appointment_counts",
    "overdue_snapshot",
    "prune_unsynced_history",
    "attendance_summary",
    "missed_reason_summary",
    "overdue_bucket_summary",
    "appointment_demographics",
    "visit_demographics",
)

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a number of tables."""


def input_fingerprint(run: Run) -> str:
    """A digest of the source files a run reads: their names, sizes and times of change.

    Spark reads these from each file's metadata and combines them, so no list of files
    reaches the driver.  Tables that are not read from files never count as unchanged.
    """
    h = hashlib.sha256()
    for name in sorted(SOURCE_SCHEMAS):
        try:
            files = run.src.table(name).select(
                *(F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time"))
            )
        except AnalysisException:
            h.update(uuid.uuid4().bytes)
            continue
        known = files.distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
        h.update(f"{name} {known[0]} {known[1]}\n".encode())
    return h.hexdigest()[:32]


def refresh(
    run: Run,
    target: str | ReportStore,
    days: int | None = None,
    reuse: bool = False,
    stop_after: int | None = None,
    parallelism: int = 4,
    full_history: bool = True,
) -> DataFrame:
    """Rebuild the published tables for ``run`` into ``target``, a store or the root of one.

    Tables are built in dependency levels; the tables of one level are independent and are
    submitted as concurrent Spark jobs (``parallelism`` at a time), which keeps executors
    busy while small tables finish.  Returns one row per published table with the row count
    of the version now current.  ``full_history`` also publishes table ``overdue_history``, with
    unsynced facilities.  ``stop_after`` ends the run after that many newly written
    tables (a controlled interruption).
    """
    spark = run.spark
    n = run.codes.history_days if days is None else days
    store = ReportStore(spark, target) if isinstance(target, str) else target
    fingerprint = input_fingerprint(run)
    held = store.hold()
    existing = held if reuse else {}
    scratch = f"{store.root}/_scratch/{run.period.as_of.isoformat()}-{uuid.uuid4().hex[:12]}"
    counts: dict[str, int] = {}
    written = [0]
    lock = threading.Lock()

    def finished(name: str):
        e = existing.get(name)
        if e and e.as_of == run.period.as_of and e.days == n and e.fingerprint == fingerprint:
            return e
        return None

    def publish(name: str, build) -> DataFrame:
        e = finished(name)
        if e is None:
            with lock:
                if stop_after is not None and written[0] >= stop_after:
                    raise RefreshStopped(f"stopped before {name}")
                written[0] += 1
            e = store.publish(name, build(), run.period.as_of, n, fingerprint)
        with lock:
            counts[name] = e.row_count
        return store.read_entry(e)

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{scratch}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    def level(pool, tasks: dict) -> dict:
        futures = {k: pool.submit(fn) for k, fn in tasks.items()}
        return {k: f.result() for k, f in futures.items()}

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            # Facility frames first (small, cached), then the two shared patient inputs:
            # one shuffle of appointments with encounters, one of attendance days.
            run.synced_dim()
            shared = level(
                pool,
                {
                    "booking_rows": lambda: stage("booking_rows", run.booking_rows()),
                    "attendance_days": lambda: stage(
                        "attendance_days",
                        attendances(
                            run.src,
                            run.period.quarter_minus(run.codes.early_grace_days),
                            run.period.quarter_end,
                            run.codes,
                        ),
                    ),
                    "synced_sites": lambda: publish("synced_sites", run.synced),
                    "report_calendar": lambda: publish(
                        "report_calendar", lambda: cohorts.report_calendar(run)
                    ),
                },
            )
            run.use(booking_rows=shared["booking_rows"], attendance_days=shared["attendance_days"])
            run.use(
                **level(
                    pool,
                    {
                        "appointments_due": lambda: publish(
                            "appointments_due", lambda: cohorts.appointments_due(run)
                        ),
                        "visits": lambda: publish("visits", lambda: cohorts.visits(run)),
                        f"overdue_history_{n}": lambda: (
                            publish("overdue_history", lambda: overdue.overdue_history(run, n))
                            if full_history
                            else stage("overdue_history", overdue.overdue_history(run, n))
                        ),
                        f"published_history_{n}": lambda: publish(
                            "prune_unsynced_history",
                            lambda: overdue.prune_unsynced_history(run, n),
                        ),
                    },
                )
            )
            run.use(
                **level(
                    pool,
                    {
                        "unscheduled_visits": lambda: publish(
                            "unscheduled_visits", lambda: cohorts.unscheduled_visits(run)
                        ),
                        "missed_patients": lambda: stage(
                            "missed_patients", cohorts.missed_patients(run)
                        ),
                        "overdue_bucket_summary": lambda: publish(
                            "overdue_bucket_summary",
                            lambda: summaries.overdue_bucket_summary(run, n),
                        ),
                        "appointment_demographics": lambda: publish(
                            "appointment_demographics",
                            lambda: summaries.appointment_demographics(run),
                        ),
                        "visit_demographics": lambda: publish(
                            "visit_demographics", lambda: summaries.visit_demographics(run)
                        ),
                    },
                )
            )
            run.use(
                **level(
                    pool,
                    {
                        "missed_appointment_counts": lambda: publish(
                            "missed_appointment_counts",
                            lambda: cohorts.missed_appointment_counts(run),
                        ),
                        "unscheduled_visit_counts": lambda: publish(
                            "unscheduled_visit_counts",
                            lambda: cohorts.unscheduled_visit_counts(run),
                        ),
                        "overdue_snapshot": lambda: publish(
                            "overdue_snapshot", lambda: overdue.overdue_snapshot(run)
                        ),
                    },
                )
            )
            level(
                pool,
                {
                    "attendance_summary": lambda: publish(
                        "attendance_summary", lambda: summaries.attendance_summary(run)
                    ),
                    "missed_reason_summary": lambda: publish(
                        "missed_reason_summary", lambda: summaries.missed_reason_summary(run)
                    ),
                },
            )
            level(pool, {name: partial(store.clear_superseded, name) for name in counts})
    finally:
        _remove_scratch(spark, scratch)
    return spark.createDataFrame([(t, counts[t]) for t in PUBLISHED], COUNTS_SCHEMA)


def _remove_scratch(spark, path: str) -> None:
    """Delete the scratch folder this run created (and nothing else)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


ARCHIVE = "overdue_archive"


def archive_merge(run: Run, target: str, days: int | None = None) -> None:
    """Bring one run's published history into the long-lived archive of the store at ``target``.

    The archive is kept in one part per month of report dates.  A run replaces the report dates of
    its window, also those it has no rows for, and rewrites only their months.  So the archive has
    as many files after a hundred runs as after one that covers the same dates.
    """
    n = run.codes.history_days if days is None else days
    first, last = run.period.days_before(n), run.period.yesterday
    months = {(first + dt.timedelta(days=i)).strftime("%Y-%m") for i in range(n)}
    rows = materialize(run.spark, overdue.prune_unsynced_history(run, n), "archived-history")
    ReportStore(run.spark, target).update_parts(
        ARCHIVE,
        rows,
        F.date_format("report_date", "yyyy-MM"),
        lambda old: old.filter(~F.col("report_date").between(F.lit(first), F.lit(last))),
        losing=months,
    )


def read_archive(spark, target: str) -> DataFrame:
    """The archive: for each report date, the rows of the latest run whose window held it."""
    return ReportStore(spark, target).read_parts(ARCHIVE).select(*overdue.LIST_COLUMNS)
