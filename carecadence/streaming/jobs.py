"""Streaming ingestion and running aggregates over the replicated source tables.

Every query reads a source table as a file stream with its declared schema, keeps its
progress and state in a checkpoint folder, and runs until the data available at start has
been processed (``availableNow``); started again with the same checkpoint it picks up only
files that arrived since, so a restart neither drops nor double counts rows.

* Landing tables deduplicate by their key with streaming ``dropDuplicates`` and append to
  a Parquet file sink, whose commit log makes every micro-batch exactly-once.
* Running aggregates emit changed groups (``update`` mode); each micro-batch is merged by
  key into the months it touches of a table of the ``ReportStore``, and readers see the whole
  batch at once.  The merge replaces whole groups with their new totals, so replaying a batch
  changes nothing.

For large deployments set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider, since deduplication state grows with the number of distinct keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.config import CODES, Codes, Period
from carecadence.functions.expressions import calendar_day, site_key, status_succeeded
from carecadence.operators.clinical import GEO, attach_site, site_dimension
from carecadence.operators.relational import bounded_broadcast, null_safe_join
from carecadence.plans.context import Run
from carecadence.plans.overdue import listed_in_spells, overdue_spells
from carecadence.session import materialize
from carecadence.sources.reader import Sources, check_schema
from carecadence.sources.schemas import SOURCE_SCHEMAS
from carecadence.sources.store import ReportStore


def stream_table(spark: SparkSession, location: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of source table ``name`` under ``location``.

    A table stored as a folder (``<name>.parquet/part-*.parquet``, the usual layout of a
    replication feed) is streamed from that folder; a table stored as one file is streamed
    from ``location`` with a file-name filter.  A missing or mistyped column is an error.
    """
    path = f"{location.rstrip('/')}/{name}.parquet"
    check_schema(name, spark.read.parquet(path).schema, SOURCE_SCHEMAS[name])
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)


def _run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def land_once(stream: DataFrame, key: str, target: str, checkpoint: str) -> DataFrame:
    """Append each row of ``stream`` to the Parquet table at ``target`` once per ``key``."""
    deduplicated = stream.dropDuplicates([key])
    _run_available(
        deduplicated.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(target)


def merge_running(
    aggregated: DataFrame, keys: Sequence[str], day: str, store_root: str, table: str, checkpoint: str
) -> DataFrame:
    """Keep the running result of a streaming aggregate as table ``table`` of a store.

    The table is kept in one part per month of column ``day``.  A batch rewrites only the months
    it has changed groups in, so its cost follows what arrived, not the size of the table.
    """
    spark = aggregated.sparkSession
    store = ReportStore(spark, store_root)
    month = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        # All uses below read the kept batch, so its stateful stages run once.
        batch.persist()
        try:
            changed = batch.select(*keys)
            store.update_parts(table, batch, month, lambda old: null_safe_join(old, changed, list(keys), "left_anti"))
        finally:
            batch.unpersist()

    _run_available(
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
    )
    merged = store.read_parts(table)
    return spark.createDataFrame([], aggregated.schema) if merged is None else merged


# -- the streaming reports ----------------------------------------------------------------
def encounter_landing(spark: SparkSession, location: str, target: str, checkpoint: str) -> DataFrame:
    """Encounters landed once per encounter_id (copies of an encounter are identical)."""
    return land_once(stream_table(spark, location, "encounters"), "encounter_id", target, checkpoint)


def appointment_landing(spark: SparkSession, location: str, target: str, checkpoint: str) -> DataFrame:
    """Appointments landed once per appointment_id, whether or not their encounter has
    arrived yet."""
    return land_once(
        stream_table(spark, location, "appointments"), "appointment_id", target, checkpoint
    )


def sync_log_status(spark: SparkSession, location: str, store_root: str, checkpoint: str, codes: Codes = CODES) -> DataFrame:
    """Per site name and night: attempts, whether any succeeded, and the last status."""
    logs = stream_table(spark, location, "sync_logs")
    status = logs.groupBy(
        F.lower(F.rtrim("site_name")).alias("site_key"), calendar_day("created_at").alias("log_day")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(status_succeeded("status", codes.sync_marker)).alias("succeeded"),
        F.max_by("status", F.struct("created_at", "log_id")).alias("last_status"),
    )
    return merge_running(status, ["site_key", "log_day"], "log_day", store_root, "sync_log_status", checkpoint)


def attendance_counts(spark: SparkSession, location: str, store_root: str, checkpoint: str, codes: Codes = CODES) -> DataFrame:
    """Distinct attendances of located patients per visit day and facility, kept current
    as encounters arrive; late rows update old days."""
    dim = bounded_broadcast(site_dimension(Sources(spark, location)))
    enc = stream_table(spark, location, "encounters").filter(
        (F.col("voided") == 0)
        & (F.col("program_id") == codes.program)
        & (F.col("encounter_type_id") == codes.visit)
    )
    days = enc.select("person_id", calendar_day("visit_date").alias("visit_day")).dropDuplicates(
        ["person_id", "visit_day"]
    )
    counts = attach_site(days, dim).groupBy("visit_day", *GEO).agg(
        F.count(F.lit(1)).alias("attendances")
    )
    return merge_running(
        counts, ["visit_day", *GEO], "visit_day", store_root, "attendance_counts", checkpoint
    ).select("visit_day", *GEO, "attendances")


def late_arrivals(spark: SparkSession, location: str, store_root: str, checkpoint: str, codes: Codes = CODES) -> DataFrame:
    """Per entry day, attendances entered more than a day after the visit, and the oldest
    visit day they touch (the earliest report date that needs recomputing)."""
    enc = stream_table(spark, location, "encounters").filter(
        (F.col("voided") == 0)
        & (F.col("program_id") == codes.program)
        & (F.col("encounter_type_id") == codes.visit)
    )
    late = (
        enc.select(
            "encounter_id",
            calendar_day("date_created").alias("entry_day"),
            calendar_day("visit_date").alias("visit_day"),
        )
        .filter(F.datediff("entry_day", "visit_day") > 1)
        .dropDuplicates(["encounter_id"])
    )
    watch = late.groupBy("entry_day").agg(
        F.count(F.lit(1)).alias("late_attendances"), F.min("visit_day").alias("oldest_visit_day")
    )
    return merge_running(watch, ["entry_day"], "entry_day", store_root, "late_arrival_watch", checkpoint)


MILESTONES = (14, 28, 60)
#: Patient histories are kept in this many parts, by facility: feeds deliver a facility at a time.
FACILITY_GROUPS = 16


#: What is kept of the rows that arrived: encounters have a person_id and a day, appointments a due_on.
ARRIVED = "encounter_id BIGINT, person_id BIGINT, day DATE, attended BOOLEAN, due_on DATE, batch BIGINT, kind STRING"


def booked_rows(spark: SparkSession, location: str, codes: Codes = CODES) -> DataFrame:
    """A stream of the programme's live encounters and of next-visit appointments, by ``kind``.

    It keeps no state of its own, so its memory doesn't grow with the rows that ever arrived.
    """
    encounters = stream_table(spark, location, "encounters").filter(
        (F.col("voided") == 0) & (F.col("program_id") == codes.program)
    )
    encounters = encounters.select(
        "encounter_id",
        "person_id",
        calendar_day("visit_date").alias("day"),
        (F.col("encounter_type_id") == codes.visit).alias("attended"),
        F.lit("encounter").alias("kind"),
    )
    due = stream_table(spark, location, "appointments").filter(
        (F.col("voided") == 0) & (F.col("concept_id") == codes.next_visit) & F.col("appointment_date").isNotNull()
    )
    due = due.select("encounter_id", calendar_day("appointment_date").alias("due_on"), F.lit("appointment").alias("kind"))
    return encounters.unionByName(due, allowMissingColumns=True)


def patient_events(arrived: DataFrame, batch: int) -> DataFrame:
    """What one batch adds: attendances (person_id, visit_day) and bookings (person_id, booked_on, due_on).

    A booking appears once both its encounter and its appointment have arrived, in either order.
    """
    new, earlier = F.col("batch") == batch, F.col("batch") < batch
    encounters, due = arrived.filter("kind = 'encounter'"), arrived.filter("kind = 'appointment'")

    def booked(these: Column, those: Column) -> DataFrame:
        seen = encounters.filter(these).dropDuplicates(["encounter_id"])
        return seen.select("encounter_id", "person_id", F.col("day").alias("booked_on")).join(
            due.filter(those).select("encounter_id", "due_on"), "encounter_id"
        )

    bookings = booked(new | earlier, new).unionByName(booked(new, earlier)).drop("encounter_id")
    visits = encounters.filter(new & F.col("attended")).select("person_id", F.col("day").alias("visit_day"))
    events = visits.unionByName(bookings, allowMissingColumns=True)
    return events.select("person_id", "visit_day", "booked_on", "due_on").distinct()


def keep_overdue_spells(rows: DataFrame, store: ReportStore, checkpoint: str, codes: Codes = CODES) -> DataFrame:
    """Keep table ``overdue_spells`` of a store current with the stream of :func:`booked_rows`.

    Only patients with new events are worked out again, from table ``patient_events``.  Both
    tables are kept in parts by facility, and a batch reads and rewrites only those it has
    patients of.  What arrived is kept as well, one folder per batch, for encounters and
    appointments that come in different batches.  A batch that is replayed after a crash changes
    nothing.
    """
    spark = rows.sparkSession
    group = F.pmod(site_key(F.col("person_id")).cast("int"), F.lit(FACILITY_GROUPS)).cast("string")
    arrived = f"{store.root}/_arrived"

    def update(arriving: DataFrame, epoch_id: int) -> None:
        arriving.write.mode("overwrite").partitionBy("kind").parquet(f"{arrived}/batch={epoch_id}")
        # Written once and read back, as each part of the two tables takes its rows from them.
        batch = materialize(spark, patient_events(spark.read.schema(ARRIVED).parquet(arrived), epoch_id), "patient-events")
        store.update_parts("patient_events", batch, group, lambda old: null_safe_join(old, batch, batch.columns, "left_anti"))
        patients = batch.select("person_id").distinct()
        groups = [r[0] for r in patients.select(group).distinct().collect()]
        if not groups:
            return
        known = store.read_parts("patient_events", groups).join(patients, "person_id", "left_semi")
        visits, bookings = known.filter("visit_day IS NOT NULL"), known.filter("visit_day IS NULL")
        spells = materialize(spark, overdue_spells(visits, bookings, codes.early_grace_days), "overdue-spells")
        store.update_parts("overdue_spells", spells, group, lambda old: old.join(patients, "person_id", "left_anti"), groups)

    _run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update))
    spells = store.read_parts("overdue_spells")
    empty = "person_id BIGINT, missed_date DATE, overdue_from DATE, overdue_until DATE"
    return spark.createDataFrame([], empty) if spells is None else spells


def overdue_alerts(
    spark: SparkSession,
    location: str,
    as_of,
    root: str,
    codes: Codes = CODES,
) -> DataFrame:
    """Alerts for patients crossing 14, 28 and 60 days overdue, from arriving rows.

    Days overdue count from a patient's earliest unmet appointment by the report date (the day
    before ``as_of``), whatever quarter it was due in, and one alert is raised per identifier,
    missed day and milestone reached.  Alerts already raised are kept in table ``overdue_alerts``
    of the store at ``root`` and never raised again, so a rerun adds only new crossings.  A run
    reads the source rows that arrived since the last one; of those before, it looks only at the
    few columns kept to match encounters with appointments.
    """
    store = ReportStore(spark, root)
    spells = keep_overdue_spells(booked_rows(spark, location, codes), store, f"{store.root}/_checkpoints/arrivals", codes)
    period = Period.of(as_of)
    long_overdue = spells.filter(F.col("missed_date") <= F.lit(period.yesterday - dt.timedelta(days=min(MILESTONES))))
    listed = listed_in_spells(Run(Sources(spark, location), period, codes), long_overdue, period.yesterday)
    keys = ["de_identified_identifier", "facility_name", "district", "partner", "date_appointment_missed", "milestone"]
    crossings = listed.select(
        "*", F.explode(F.array(*[F.lit(m) for m in MILESTONES])).alias("milestone")
    ).filter(F.col("number_of_days_overdue") >= F.col("milestone")).select(
        *keys,
        F.col("number_of_days_overdue").alias("days_overdue_when_raised"),
        F.col("report_date").alias("raised_for"),
    )
    current = store.entry("overdue_alerts")
    if current is None:
        store.publish("overdue_alerts", crossings, period.as_of)
    else:
        old = store.read_entry(current)
        new = null_safe_join(crossings, old.select(*keys), keys, "left_anti")
        store.publish("overdue_alerts", old.unionByName(new), period.as_of)
    return store.read("overdue_alerts")
