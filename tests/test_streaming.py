"""Streaming jobs: a restart with the same checkpoint neither drops nor double counts.

The source tables are split into parts that arrive in two rounds; the result after the
second round must equal the batch reference over the whole table.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from carecadence.plans import sql as reference
from carecadence.sources.schemas import SOURCE_SCHEMAS
from carecadence.streaming import jobs as streaming
from tests.conftest import bag, duck, scratch_dir

TABLES = ["encounters", "appointments", "sync_logs", "sites", "locations", "prime_partners"]


def _split_copy(src: str, dst: str, name: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files under dst/<name>.parquet/, returned in order."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    folder = os.path.join(dst, f"{name}.parquet")
    waiting = os.path.join(dst, "waiting", name)
    os.makedirs(folder)
    os.makedirs(waiting)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(waiting, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append((f, os.path.join(folder, f"part-{i:03d}.parquet")))
    return files


def _release(files) -> None:
    """Move parts into the streamed folder, as a replication feed delivers them."""
    for staged, final in files:
        os.rename(staged, final)


def _feed(sf_small: str) -> tuple[str, dict]:
    staged = scratch_dir()
    pending = {}
    for t in TABLES:
        pending[t] = _split_copy(sf_small, staged, t, 3)
    # Dimension tables arrive whole before the stream starts.
    for t in ("sites", "locations", "prime_partners"):
        _release(pending.pop(t))
    return staged, pending


def _check(spark, sf_small, name, run):
    staged, pending = _feed(sf_small)
    for t in pending:
        _release(pending[t][:1])
    run(staged)
    for t in pending:
        _release(pending[t][1:])
    result = run(staged)
    want = duck(sf_small).execute(reference.statement(name))
    assert result.columns == [c[0] for c in want.description]
    assert bag(result.collect()) == bag(want.fetchall())


def test_encounter_landing_restart(spark, sf_small):
    out = scratch_dir()
    _check(spark, sf_small, "encounter_stream_ingest",
           lambda loc: streaming.encounter_landing(spark, loc, f"{out}/t", f"{out}/c"))


def test_appointment_landing_restart(spark, sf_small):
    out = scratch_dir()
    _check(spark, sf_small, "appointment_stream_ingest",
           lambda loc: streaming.appointment_landing(spark, loc, f"{out}/t", f"{out}/c"))


def test_sync_log_status_restart(spark, sf_small):
    out = scratch_dir()
    _check(spark, sf_small, "sync_log_stream_status",
           lambda loc: streaming.sync_log_status(spark, loc, f"{out}/s", f"{out}/c"))


def test_attendance_counts_restart(spark, sf_small):
    out = scratch_dir()
    _check(spark, sf_small, "attendance_stream_counts",
           lambda loc: streaming.attendance_counts(spark, loc, f"{out}/s", f"{out}/c"))


def test_late_arrivals_restart(spark, sf_small):
    out = scratch_dir()
    _check(spark, sf_small, "late_arrival_watch",
           lambda loc: streaming.late_arrivals(spark, loc, f"{out}/s", f"{out}/c"))


def test_alerts_match_rows_of_different_batches_without_state(spark):
    """Made-up rows: patient 1's appointment comes after its encounter, patient 2's before."""
    source, root = scratch_dir(), scratch_dir()
    day = dt.datetime(2024, 1, 5)

    def deliver(**rows):
        for name, values in rows.items():
            spark.createDataFrame(values, SOURCE_SCHEMAS[name]).write.mode("append").parquet(f"{source}/{name}.parquet")

    def alerts():
        rows = streaming.overdue_alerts(spark, source, "2024-03-01", root).collect()
        return sorted((r.de_identified_identifier, r.milestone, r.days_overdue_when_raised) for r in rows)

    encounters = [(n, n * 100000 + 1, 1, 7, day, day, 0) for n in (1, 2)]
    appointments = [(n, n, dt.datetime(2024, 2, 1), 5373, 0) for n in (1, 2)]
    deliver(
        sites=[(1, "Alpha", 1, "P1")],
        locations=[(1, "North")],
        prime_partners=[("P1", "Partner One")],
        de_identified_identifiers=[(n * 100000 + 1, f"ID{n}", 0) for n in (1, 2)],
        encounters=encounters[:1],
        appointments=appointments[1:],
    )
    assert alerts() == []
    deliver(encounters=encounters, appointments=appointments)
    assert alerts() == [("ID1", 14, 28), ("ID1", 28, 28), ("ID2", 14, 28), ("ID2", 28, 28)]
    assert alerts() == [("ID1", 14, 28), ("ID1", 28, 28), ("ID2", 14, 28), ("ID2", 28, 28)]
    kept = [folder for folder, _, _ in os.walk(f"{root}/_checkpoints") if os.path.basename(folder) == "state"]
    assert kept == []
