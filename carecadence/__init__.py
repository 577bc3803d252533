"""carecadence: appointment and retention reporting for HIV treatment clinics, on Spark.

From encounter, appointment, outcome and facility tables the library works out, for any
run date, who was due this quarter, who attended, who came without an appointment, who
missed and why, and how overdue each patient was on each of the last days, then rolls the
results up by facility, district, partner, age band and gender into dashboard tables.

Sub-packages:

* ``sources``   -- declared schemas, reading source tables, the versioned report store.
* ``functions`` -- column expressions (site key, age, labels, buckets, quarter dates).
* ``operators`` -- reusable DataFrame operators (bookings, attendances, the site dimension).
* ``plans``     -- report plans built from the operators, and the daily refresh job.
* ``streaming`` -- Structured Streaming ingestion and running counts.
"""

from carecadence.config import Codes, Period

__all__ = ["Codes", "Period"]
