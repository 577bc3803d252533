"""Declared schemas of the ten source tables a reporting run reads.

Timestamps are wall-clock times without a zone, as the clinical system records them, so they
are declared ``TIMESTAMP_NTZ`` and never shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from "name TYPE, name TYPE, ..." (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "encounters": _schema(
        "encounter_id BIGINT, person_id BIGINT, program_id INT, encounter_type_id INT, "
        "visit_date TIMESTAMP_NTZ, date_created TIMESTAMP_NTZ, voided INT"
    ),
    "appointments": _schema(
        "appointment_id BIGINT, encounter_id BIGINT, appointment_date TIMESTAMP_NTZ, "
        "concept_id INT, voided INT"
    ),
    "people": _schema("person_id BIGINT, gender STRING, birthdate DATE, voided INT"),
    "outcomes": _schema("person_id BIGINT, concept_id INT, start_date TIMESTAMP_NTZ, voided INT"),
    "de_identified_identifiers": _schema("person_id BIGINT, identifier STRING, voided INT"),
    "sites": _schema("site_id INT, site_name STRING, parent_district INT, partner_code STRING"),
    "locations": _schema("location_id INT, name STRING"),
    "prime_partners": _schema("partner_code STRING, prime_partner STRING"),
    "sync_sites": _schema("site_id INT, name STRING"),
    "sync_logs": _schema(
        "log_id BIGINT, site_name STRING, created_at TIMESTAMP_NTZ, status STRING"
    ),
}

# Tables that carry a soft-delete flag; a row is live when voided = 0.
VOIDABLE = frozenset(
    {"encounters", "appointments", "people", "outcomes", "de_identified_identifiers"}
)
