-- appointment_stream_ingest: final SELECT over the clinical terms (terms.sql).
SELECT appointment_id, encounter_id, appointment_date, concept_id, voided
FROM appointments
QUALIFY row_number() OVER (PARTITION BY appointment_id) = 1
