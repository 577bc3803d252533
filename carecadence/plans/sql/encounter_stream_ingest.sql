-- encounter_stream_ingest: final SELECT over the clinical terms (terms.sql).
SELECT encounter_id, person_id, program_id, encounter_type_id, visit_date, date_created, voided
FROM encounters
QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1
