-- appointments_due: final SELECT over the clinical terms (terms.sql).
SELECT * FROM due
