-- reporting_facilities: final SELECT over the clinical terms (terms.sql).
SELECT DISTINCT facility_name FROM due
