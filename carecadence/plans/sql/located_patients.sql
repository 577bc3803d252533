-- located_patients: final SELECT over the clinical terms (terms.sql).
SELECT person_id, site_id, district, facility_name, prime_partner FROM loc
