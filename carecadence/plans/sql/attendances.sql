-- attendances: final SELECT over the clinical terms (terms.sql).
SELECT person_id, visit_day FROM att
