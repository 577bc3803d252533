-- late_arrival_watch: final SELECT over the clinical terms (terms.sql).
SELECT CAST(date_created AS DATE) AS entry_day, count(DISTINCT encounter_id) AS late_attendances,
       min(CAST(visit_date AS DATE)) AS oldest_visit_day
FROM encounters
WHERE voided = 0 AND program_id = 1 AND encounter_type_id = 81
  AND CAST(date_created AS DATE) - CAST(visit_date AS DATE) > 1
GROUP BY 1
