-- late_entry_audit: final SELECT over the clinical terms (terms.sql).
SELECT l.district, l.facility_name, l.prime_partner,
       CAST(date_trunc('month', e.day) AS DATE) AS visit_month,
       count(*) AS encounters,
       count(*) FILTER (WHERE e.lag <= 0) AS same_day,
       count(*) FILTER (WHERE e.lag BETWEEN 1 AND 7) AS within_week,
       count(*) FILTER (WHERE e.lag BETWEEN 8 AND 30) AS within_month,
       count(*) FILTER (WHERE e.lag > 30) AS later,
       CAST(max(e.lag) AS INTEGER) AS max_lag_days
FROM (SELECT DISTINCT encounter_id, person_id, CAST(visit_date AS DATE) AS day,
             CAST(date_created AS DATE) - CAST(visit_date AS DATE) AS lag
      FROM encounters WHERE voided = 0 AND program_id = 1 AND encounter_type_id = 81) e
JOIN loc l ON l.person_id = e.person_id
GROUP BY ALL
