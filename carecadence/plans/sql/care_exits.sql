-- care_exits: final SELECT over the clinical terms (terms.sql).
SELECT l.district, l.facility_name, l.prime_partner, x.person_id, x.exit_type, min(x.day) AS exit_day
FROM (SELECT person_id, CAST(start_date AS DATE) AS day, 'patient died' AS exit_type
      FROM outcomes WHERE voided = 0 AND concept_id IN (3348, 3349)
      UNION ALL
      SELECT person_id, CAST(visit_date AS DATE), 'transferred out'
      FROM encounters WHERE voided = 0 AND encounter_type_id IN (138, 92)) x
JOIN loc l ON l.person_id = x.person_id
CROSS JOIN params p
WHERE x.day BETWEEN p.q AND p.y
GROUP BY ALL
