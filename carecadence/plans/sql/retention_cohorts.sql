-- retention_cohorts: every patient's status 3, 6 and 12 months after the first attendance.
, starts AS (
    SELECT a.person_id, l.district, l.prime_partner, min(a.visit_day) AS start_day
    FROM att a JOIN loc l ON l.person_id = a.person_id CROSS JOIN params p
    WHERE a.visit_day < p.t GROUP BY ALL
),
marks AS (
    SELECT s.*, k AS months_after, CAST(date_trunc('month', start_day) AS DATE) AS start_month,
           CAST(start_day + to_months(k) AS DATE) AS day
    FROM starts s, (VALUES (3), (6), (12)) AS v(k), params p
    WHERE CAST(last_day(start_day) + to_months(k) AS DATE) < p.t
),
last_seen AS (
    SELECT m.*, (SELECT max(visit_day) FROM att WHERE att.person_id = m.person_id AND visit_day <= m.day) AS a FROM marks m
),
status AS (
    SELECT s.*,
           CASE WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = s.person_id AND o.voided = 0
                             AND o.concept_id IN (3348, 3349) AND CAST(o.start_date AS DATE) BETWEEN s.a AND s.day) THEN 'died'
                WHEN EXISTS (SELECT 1 FROM encounters e WHERE e.person_id = s.person_id AND e.voided = 0
                             AND e.encounter_type_id IN (138, 92) AND CAST(e.visit_date AS DATE) BETWEEN s.a AND s.day) THEN 'transferred out'
                WHEN s.day - greatest(s.a, coalesce((SELECT max(due_on) FROM bk WHERE bk.person_id = s.person_id AND booked_on = s.a), s.a)) > 28 THEN 'lost'
                ELSE 'in care' END AS status
    FROM last_seen s
)
SELECT district, prime_partner, start_month, months_after, count(*) AS started,
       count(*) FILTER (WHERE status = 'in care') AS in_care,
       count(*) FILTER (WHERE status = 'lost') AS lost,
       count(*) FILTER (WHERE status = 'transferred out') AS transferred_out,
       count(*) FILTER (WHERE status = 'died') AS died,
       count(*) FILTER (WHERE status = 'in care') / count(*) AS retention
FROM status GROUP BY ALL
