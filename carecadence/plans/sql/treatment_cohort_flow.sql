-- treatment_cohort_flow: every patient's status at each quarter end, compared with the one before.
, located AS (
    SELECT a.person_id, a.visit_day, l.district, l.facility_name, l.prime_partner
    FROM att a JOIN loc l ON l.person_id = a.person_id CROSS JOIN params p
    WHERE a.visit_day < p.t
),
quarters AS (
    SELECT CAST(first AS DATE) AS quarter_start, CAST(first + INTERVAL 3 MONTH AS DATE) - 1 AS quarter_end
    FROM params p, generate_series(
        CAST((SELECT date_trunc('quarter', min(visit_day)) FROM located) AS TIMESTAMP),
        CAST(p.q - 1 AS TIMESTAMP), INTERVAL 3 MONTH) AS s(first)
),
boundaries AS (SELECT quarter_end AS day FROM quarters UNION SELECT quarter_start - 1 FROM quarters),
last_seen AS (
    SELECT l.person_id, l.district, l.facility_name, l.prime_partner, b.day, max(l.visit_day) AS a
    FROM located l JOIN boundaries b ON l.visit_day <= b.day
    GROUP BY ALL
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
),
pairs AS (
    SELECT c.district, c.facility_name, c.prime_partner, q.quarter_start, o.status AS before, c.status AS after
    FROM quarters q JOIN status c ON c.day = q.quarter_end
    LEFT JOIN status o ON o.person_id = c.person_id AND o.day = q.quarter_start - 1
)
SELECT g.district, g.facility_name, g.prime_partner, q.quarter_start,
       count(*) FILTER (WHERE before = 'in care') AS opening,
       count(*) FILTER (WHERE after = 'in care' AND before IS NULL) AS started,
       count(*) FILTER (WHERE after = 'in care' AND before <> 'in care') AS returned,
       count(*) FILTER (WHERE before = 'in care' AND after = 'lost') AS lost,
       count(*) FILTER (WHERE before = 'in care' AND after = 'transferred out') AS transferred_out,
       count(*) FILTER (WHERE before = 'in care' AND after = 'died') AS died,
       count(*) FILTER (WHERE after = 'in care') AS closing
FROM (SELECT DISTINCT district, facility_name, prime_partner FROM located) g
CROSS JOIN quarters q
LEFT JOIN pairs x ON x.quarter_start = q.quarter_start AND x.district = g.district
 AND x.facility_name = g.facility_name AND x.prime_partner IS NOT DISTINCT FROM g.prime_partner
GROUP BY ALL
