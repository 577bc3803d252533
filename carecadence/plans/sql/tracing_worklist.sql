-- tracing_worklist: the missed patients, each compared with every linked id.
, deaths AS (
    SELECT person_id, CAST(start_date AS DATE) AS day FROM outcomes WHERE voided = 0 AND concept_id IN (3348, 3349)
),
transfers AS (
    SELECT person_id, CAST(visit_date AS DATE) AS day FROM encounters WHERE voided = 0 AND encounter_type_id IN (138, 92)
),
evidence AS (
    SELECT m.*,
           (SELECT max(day) FROM deaths d WHERE d.person_id = m.person_id AND day BETWEEN m.visit_date AND p.y) AS died_on,
           (SELECT max(day) FROM transfers d WHERE d.person_id = m.person_id AND day BETWEEN m.visit_date AND p.y) AS transferred_on,
           (SELECT max(visit_day) FROM reach r JOIN att a ON a.person_id = r.other
            WHERE r.person_id = m.person_id AND r.other <> r.person_id AND visit_day > m.visit_date AND visit_day <= p.y) AS seen_on
    FROM missed m CROSS JOIN params p
),
judged AS (
    SELECT e.*,
           CASE WHEN died_on IS NOT NULL THEN 'died' WHEN transferred_on IS NOT NULL THEN 'transferred out'
                WHEN seen_on IS NOT NULL THEN 'seen under another id' ELSE 'to trace' END AS status
    FROM evidence e
),
named AS (
    SELECT j.*,
           CASE WHEN status = 'seen under another id' THEN
               (SELECT min(r.other) FROM reach r JOIN att a ON a.person_id = r.other
                WHERE r.person_id = j.person_id AND r.other <> r.person_id AND visit_day = j.seen_on) END AS seen_as
    FROM judged j
)
SELECT n.district, n.facility_name, n.prime_partner, n.person_id, n.recent_appointment,
       CAST(p.y - n.recent_appointment AS INTEGER) AS days_overdue, n.status,
       CASE n.status WHEN 'died' THEN died_on WHEN 'transferred out' THEN transferred_on
                     WHEN 'seen under another id' THEN seen_on END AS evidence_day,
       n.seen_as, l.facility_name AS seen_facility
FROM named n CROSS JOIN params p LEFT JOIN loc l ON l.person_id = n.seen_as
