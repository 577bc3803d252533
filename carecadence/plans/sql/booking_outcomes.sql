-- booking_outcomes: final SELECT over the clinical terms (terms.sql).
SELECT b.person_id, b.encounter_id, b.booked_on, b.due_on, n.next_visit,
       CAST(CASE WHEN n.next_visit IS NOT NULL THEN n.next_visit - b.due_on
                 WHEN b.due_on < p.t THEN p.y - b.due_on END AS INTEGER) AS days_late,
       n.next_visit IS NOT NULL AND n.next_visit - b.due_on <= 0 AS kept,
       CASE WHEN n.next_visit IS NOT NULL THEN n.next_visit - b.due_on
            WHEN b.due_on < p.t THEN p.y - b.due_on END > 28 AS lost
FROM (SELECT DISTINCT person_id, encounter_id, booked_on, due_on FROM bk) b
CROSS JOIN params p
LEFT JOIN LATERAL (SELECT min(a.visit_day) AS next_visit FROM att a
                   WHERE a.person_id = b.person_id AND a.visit_day > b.booked_on AND a.visit_day < p.t) n ON true
WHERE b.due_on IS NOT NULL AND b.booked_on < p.t
