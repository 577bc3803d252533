-- overdue_intervals: final SELECT over the clinical terms (terms.sql).
SELECT l.person_id, l.district, l.facility_name, l.prime_partner AS partner,
       min(c.missed) AS missed_date, min(c.r) AS first_overdue_date,
       max(c.r) AS last_overdue_date, CAST(count(*) AS INTEGER) AS days_listed
FROM (SELECT rd.r, b.person_id, min(b.due_on) AS missed
      FROM report_dates rd CROSS JOIN params p
      JOIN bk b ON b.due_on BETWEEN p.q AND rd.r
      GROUP BY rd.r, b.person_id) c
JOIN loc l ON l.person_id = c.person_id
CROSS JOIN params p
WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.person_id = c.person_id
                  AND a.visit_day BETWEEN p.q AND c.r)
  AND NOT EXISTS (SELECT 1 FROM att a JOIN bk b ON b.person_id = a.person_id
                  WHERE a.person_id = c.person_id
                    AND a.visit_day BETWEEN p.q - 31 AND p.q
                    AND b.due_on BETWEEN p.q AND c.r
                    AND a.visit_day > b.booked_on)
GROUP BY ALL
