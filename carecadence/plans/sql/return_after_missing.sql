-- return_after_missing: at-risk counts found anew for every day, and the running product.
, absences AS (
    SELECT DISTINCT l.district, l.prime_partner, x.person_id, x.due_on, x.next_visit,
           CASE WHEN x.next_visit IS NOT NULL THEN x.next_visit - x.due_on ELSE p.y - x.due_on END AS days_late
    FROM (SELECT b.*, (SELECT min(visit_day) FROM att a, params p WHERE a.person_id = b.person_id
                       AND a.visit_day > b.booked_on AND a.visit_day < p.t) AS next_visit
          FROM bk b) x
    JOIN loc l ON l.person_id = x.person_id CROSS JOIN params p
    WHERE x.booked_on < p.t AND x.booked_on < x.due_on AND (x.next_visit IS NOT NULL OR x.due_on < p.t)
),
days AS (
    SELECT district, prime_partner, days_late AS n, count(next_visit) AS returned
    FROM absences WHERE days_late >= 1 GROUP BY ALL HAVING count(next_visit) > 0
),
risks AS (
    SELECT d.*, (SELECT count(*) FROM absences a WHERE a.district = d.district
                 AND a.prime_partner IS NOT DISTINCT FROM d.prime_partner AND a.days_late >= d.n) AS at_risk
    FROM days d
)
SELECT district, prime_partner, CAST(n AS INTEGER) AS days_since_due, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY district, prime_partner ORDER BY n) AS still_away
FROM risks
