-- partner_district_rollup: final SELECT over the clinical terms (terms.sql).
SELECT k.prime_partner, k.district,
       coalesce(a.due, 0) AS appointments_due, coalesce(a.done, 0) AS appointments_done,
       coalesce(a.missed, 0) AS missed_appointments, coalesce(a.facilities, 0) AS facilities,
       coalesce(o.n, 0) AS overdue_identifiers
FROM (SELECT prime_partner, district FROM att_summary
      UNION SELECT partner, district FROM snapshot) k
LEFT JOIN (SELECT prime_partner, district, sum(appointments_due) AS due, sum(appointments_done) AS done,
                  sum(missed_appointments) AS missed, count(DISTINCT facility_name) AS facilities
           FROM att_summary GROUP BY ALL) a
  ON a.prime_partner IS NOT DISTINCT FROM k.prime_partner AND a.district IS NOT DISTINCT FROM k.district
LEFT JOIN (SELECT partner, district, count(*) AS n FROM snapshot GROUP BY ALL) o
  ON o.partner IS NOT DISTINCT FROM k.prime_partner AND o.district IS NOT DISTINCT FROM k.district
