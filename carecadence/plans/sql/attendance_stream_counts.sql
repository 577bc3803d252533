-- attendance_stream_counts: final SELECT over the clinical terms (terms.sql).
SELECT a.visit_day, l.district, l.facility_name, l.prime_partner, count(*) AS attendances
FROM att a JOIN loc l ON l.person_id = a.person_id
GROUP BY ALL
