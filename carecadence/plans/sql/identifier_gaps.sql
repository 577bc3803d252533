-- identifier_gaps: final SELECT over the clinical terms (terms.sql).
SELECT m.district, m.facility_name, m.prime_partner, count(*) AS missed_patients,
       count(*) FILTER (WHERE coalesce(i.n, 0) = 0) AS without_identifier,
       count(*) FILTER (WHERE i.n >= 2) AS with_several
FROM missed m
LEFT JOIN (SELECT person_id, count(DISTINCT identifier) AS n FROM ids GROUP BY person_id) i
  ON i.person_id = m.person_id
GROUP BY ALL
