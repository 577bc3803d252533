-- missed_rate_by_demographics: final SELECT over the clinical terms (terms.sql).
SELECT d.age_bracket, d.gender, count(*) AS patients_due,
       count(m.person_id) AS patients_missed,
       count(m.person_id) / count(*) AS missed_rate
FROM (SELECT DISTINCT person_id, age_bracket, gender FROM due) d
LEFT JOIN missed m ON m.person_id = d.person_id
GROUP BY ALL
