-- patient_record_linkage: final SELECT over the clinical terms (terms.sql).
SELECT r.person_id, min(r.other) AS group_id,
       (SELECT count(DISTINCT r2.person_id) FROM reach r2 WHERE r2.other = min(r.other)) AS group_size
FROM reach r
GROUP BY r.person_id
