-- patient_demographics: final SELECT over the clinical terms (terms.sql).
SELECT person_id, gender_na AS gender, patient_age, age_bracket, voided FROM demo
