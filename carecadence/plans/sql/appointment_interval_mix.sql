-- appointment_interval_mix: final SELECT over the clinical terms (terms.sql).
SELECT l.district, l.facility_name, l.prime_partner,
       CAST(date_trunc('month', b.booked_on) AS DATE) AS booked_month,
       count(*) AS bookings,
       count(*) FILTER (WHERE b.due_on IS NULL) AS null_due,
       count(*) FILTER (WHERE b.due_on - b.booked_on < 0) AS negative,
       count(*) FILTER (WHERE b.due_on - b.booked_on BETWEEN 0 AND 35) AS up_to_35,
       count(*) FILTER (WHERE b.due_on - b.booked_on BETWEEN 36 AND 63) AS up_to_63,
       count(*) FILTER (WHERE b.due_on - b.booked_on BETWEEN 64 AND 98) AS up_to_98,
       count(*) FILTER (WHERE b.due_on - b.booked_on > 98) AS over_98,
       CAST(quantile_disc(b.due_on - b.booked_on, 0.5) AS INTEGER) AS median_lead
FROM (SELECT DISTINCT person_id, encounter_id, booked_on, due_on FROM bk) b
JOIN loc l ON l.person_id = b.person_id
GROUP BY ALL
