-- facility_day_scorecard: final SELECT over the clinical terms (terms.sql).
SELECT k.day, k.district, k.facility_name, k.prime_partner,
       coalesce(a.appointments_due, 0) AS appointments_due,
       coalesce(a.appointments_done, 0) AS appointments_done,
       coalesce(a.missed_appointments, 0) AS missed_appointments,
       coalesce(a.visits_with_no_appt_in_q, 0) AS visits_with_no_appt_in_q,
       coalesce(u.total_vwa, 0) AS total_vwa,
       coalesce(r.incomplete_visits, 0) AS incomplete_visits,
       coalesce(r.transferred_out, 0) AS transferred_out,
       coalesce(r.deceased, 0) AS deceased
FROM (SELECT appointment_date AS day, district, facility_name, prime_partner FROM att_summary
      UNION SELECT visit_date, district, facility_name, prime_partner FROM unscheduled_counts
      UNION SELECT date_of_incident, district, facility_name, prime_partner FROM reason_summary) k
LEFT JOIN att_summary a ON a.appointment_date = k.day AND a.district IS NOT DISTINCT FROM k.district
 AND a.facility_name IS NOT DISTINCT FROM k.facility_name AND a.prime_partner IS NOT DISTINCT FROM k.prime_partner
LEFT JOIN unscheduled_counts u ON u.visit_date = k.day AND u.district IS NOT DISTINCT FROM k.district
 AND u.facility_name IS NOT DISTINCT FROM k.facility_name AND u.prime_partner IS NOT DISTINCT FROM k.prime_partner
LEFT JOIN reason_summary r ON r.date_of_incident = k.day AND r.district IS NOT DISTINCT FROM k.district
 AND r.facility_name IS NOT DISTINCT FROM k.facility_name AND r.prime_partner IS NOT DISTINCT FROM k.prime_partner
