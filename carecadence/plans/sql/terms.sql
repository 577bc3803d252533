-- Clinical terms of one run date, as DuckDB common table expressions.
-- Each report file is a final SELECT over these names.  {as_of} is the run date T and
-- {days} the depth of the overdue history.  The overdue lists are evaluated one report
-- date at a time, independently of the per-patient intervals the Spark plans use.
WITH
params AS (
    SELECT DATE '{as_of}' AS t,
           DATE '{as_of}' - 1 AS y,
           CAST(date_trunc('quarter', DATE '{as_of}') AS DATE) AS q,
           CAST(date_trunc('quarter', DATE '{as_of}') + INTERVAL 3 MONTH AS DATE) - 1 AS qe
),
dim AS (
    SELECT s.site_id, rtrim(s.site_name) AS facility_name, l.name AS district, pp.prime_partner
    FROM sites s
    JOIN locations l ON s.parent_district = l.location_id
    JOIN prime_partners pp ON s.partner_code = pp.partner_code
),
synced AS (
    SELECT DISTINCT rtrim(s.site_name) AS site_name
    FROM sync_logs g
    JOIN sync_sites ss ON lower(rtrim(g.site_name)) = lower(rtrim(ss.name))
    JOIN sites s ON s.site_id = ss.site_id
    CROSS JOIN params p
    WHERE CAST(g.created_at AS DATE) = p.y AND lower(g.status) LIKE '%exit 0%'
),
loc AS (
    SELECT DISTINCT e.person_id, d.site_id, d.district, d.facility_name, d.prime_partner
    FROM encounters e JOIN dim d ON d.site_id = abs(e.person_id) % 100000
),
bk AS (
    SELECT DISTINCT e.person_id, e.encounter_id, CAST(e.visit_date AS DATE) AS booked_on,
           CAST(a.appointment_date AS DATE) AS due_on, a.appointment_date AS due_at
    FROM appointments a JOIN encounters e ON a.encounter_id = e.encounter_id
    WHERE a.voided = 0 AND e.voided = 0 AND a.concept_id = 5373 AND e.program_id = 1
),
att AS (
    SELECT DISTINCT person_id, CAST(visit_date AS DATE) AS visit_day
    FROM encounters
    WHERE voided = 0 AND program_id = 1 AND encounter_type_id = 81
),
demo AS (
    SELECT person_id, voided,
           CASE WHEN gender IS NULL THEN 'NA' WHEN gender = '0' THEN 'F'
                WHEN gender = '1' THEN 'M' ELSE 'NA' END AS gender_na,
           CASE WHEN gender IS NULL THEN 'NA' WHEN gender = '0' THEN 'F'
                WHEN gender = '1' THEN 'M' ELSE 'NP' END AS gender_np,
           CAST(coalesce(date_part('year', age(p.t, birthdate)), 0) AS INTEGER) AS patient_age,
           CASE WHEN birthdate IS NULL OR date_part('year', age(p.t, birthdate)) < 0 THEN 'unknown'
                WHEN date_part('year', age(p.t, birthdate)) <= 4 THEN '0_to_4'
                WHEN date_part('year', age(p.t, birthdate)) <= 9 THEN '5_to_9'
                WHEN date_part('year', age(p.t, birthdate)) <= 14 THEN '10_to_14'
                WHEN date_part('year', age(p.t, birthdate)) <= 19 THEN '15_to_19'
                ELSE '20_and_above' END AS age_bracket
    FROM people CROSS JOIN params p
),
due AS (
    SELECT l.district, l.facility_name, l.prime_partner, b.due_on AS appointment_date,
           b.person_id, d.gender_na AS gender, d.patient_age, d.age_bracket,
           max(b.booked_on) AS visit_date
    FROM bk b
    JOIN loc l ON l.person_id = b.person_id
    JOIN demo d ON d.person_id = b.person_id
    CROSS JOIN params p
    WHERE b.due_on BETWEEN p.q AND p.y AND d.voided = 0
      AND l.facility_name IN (SELECT site_name FROM synced)
    GROUP BY ALL
),
viq AS (
    SELECT l.district, l.facility_name, l.prime_partner, a.visit_day AS visit_date, a.person_id,
           coalesce(d.gender_np, 'NA') AS gender, coalesce(d.patient_age, 0) AS patient_age,
           coalesce(d.age_bracket, 'unknown') AS age_bracket,
           CASE WHEN EXISTS (SELECT 1 FROM bk b WHERE b.person_id = a.person_id
                             AND b.due_at BETWEEN CAST(p.q AS TIMESTAMP) AND CAST(p.qe AS TIMESTAMP))
                THEN 'had appointment in quarter' ELSE 'had no appointment within quarter' END AS appt_scheduled,
           'visit occurred within the quarter' AS period_of_visit
    FROM att a
    JOIN loc l ON l.person_id = a.person_id
    LEFT JOIN demo d ON d.person_id = a.person_id
    CROSS JOIN params p
    WHERE a.visit_day BETWEEN p.q AND p.y AND l.facility_name IN (SELECT site_name FROM synced)
),
ev AS (
    SELECT l.district, l.facility_name, l.prime_partner, a.visit_day AS visit_date, a.person_id,
           coalesce(d.gender_np, 'NA') AS gender, coalesce(d.patient_age, 0) AS patient_age,
           coalesce(d.age_bracket, 'unknown') AS age_bracket,
           'had appointment in quarter' AS appt_scheduled,
           'visit before appointment and quarter' AS period_of_visit
    FROM att a
    JOIN loc l ON l.person_id = a.person_id
    LEFT JOIN demo d ON d.person_id = a.person_id
    CROSS JOIN params p
    WHERE a.visit_day BETWEEN p.q - 31 AND p.q
      AND l.facility_name IN (SELECT site_name FROM synced)
      AND EXISTS (SELECT 1 FROM bk b WHERE b.person_id = a.person_id
                  AND b.due_on BETWEEN p.q AND p.y AND b.booked_on < a.visit_day)
      AND NOT EXISTS (SELECT 1 FROM att a2 WHERE a2.person_id = a.person_id
                      AND a2.visit_day BETWEEN p.q AND p.y)
),
vis AS (SELECT * FROM viq UNION ALL SELECT * FROM ev),
missed AS (
    SELECT district, facility_name, prime_partner, person_id,
           min(appointment_date) AS recent_appointment, max(visit_date) AS visit_date
    FROM due
    WHERE person_id NOT IN (SELECT person_id FROM vis)
    GROUP BY ALL
),
missed_counts AS (
    SELECT recent_appointment, district, facility_name, prime_partner,
           count(*) AS missed_appointments
    FROM missed GROUP BY ALL
),
ids AS (
    SELECT DISTINCT person_id, identifier FROM de_identified_identifiers WHERE voided = 0
),
unscheduled AS (
    SELECT v.district, v.facility_name, v.prime_partner, v.person_id, v.visit_date,
           coalesce((SELECT max(b.due_on) FROM bk b
                     WHERE b.person_id = v.person_id AND b.booked_on < v.visit_date),
                    DATE '1900-12-31') AS appointment_before_visit,
           s.due AS appointment_after_visit
    FROM vis v
    LEFT JOIN (SELECT DISTINCT person_id, booked_on, coalesce(due_on, DATE '1900-12-31') AS due
               FROM bk) s
      ON s.person_id = v.person_id AND s.booked_on = v.visit_date
    WHERE v.person_id NOT IN (SELECT person_id FROM due)
),
report_dates AS (
    SELECT CAST(p.t - CAST(k AS INTEGER) AS DATE) AS r
    FROM params p, range(1, {days} + 1) AS ks(k)
),
history AS (
    SELECT DISTINCT c.r AS report_date, i.identifier AS de_identified_identifier,
           CAST(c.r - c.missed AS INTEGER) AS number_of_days_overdue,
           CASE WHEN c.r - c.missed <= 13 THEN 'overdue_less_than_14_days'
                WHEN c.r - c.missed = 14 THEN 'overdue_14_days'
                WHEN c.r - c.missed <= 27 THEN 'overdue_15_to_27_days'
                WHEN c.r - c.missed = 28 THEN 'overdue_28_days'
                WHEN c.r - c.missed <= 59 THEN 'overdue_29_to_59_days'
                WHEN c.r - c.missed = 60 THEN 'overdue_60_days'
                ELSE 'overdue_Over_60_days' END AS overdue_kpi,
           l.facility_name, l.district, l.prime_partner AS partner,
           c.missed AS date_appointment_missed
    FROM (SELECT rd.r, b.person_id, min(b.due_on) AS missed
          FROM report_dates rd CROSS JOIN params p
          JOIN bk b ON b.due_on BETWEEN p.q AND rd.r
          GROUP BY rd.r, b.person_id) c
    JOIN loc l ON l.person_id = c.person_id
    JOIN ids i ON i.person_id = c.person_id
    CROSS JOIN params p
    WHERE NOT EXISTS (SELECT 1 FROM att a WHERE a.person_id = c.person_id
                      AND a.visit_day BETWEEN p.q AND c.r)
      AND NOT EXISTS (SELECT 1 FROM att a JOIN bk b ON b.person_id = a.person_id
                      WHERE a.person_id = c.person_id
                        AND a.visit_day BETWEEN p.q - 31 AND p.q
                        AND b.due_on BETWEEN p.q AND c.r
                        AND a.visit_day > b.booked_on)
),
published AS (
    SELECT * FROM history WHERE facility_name IN (SELECT site_name FROM synced)
),
snapshot AS (
    SELECT DISTINCT p.y AS report_date, i.identifier AS de_identified_identifier,
           CAST(p.y - m.recent_appointment AS INTEGER) AS number_of_days_overdue,
           m.facility_name, m.district, m.prime_partner AS partner,
           m.recent_appointment AS date_appointment_missed
    FROM missed m JOIN ids i ON i.person_id = m.person_id CROSS JOIN params p
),
link_edges AS (
    SELECT DISTINCT person_id, upper(trim(identifier)) AS ident
    FROM de_identified_identifiers WHERE voided = 0
),
reach AS MATERIALIZED (
    WITH RECURSIVE r(person_id, other) AS (
        SELECT person_id, person_id FROM link_edges
        UNION
        SELECT r.person_id, e2.person_id
        FROM r JOIN link_edges e1 ON e1.person_id = r.other
        JOIN link_edges e2 ON e2.ident = e1.ident
    )
    SELECT * FROM r
),
att_summary AS (
    SELECT d.appointment_date, d.district, d.facility_name, d.prime_partner,
           d.n AS appointments_due,
           d.n - coalesce(m.missed_appointments, 0) AS appointments_done,
           coalesce(m.missed_appointments, 0) AS missed_appointments,
           CASE WHEN m.missed_appointments IS NULL THEN 0
                ELSE greatest(0, coalesce(v.n, 0) - (d.n - m.missed_appointments)) END AS visits_with_no_appt_in_q
    FROM (SELECT appointment_date, district, facility_name, prime_partner, count(*) AS n
          FROM due GROUP BY ALL) d
    LEFT JOIN (SELECT visit_date, district, facility_name, prime_partner, count(*) AS n
               FROM vis GROUP BY ALL) v
      ON v.visit_date = d.appointment_date AND v.district IS NOT DISTINCT FROM d.district
     AND v.facility_name IS NOT DISTINCT FROM d.facility_name
     AND v.prime_partner = d.prime_partner
    LEFT JOIN missed_counts m
      ON m.recent_appointment = d.appointment_date AND m.district IS NOT DISTINCT FROM d.district
     AND m.facility_name IS NOT DISTINCT FROM d.facility_name
     AND m.prime_partner IS NOT DISTINCT FROM d.prime_partner
),
reason_events AS (
    SELECT m.district, m.facility_name, m.prime_partner, m.person_id,
           m.recent_appointment AS missed_appointment_date,
           CAST(e.visit_date AS DATE) AS date_of_incident,
           CASE WHEN e.encounter_type_id = 78 THEN 'incomplete visit' ELSE 'transferred out' END AS classification
    FROM missed m JOIN encounters e ON e.person_id = m.person_id
    WHERE e.voided = 0 AND e.encounter_type_id IN (78, 138, 92)
      AND CAST(e.visit_date AS DATE) > m.recent_appointment
    UNION ALL
    SELECT m.district, m.facility_name, m.prime_partner, m.person_id,
           m.recent_appointment, CAST(o.start_date AS DATE), 'patient died'
    FROM missed m JOIN outcomes o ON o.person_id = m.person_id CROSS JOIN params p
    WHERE o.voided = 0 AND o.concept_id IN (3348, 3349)
      AND CAST(o.start_date AS DATE) < m.recent_appointment
      AND o.start_date > CAST(p.q - 365 AS TIMESTAMP)
),
reason_summary AS (
    SELECT e.date_of_incident, e.district, e.facility_name, e.prime_partner,
           e.incomplete_visits, e.transferred_out, e.deceased,
           m.missed_appointments - e.incomplete_visits - e.transferred_out - e.deceased AS missed_for_unknown_reason
    FROM (SELECT date_of_incident, district, facility_name, prime_partner,
                 count(*) FILTER (WHERE classification = 'incomplete visit') AS incomplete_visits,
                 count(*) FILTER (WHERE classification = 'transferred out') AS transferred_out,
                 count(*) FILTER (WHERE classification = 'patient died') AS deceased
          FROM (
    SELECT m.district, m.facility_name, m.prime_partner, m.person_id,
           m.recent_appointment AS missed_appointment_date,
           CAST(e.visit_date AS DATE) AS date_of_incident,
           CASE WHEN e.encounter_type_id = 78 THEN 'incomplete visit' ELSE 'transferred out' END AS classification
    FROM missed m JOIN encounters e ON e.person_id = m.person_id
    WHERE e.voided = 0 AND e.encounter_type_id IN (78, 138, 92)
      AND CAST(e.visit_date AS DATE) > m.recent_appointment
    UNION ALL
    SELECT m.district, m.facility_name, m.prime_partner, m.person_id,
           m.recent_appointment, CAST(o.start_date AS DATE), 'patient died'
    FROM missed m JOIN outcomes o ON o.person_id = m.person_id CROSS JOIN params p
    WHERE o.voided = 0 AND o.concept_id IN (3348, 3349)
      AND CAST(o.start_date AS DATE) < m.recent_appointment
      AND o.start_date > CAST(p.q - 365 AS TIMESTAMP)
          ) ev
          GROUP BY ALL) e
    LEFT JOIN missed_counts m
      ON m.recent_appointment = e.date_of_incident AND m.district IS NOT DISTINCT FROM e.district
     AND m.facility_name IS NOT DISTINCT FROM e.facility_name
     AND m.prime_partner = e.prime_partner
),
unscheduled_counts AS (
    SELECT visit_date, district, facility_name, prime_partner, count(*) AS total_vwa
    FROM unscheduled GROUP BY ALL
)
