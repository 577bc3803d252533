-- appointment_demographics: final SELECT over the clinical terms (terms.sql).
SELECT appointment_date, district, facility_name, prime_partner,
       count(*) FILTER (WHERE age_bracket = '0_to_4') AS ages_0_to_4,
       count(*) FILTER (WHERE age_bracket = '5_to_9') AS ages_5_to_9,
       count(*) FILTER (WHERE age_bracket = '10_to_14') AS ages_10_to_14,
       count(*) FILTER (WHERE age_bracket = '15_to_19') AS ages_15_to_19,
       count(*) FILTER (WHERE age_bracket = '20_and_above') AS ages_20_and_above,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender = 'F') AS female
FROM due GROUP BY ALL
