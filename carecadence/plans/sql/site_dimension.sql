-- site_dimension: final SELECT over the clinical terms (terms.sql).
SELECT site_id, facility_name, district, prime_partner FROM dim
