-- report_calendar: final SELECT over the clinical terms (terms.sql).
SELECT CAST(p.y - CAST(k AS INTEGER) AS DATE) AS selected_date
FROM params p, range(0, 30) AS ks(k)
WHERE p.y - CAST(k AS INTEGER) >= p.q
ORDER BY selected_date DESC
