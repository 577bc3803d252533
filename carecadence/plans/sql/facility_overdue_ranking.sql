-- facility_overdue_ranking: final SELECT over the clinical terms (terms.sql).
SELECT district, facility_name, partner, long_overdue, overdue, CAST(rnk AS INTEGER) AS rank
FROM (SELECT district, facility_name, partner, long_overdue, overdue,
             rank() OVER (ORDER BY long_overdue DESC) AS rnk
      FROM (SELECT district, facility_name, partner,
                   count(*) FILTER (WHERE number_of_days_overdue > 28) AS long_overdue,
                   count(*) AS overdue
            FROM snapshot GROUP BY ALL)
      WHERE long_overdue > 0)
WHERE rnk <= 10
