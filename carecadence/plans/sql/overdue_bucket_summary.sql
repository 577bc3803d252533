-- overdue_bucket_summary: final SELECT over the clinical terms (terms.sql).
SELECT report_date, district, facility_name, partner,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_14_days') AS overdue_14_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_less_than_14_days') AS overdue_less_than_14_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_15_to_27_days') AS overdue_15_to_27_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_28_days') AS overdue_28_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_29_to_59_days') AS overdue_29_to_59_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_60_days') AS overdue_60_days,
       count(*) FILTER (WHERE overdue_kpi = 'overdue_Over_60_days') AS overdue_over_60_days
FROM published GROUP BY ALL
