-- overdue_on_date: final SELECT over the clinical terms (terms.sql).
SELECT * FROM history WHERE report_date = (SELECT t - 14 FROM params)
