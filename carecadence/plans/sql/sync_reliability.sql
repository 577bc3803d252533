-- sync_reliability: final SELECT over the clinical terms (terms.sql).
SELECT ss.site_id, CAST(g.created_at AS DATE) AS log_day, count(*) AS attempts,
       count(*) FILTER (WHERE lower(g.status) LIKE '%exit 0%') AS successes,
       count(*) FILTER (WHERE lower(g.status) LIKE '%exit 0%') > 0 AS succeeded
FROM sync_logs g JOIN sync_sites ss ON lower(rtrim(g.site_name)) = lower(rtrim(ss.name))
GROUP BY ALL
