-- unsynced_site_streaks: final SELECT over the clinical terms (terms.sql).
SELECT s.site_id, rtrim(s.site_name) AS site_name,
       EXISTS (SELECT 1 FROM sync_sites ss WHERE ss.site_id = s.site_id) AS registered,
       ok.last_day AS last_success_day,
       CAST(p.y - ok.last_day AS INTEGER) AS days_stale
FROM sites s CROSS JOIN params p
LEFT JOIN (SELECT ss.site_id, max(CAST(g.created_at AS DATE)) AS last_day
           FROM sync_logs g JOIN sync_sites ss ON lower(rtrim(g.site_name)) = lower(rtrim(ss.name))
           CROSS JOIN params p2
           WHERE lower(g.status) LIKE '%exit 0%' AND CAST(g.created_at AS DATE) <= p2.y
           GROUP BY ss.site_id) ok ON ok.site_id = s.site_id
