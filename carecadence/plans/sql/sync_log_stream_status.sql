-- sync_log_stream_status: final SELECT over the clinical terms (terms.sql).
SELECT lower(rtrim(site_name)) AS site_key, CAST(created_at AS DATE) AS log_day,
       count(*) AS attempts,
       bool_or(coalesce(lower(status) LIKE '%exit 0%', false)) AS succeeded,
       first(status ORDER BY created_at DESC, log_id DESC) AS last_status
FROM sync_logs GROUP BY ALL
