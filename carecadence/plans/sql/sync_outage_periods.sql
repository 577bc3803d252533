-- sync_outage_periods: final SELECT over the clinical terms (terms.sql).
SELECT site_id, min(day) AS outage_start, max(day) AS outage_end, CAST(count(*) AS INTEGER) AS days
FROM (SELECT g.site_id, g.day,
             g.day - CAST(row_number() OVER (PARTITION BY g.site_id ORDER BY g.day) AS INTEGER) AS island
      FROM (SELECT ss.site_id, CAST(d.day AS DATE) AS day
            FROM (SELECT DISTINCT site_id FROM sync_sites) ss
            CROSS JOIN params p
            CROSS JOIN generate_series((SELECT min(CAST(created_at AS DATE)) FROM sync_logs),
                                       p.y, INTERVAL 1 DAY) AS d(day)) g
      WHERE NOT EXISTS (SELECT 1 FROM sync_logs l JOIN sync_sites s2
                          ON lower(rtrim(l.site_name)) = lower(rtrim(s2.name))
                        WHERE s2.site_id = g.site_id AND CAST(l.created_at AS DATE) = g.day
                          AND lower(l.status) LIKE '%exit 0%')) f
GROUP BY site_id, island
HAVING count(*) >= 3
