-- synced_sites: final SELECT over the clinical terms (terms.sql).
SELECT site_name FROM synced
