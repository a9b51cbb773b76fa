-- Row count of each stored table.
WITH {stored}
SELECT 'peak_accel' AS "table", count(*) AS row_count FROM stored_peaks
UNION ALL
SELECT 'warnings', count(*) FROM stored_warnings
