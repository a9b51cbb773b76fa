-- The two texts of every alert.
messages AS (
    SELECT device_id, warning_time, 0 AS part, 'Warning!' AS message FROM alerts
    UNION ALL
    SELECT device_id, warning_time, 1,
           printf('Detected ground shaking above threshold %s, time %s, by device %s at %s',
                  coalesce(printf('%.6f', warning_acceleration), 'unknown'),
                  strftime(timezone('UTC', warning_time), '%Y-%m-%d %H:%M:%S.%g'), device_id,
                  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'unknown location'
                       ELSE printf('latitude %.5f, longitude %.5f', latitude, longitude) END)
    FROM alerts
)
