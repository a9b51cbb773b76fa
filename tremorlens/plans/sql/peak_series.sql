-- Series of every device's stored peaks by minute, hour and day, straight from the single values.
WITH {stored}, points AS (
    SELECT device_id, acceleration_time AS t, max(peak_acceleration) AS v FROM stored_peaks
    WHERE peak_acceleration IS NOT NULL GROUP BY ALL
)
SELECT device_id, resolution,
       to_timestamp(CAST(floor(epoch(t) / resolution) AS BIGINT) * resolution) AS start,
       arg_min(v, t) AS first_peak, arg_max(v, t) AS last_peak, min(v) AS min_peak, max(v) AS max_peak,
       arg_min(t, (-v, t)) AS max_time, count(*) AS points
FROM points, (VALUES (60), (3600), (86400)) AS r(resolution)
GROUP BY device_id, resolution, start
