-- Stored warnings against those that the stored peaks call for, in order of arrival.
WITH {stored}, rolled AS (
    SELECT device_id, acceleration_time AS warning_time,
           min(peak_acceleration) OVER (PARTITION BY device_id ORDER BY arrival_time, seq_no
                                        ROWS 3 PRECEDING) AS m
    FROM stored_peaks
), expected AS (
    SELECT device_id, warning_time, max(m) AS expected_acceleration FROM rolled WHERE m >= 0.5 GROUP BY ALL
), found AS (
    SELECT device_id, warning_time, max(warning_acceleration) AS stored_acceleration, true AS found
    FROM stored_warnings GROUP BY device_id, warning_time
)
SELECT device_id, warning_time, expected_acceleration, stored_acceleration,
       CASE WHEN found IS NULL THEN 'missing' WHEN expected_acceleration IS NULL THEN 'unexplained'
            ELSE 'both' END AS status
FROM expected FULL JOIN found USING (device_id, warning_time)
