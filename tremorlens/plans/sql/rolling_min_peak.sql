-- Minimum of each peak and up to three peaks before it, per device.
WITH {peaks}
SELECT device_id, to_timestamp(sec) AS acceleration_time, peak AS peak_acceleration,
       min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 3 PRECEDING) AS rolling_min
FROM peaks
