-- Stored peak rows per second after 04:48:00, the 500 earliest seconds.
WITH {stored}
SELECT acceleration_time, count(*) AS device_count FROM stored_peaks
WHERE acceleration_time > TIMESTAMPTZ '2020-01-05 04:48:00+00'
GROUP BY acceleration_time ORDER BY acceleration_time LIMIT 500
