-- All devices' stored peaks at 04:43:00, by device, at most 400.
WITH {stored}
SELECT device_id, count_acceleration, peak_acceleration, acceleration_time FROM stored_peaks
WHERE acceleration_time = TIMESTAMPTZ '2020-01-05 04:43:00+00'
ORDER BY device_id, count_acceleration NULLS FIRST, peak_acceleration NULLS FIRST LIMIT 400
