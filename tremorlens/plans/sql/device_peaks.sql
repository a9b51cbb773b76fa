-- Device 005's 400 earliest stored peaks.
WITH {stored}
SELECT device_id, count_acceleration, peak_acceleration, acceleration_time FROM stored_peaks
WHERE device_id = '005'
ORDER BY acceleration_time, count_acceleration NULLS FIRST, peak_acceleration NULLS FIRST LIMIT 400
