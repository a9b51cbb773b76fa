-- Device 016's stored peaks from 04:40:00 on, the 500 earliest.
WITH {stored}
SELECT device_id, count_acceleration, peak_acceleration, acceleration_time FROM stored_peaks
WHERE device_id = '016' AND acceleration_time >= TIMESTAMPTZ '2020-01-05 04:40:00+00'
ORDER BY acceleration_time, count_acceleration NULLS FIRST, peak_acceleration NULLS FIRST LIMIT 500
