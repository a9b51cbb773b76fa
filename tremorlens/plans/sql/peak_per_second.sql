-- Count and maximum of accelerations per device and sensor second.
WITH {peaks}
SELECT device_id, count_accel, peak AS peak_acceleration, to_timestamp(sec) AS acceleration_time
FROM peaks
