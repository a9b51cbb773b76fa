-- Device 005's stored warnings in time order.
WITH {stored}
SELECT device_id, warning_acceleration, warning_time FROM stored_warnings
WHERE device_id = '005' ORDER BY warning_time, warning_acceleration NULLS FIRST
