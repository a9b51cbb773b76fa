-- Stored warnings without their ids.
WITH {stored}
SELECT device_id, warning_acceleration, warning_time FROM stored_warnings
