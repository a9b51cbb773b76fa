-- Stored peaks without their ids.
WITH {stored}
SELECT device_id, count_acceleration, peak_acceleration, acceleration_time FROM stored_peaks
