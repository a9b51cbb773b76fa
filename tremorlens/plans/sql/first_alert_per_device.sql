-- Each device's earliest-arriving stored warning.
WITH {stored}
SELECT device_id, warning_acceleration, warning_time, arrival_time FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY arrival_time, seq_no) AS rn
    FROM stored_warnings) WHERE rn = 1
