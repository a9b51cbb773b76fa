-- Every stored warning with its device's location at the warning's second.
WITH {stored}, events AS (SELECT * FROM stored_warnings), {located}
SELECT device_id, warning_acceleration, warning_time, latitude, longitude
FROM candidates WHERE rn = 1
