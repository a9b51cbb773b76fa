-- Located first alerts.
first_alerts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY arrival_time, seq_no) AS r0
        FROM stored_warnings) WHERE r0 = 1
), events AS (SELECT * FROM first_alerts), {located}, alerts AS (
    SELECT device_id, warning_acceleration, warning_time, latitude, longitude
    FROM candidates WHERE rn = 1
)
