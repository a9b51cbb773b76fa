-- Earthquakes: stored warnings of all devices, split where none comes for over 60 s.
WITH {stored}, ordered AS (
    SELECT *, lag(warning_time) OVER (ORDER BY warning_time) AS before FROM stored_warnings
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR warning_time - before > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
              OVER (ORDER BY warning_time) AS quake
    FROM ordered
), events AS (
    SELECT arg_min(device_id, (warning_time, device_id)) AS device_id, min(warning_time) AS warning_time,
           max(warning_acceleration) AS warning_acceleration, max(warning_time) AS end_time,
           count(DISTINCT device_id) AS devices, count(*) AS warnings
    FROM numbered GROUP BY quake
), {located}
SELECT warning_time AS start_time, end_time, device_id AS first_device, latitude, longitude, devices,
       warnings, warning_acceleration AS max_acceleration
FROM candidates WHERE rn = 1
