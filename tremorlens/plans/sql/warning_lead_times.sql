-- Strongest shaking of every device in every earthquake, and how long after the first warning.
WITH {peaks}, rolled AS (
    SELECT device_id, sec,
           min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 3 PRECEDING) AS m
    FROM peaks
), ordered AS (
    SELECT *, lag(sec) OVER (ORDER BY sec) AS before FROM rolled WHERE m >= 0.5
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR sec - before > 60 THEN 1 ELSE 0 END) OVER (ORDER BY sec) AS quake
    FROM ordered
), quakes AS (
    SELECT min(sec) AS start, max(sec) AS stop, arg_min(device_id, (sec, device_id)) AS first_device
    FROM numbered GROUP BY quake
), felt AS (
    SELECT start, device_id, first_device, max(peak) AS peak, arg_max(sec, (peak, -sec)) AS peak_sec
    FROM peaks JOIN quakes ON sec BETWEEN start AND stop
    WHERE peak IS NOT NULL GROUP BY ALL
), events AS (
    SELECT device_id, 0.0 AS warning_acceleration, to_timestamp(start) AS warning_time FROM felt
    UNION SELECT first_device, 0.0, to_timestamp(start) FROM quakes
), {located}, places AS (SELECT * FROM candidates WHERE rn = 1)
SELECT to_timestamp(start) AS quake_start, f.device_id, peak AS peak_acceleration,
       to_timestamp(peak_sec) AS peak_time, CAST(peak_sec - start AS INTEGER) AS lead_seconds,
       2 * 6371 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS distance_km
FROM felt f
JOIN places a ON a.device_id = f.device_id AND a.warning_time = to_timestamp(start)
JOIN places b ON b.device_id = f.first_device AND b.warning_time = to_timestamp(start)
