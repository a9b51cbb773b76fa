-- Sustained-shaking warnings in plain SQL over the readings table.
WITH records AS (
    SELECT DISTINCT ON (seq_no) * FROM readings
), kept AS (
    SELECT device_id,
           CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS sec,
           CASE WHEN isfinite(y) AND isfinite(z) THEN sqrt(y * y + z * z) END AS acc
    FROM records
    WHERE device_id IS NOT NULL AND isfinite(sample_t)
), peaks AS (
    SELECT device_id, sec, max(acc) AS peak FROM kept GROUP BY device_id, sec
), rolled AS (
    SELECT device_id, sec,
           min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 3 PRECEDING) AS m
    FROM peaks
)
SELECT device_id, m AS warning_acceleration, to_timestamp(sec) AS warning_time
FROM rolled WHERE m >= 0.5
