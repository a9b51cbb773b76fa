-- Per-second peaks computed from the archive.
WITH {samples}, keyed AS (
    SELECT country, device_id,
           CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS sec,
           CASE WHEN isfinite(y) AND isfinite(z) THEN sqrt(y * y + z * z) END AS acc
    FROM samples WHERE isfinite(sample_t)
)
SELECT min(country) AS country, device_id, to_timestamp(sec) AS acceleration_time,
       CAST(count(acc) AS INTEGER) AS count_accel, max(acc) AS peak_acceleration
FROM keyed GROUP BY device_id, sec
