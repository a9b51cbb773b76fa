-- Stored peaks per second, filled from the archive where it has more samples, and their warnings.
WITH {stored}, {samples}, keyed AS (
    SELECT device_id, CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS sec,
           CASE WHEN isfinite(y) AND isfinite(z) THEN sqrt(y * y + z * z) END AS acc
    FROM samples WHERE isfinite(sample_t)
), candidates AS (
    SELECT device_id, to_timestamp(sec) AS acceleration_time, count(acc) AS count_accel,
           max(acc) AS peak_acceleration, 'archive' AS source
    FROM keyed GROUP BY device_id, sec
    UNION ALL
    SELECT device_id, date_trunc('second', acceleration_time), CAST(coalesce(sum(count_acceleration), 0) AS BIGINT),
           max(peak_acceleration), 'stored'
    FROM stored_peaks GROUP BY 1, 2
), best AS (
    SELECT DISTINCT ON (device_id, acceleration_time) * FROM candidates
    ORDER BY device_id, acceleration_time, count_accel DESC, source DESC
)
SELECT * EXCLUDE (m), CASE WHEN m >= 0.5 THEN m END AS warning_acceleration
FROM (SELECT *, min(peak_acceleration) OVER (PARTITION BY device_id ORDER BY acceleration_time
                                             ROWS 3 PRECEDING) AS m FROM best)
