-- Per-second peaks of the readings (shared by several oracles).
records AS (
    SELECT DISTINCT ON (seq_no) * FROM readings
), kept AS (
    SELECT device_id, seq_no, ingest_time, sample_t,
           CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS sec,
           CASE WHEN isfinite(y) AND isfinite(z) THEN sqrt(y * y + z * z) END AS acc
    FROM records
    WHERE device_id IS NOT NULL AND isfinite(sample_t)
), peaks AS (
    SELECT device_id, sec, CAST(count(acc) AS INTEGER) AS count_accel, max(acc) AS peak
    FROM kept GROUP BY device_id, sec
)
