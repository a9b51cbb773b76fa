-- Horizontal acceleration and sensor timestamp of every record.
SELECT seq_no, ingest_time, device_id,
       CASE WHEN isfinite(y) AND isfinite(z) THEN sqrt(y * y + z * z) END AS acceleration,
       CASE WHEN isfinite(sample_t) THEN epoch_ms(CAST(trunc(sample_t * 1000) AS BIGINT)) END AS sample_tt
FROM (SELECT DISTINCT ON (seq_no) * FROM readings)
WHERE device_id IS NOT NULL
