-- Records whose second ends at least 1 s before the greatest earlier sensor time.
WITH kept AS (
    SELECT seq_no, device_id, ingest_time, sample_t,
           CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS sec
    FROM (SELECT DISTINCT ON (seq_no) * FROM readings)
    WHERE device_id IS NOT NULL AND isfinite(sample_t)
), judged AS (
    SELECT *, max(sample_t) OVER (ORDER BY ingest_time, seq_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM kept
)
SELECT seq_no, device_id, ingest_time, sample_t, mx - sample_t AS behind
FROM judged WHERE sec + 1 <= mx - 1.0
