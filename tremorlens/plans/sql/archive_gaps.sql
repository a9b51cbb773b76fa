-- Runs of 1 to 10 seconds a device skipped between seconds with samples in the archive.
WITH {samples}, secs AS (
    SELECT DISTINCT device_id,
           CAST(floor(CAST(trunc(sample_t * 1000) AS BIGINT) / 1000.0) AS BIGINT) AS t
    FROM (SELECT device_id, sample_t FROM exploded_all) WHERE isfinite(sample_t)
), prev AS (
    SELECT device_id, t, lag(t) OVER (PARTITION BY device_id ORDER BY t) AS p FROM secs
)
SELECT device_id, to_timestamp(p + 1) AS gap_start, to_timestamp(t - 1) AS gap_end,
       t - p - 1 AS missing_seconds
FROM prev WHERE p IS NOT NULL AND t - p - 1 BETWEEN 1 AND 10
