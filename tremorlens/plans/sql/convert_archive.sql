-- What the archive holds per country and day, each distinct record once.
WITH kept AS (
    SELECT DISTINCT country, device_id, x, y, z, end_t, rate FROM archive_records
    WHERE x IS NOT NULL AND isfinite(end_t) AND rate > 0 AND NOT isnan(rate)
      AND (y IS NULL OR len(y) = len(x)) AND (z IS NULL OR len(z) = len(x))
)
SELECT country, CAST(to_timestamp(floor(end_t)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT device_id) AS devices, count(*) AS records, CAST(sum(len(x)) AS BIGINT) AS samples,
       min(end_t) AS first_end_t, max(end_t) AS last_end_t
FROM kept GROUP BY ALL
