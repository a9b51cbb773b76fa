-- Archived samples, one per device and sample time.
good AS (
    SELECT * FROM archive_records
    WHERE x IS NOT NULL AND end_t IS NOT NULL AND rate IS NOT NULL AND rate > 0
      AND (y IS NULL OR len(y) = len(x)) AND (z IS NULL OR len(z) = len(x))
), exploded AS (
    SELECT country, device_id, end_t, rate, len(x) AS n, i,
           x[i] AS x, y[i] AS y, z[i] AS z
    FROM good, range(1, len(x) + 1) AS t(i)
), exploded_all AS (
    SELECT device_id, end_t - CAST(n - i AS DOUBLE) / rate AS sample_t FROM exploded
), samples AS (
    SELECT DISTINCT ON (device_id, sample_t) country, device_id,
           end_t - CAST(n - i AS DOUBLE) / rate AS sample_t, x, y, z
    FROM exploded
)
