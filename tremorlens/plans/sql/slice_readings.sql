-- Archived samples in the replay range, in 30 s slices, numbered per slice.
WITH {samples}, inside AS (
    SELECT device_id, sample_t,
           CAST(floor((sample_t - epoch(TIMESTAMPTZ '2020-01-05 04:39:00+00')) / 30.0) AS INTEGER) AS slice
    FROM samples
    WHERE sample_t >= epoch(TIMESTAMPTZ '2020-01-05 04:39:00+00')
      AND sample_t < epoch(TIMESTAMPTZ '2020-02-05 04:40:00+00')
)
SELECT device_id, sample_t, slice,
       CAST(row_number() OVER (PARTITION BY device_id, slice ORDER BY sample_t) - 1 AS INTEGER) AS "Index"
FROM inside
