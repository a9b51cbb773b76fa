-- Archive records of Mexico whose end time lies in the replay range.
SELECT country, device_id, x, y, z, end_t, rate FROM archive_records
WHERE country = 'mx' AND end_t >= epoch(TIMESTAMPTZ '2020-01-05 04:39:00+00')
  AND end_t < epoch(TIMESTAMPTZ '2020-02-05 04:40:00+00')
