-- Number of devices active at 2020-01-05 00:00:01 UTC.
SELECT TIMESTAMPTZ '2020-01-05 00:00:01+00' AS as_of, count(DISTINCT device_id) AS device_count
FROM devices
WHERE effective_from <= TIMESTAMPTZ '2020-01-05 00:00:01+00'
  AND (effective_to IS NULL OR TIMESTAMPTZ '2020-01-05 00:00:01+00' < effective_to)
