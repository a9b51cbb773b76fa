-- Readings of the devices active at 2020-01-05 00:00:01 UTC.
SELECT seq_no, device_id, sample_t, x, y, z
FROM (SELECT DISTINCT ON (seq_no) * FROM readings)
WHERE device_id IN (
    SELECT device_id FROM devices
    WHERE effective_from <= TIMESTAMPTZ '2020-01-05 00:00:01+00'
      AND (effective_to IS NULL OR TIMESTAMPTZ '2020-01-05 00:00:01+00' < effective_to))
