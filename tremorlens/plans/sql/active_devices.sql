-- Devices active at 2020-01-05 00:00:01 UTC with their winning location.
WITH v AS (
    SELECT DISTINCT device_id, country, latitude, longitude, effective_from, effective_to
    FROM devices
    WHERE effective_from <= TIMESTAMPTZ '2020-01-05 00:00:01+00'
      AND (effective_to IS NULL OR TIMESTAMPTZ '2020-01-05 00:00:01+00' < effective_to)
)
SELECT device_id, country, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id
        ORDER BY effective_from DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
    FROM v) WHERE rn = 1
