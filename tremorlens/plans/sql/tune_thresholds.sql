-- Warnings, devices and events under every threshold and number of preceding peaks.
WITH {peaks}, settings AS (
    SELECT CAST(threshold AS DOUBLE) AS threshold, CAST(preceding AS INTEGER) AS preceding
    FROM (SELECT unnest([0.25, 0.5, 0.75, 1, 1.5, 2]) AS threshold), range(6) AS r(preceding)
), rolled AS (
    SELECT device_id, sec, 0 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 0 PRECEDING) AS m FROM peaks
    UNION ALL
    SELECT device_id, sec, 1 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 1 PRECEDING) AS m FROM peaks
    UNION ALL
    SELECT device_id, sec, 2 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 2 PRECEDING) AS m FROM peaks
    UNION ALL
    SELECT device_id, sec, 3 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 3 PRECEDING) AS m FROM peaks
    UNION ALL
    SELECT device_id, sec, 4 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 4 PRECEDING) AS m FROM peaks
    UNION ALL
    SELECT device_id, sec, 5 AS preceding, min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 5 PRECEDING) AS m FROM peaks
), ordered AS (
    SELECT threshold, preceding, device_id, sec,
           lag(sec) OVER (PARTITION BY threshold, preceding ORDER BY sec) AS before
    FROM settings JOIN rolled USING (preceding) WHERE m >= threshold
), numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR sec - before > 60 THEN 1 ELSE 0 END)
              OVER (PARTITION BY threshold, preceding ORDER BY sec) AS event
    FROM ordered
), events AS (
    SELECT threshold, preceding, count(*) AS warnings, count(DISTINCT device_id) AS devices
    FROM numbered GROUP BY threshold, preceding, event
), warned AS (
    SELECT threshold, preceding, count(DISTINCT device_id) AS devices FROM ordered GROUP BY ALL
)
SELECT threshold, preceding, CAST(coalesce(sum(e.warnings), 0) AS BIGINT) AS warnings,
       coalesce(any_value(w.devices), 0) AS devices,
       count(*) FILTER (e.devices > 1) AS confirmed_events, count(*) FILTER (e.devices = 1) AS lone_events
FROM settings LEFT JOIN events e USING (threshold, preceding) LEFT JOIN warned w USING (threshold, preceding)
GROUP BY threshold, preceding
