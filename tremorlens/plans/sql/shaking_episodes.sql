-- Episodes of sustained-shaking warnings per device, split by quiet gaps over 30 s.
WITH {peaks}, rolled AS (
    SELECT device_id, sec,
           min(peak) OVER (PARTITION BY device_id ORDER BY sec ROWS 3 PRECEDING) AS m
    FROM peaks
), warned AS (
    SELECT device_id, sec, m,
           lag(sec) OVER (PARTITION BY device_id ORDER BY sec) AS prev
    FROM rolled WHERE m >= 0.5
), numbered AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR sec - prev > 30 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY sec ROWS UNBOUNDED PRECEDING) AS episode
    FROM warned
)
SELECT device_id, to_timestamp(min(sec)) AS episode_start, to_timestamp(max(sec)) AS episode_end,
       count(*) AS warnings, max(m) AS max_warning_acceleration
FROM numbered GROUP BY device_id, episode
