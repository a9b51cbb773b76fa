-- Registry versions valid at an event's second, best first.
candidates AS (
    SELECT e.*, d.latitude, d.longitude,
           row_number() OVER (PARTITION BY e.device_id, e.warning_acceleration, e.warning_time
               ORDER BY d.effective_from DESC NULLS LAST, d.latitude ASC NULLS LAST,
                        d.longitude ASC NULLS LAST) AS rn
    FROM events e LEFT JOIN devices d
      ON d.device_id = e.device_id
     AND d.effective_from <= date_trunc('second', e.warning_time)
     AND (d.effective_to IS NULL OR date_trunc('second', e.warning_time) < d.effective_to)
)
