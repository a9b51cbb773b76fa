-- Stored peak and warning rows decoded from the result streams.
objects AS (
    SELECT DISTINCT ON (seq_no) seq_no, stream_name, arrival_time, CAST(data AS JSON) AS d
    FROM result_messages
    WHERE stream_name IN ('peaks-out', 'warnings-out') AND json_valid(data)
      AND json_type(CAST(data AS JSON)) = 'OBJECT'
), fields AS (
    SELECT seq_no, stream_name, arrival_time,
           CASE WHEN json_type(d, '$.DEVICE_ID') = 'VARCHAR' THEN d ->> '$.DEVICE_ID'
                WHEN json_type(d, '$.DEVICE_ID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN d ->> '$.DEVICE_ID'
           END AS device_id,
           CASE WHEN json_type(d, '$.COUNT_ACCEL') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(d ->> '$.COUNT_ACCEL' AS INTEGER) END AS count_accel,
           CASE WHEN json_type(d, '$.PEAK_ACCELERATION') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(d ->> '$.PEAK_ACCELERATION' AS DOUBLE) END AS peak,
           CASE WHEN json_type(d, '$.WARNING_ACCELERATION') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(d ->> '$.WARNING_ACCELERATION' AS DOUBLE) END AS warn,
           CASE WHEN regexp_full_match(d ->> '$.ACCELERATION_TIME', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                THEN TRY_STRPTIME(d ->> '$.ACCELERATION_TIME', '%Y-%m-%d %H:%M:%S.%g') END AS peak_time,
           CASE WHEN regexp_full_match(d ->> '$.WARNING_TIME', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                THEN TRY_STRPTIME(d ->> '$.WARNING_TIME', '%Y-%m-%d %H:%M:%S.%g') END AS warn_time
    FROM objects
), stored_peaks AS (
    SELECT device_id, count_accel AS count_acceleration, peak AS peak_acceleration,
           timezone('UTC', peak_time) AS acceleration_time,
           min(arrival_time) AS arrival_time, arg_min(seq_no, (arrival_time, seq_no)) AS seq_no
    FROM fields
    WHERE stream_name = 'peaks-out' AND device_id IS NOT NULL AND peak_time IS NOT NULL
    GROUP BY ALL
), stored_warnings AS (
    SELECT device_id, warn AS warning_acceleration, timezone('UTC', warn_time) AS warning_time,
           min(arrival_time) AS arrival_time, arg_min(seq_no, (arrival_time, seq_no)) AS seq_no
    FROM fields
    WHERE stream_name = 'warnings-out' AND device_id IS NOT NULL AND warn_time IS NOT NULL
    GROUP BY ALL
)
