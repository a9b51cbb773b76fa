-- Arrival time, shard, device and sensor time of every record.
SELECT seq_no, ingest_time, shard_id, device_id,
       CASE WHEN isfinite(sample_t) THEN epoch_ms(CAST(trunc(sample_t * 1000) AS BIGINT)) END AS sample_tt
FROM (SELECT DISTINCT ON (seq_no) * FROM readings)
