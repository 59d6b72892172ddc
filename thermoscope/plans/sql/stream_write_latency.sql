SELECT partition_id, log_offset, m.sensor_id, write_id,
       epoch_us(written_at) - epoch_us(ingest_ts) AS latency_us
FROM valid_messages m
LEFT JOIN result_writes w
  ON w.sensor_id = m.sensor_id AND w.epoch_s = m.epoch_s
 AND epoch_us(written_at) >= epoch_us(ingest_ts)
 AND epoch_us(written_at) <= epoch_us(ingest_ts) + 600000000
QUALIFY row_number() OVER (PARTITION BY partition_id, log_offset ORDER BY written_at, write_id) = 1
