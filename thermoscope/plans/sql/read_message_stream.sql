SELECT partition_id, log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, message_key,
       payload
FROM sensor_messages m
WHERE topic = 'temperature-data'
QUALIFY coalesce(
    log_offset > max(log_offset) FILTER (epoch(m.ingest_ts) < 1706572800)
                 OVER (PARTITION BY partition_id),
    true
)
