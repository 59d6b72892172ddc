SELECT partition_id, log_offset, ingest_ts, sensor_id, epoch_s,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature
FROM parsed_messages
WHERE sensor_id <> '' AND abs(epoch_s) <= 9223372036
