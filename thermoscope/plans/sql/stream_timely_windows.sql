SELECT make_timestamp(floor(epoch_s / 600)::BIGINT * 600000000) AS window_start,
       count(*) AS n_messages, count(DISTINCT (sensor_id, epoch_s)) AS n_readings,
       count(DISTINCT sensor_id) AS n_sensors
FROM valid_messages
WHERE abs(epoch_us(ingest_ts) / 1e6 - epoch_s) <= 600
GROUP BY ALL
