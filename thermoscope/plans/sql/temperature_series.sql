SELECT is_anomaly,
       row_number() OVER (PARTITION BY is_anomaly ORDER BY epoch_s, sensor_id) AS seq_no,
       event_time, temperature, sensor_id
FROM dated_results
WHERE epoch_s BETWEEN 1706054400 AND 9223372036
